"""Conversions between numbers and decimal strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetfolio.functions.columns import let


def digits_to_long(text: Column) -> Column:
    """Parse a string of ASCII digits as a long; null for any other string or on 64-bit overflow."""
    return F.regexp_substr(text, F.lit(r"^[0-9]+\z")).try_cast("long")


def leading_integer(text: Column) -> Column:
    """Parse the integer prefix of `text`, skipping leading spaces; 0 if there is none, null on 64-bit overflow."""
    digits = F.regexp_extract(text, r"^ *([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long")).otherwise(0)


def strip_trailing_zeros(text: Column) -> Column:
    return F.regexp_replace(text, r"(\.\d*[1-9])0+\z|\.0*\z", "$1")


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific notation to a plain decimal string, e.g. '-1.50e+03' to '-1500'."""
    sign = F.regexp_extract(scientific, "^-?", 0)
    digits = F.regexp_replace(scientific, r"[-.]|0*e.*", "")
    point_position = F.substring_index(scientific, "e", -1).cast("int") + 1
    zero = F.lit("0")
    magnitude = (
        F.when(
            point_position <= 0,
            F.concat(F.lit("0."), F.repeat(zero, -point_position), digits),
        )
        .when(point_position >= F.length(digits), F.rpad(digits, point_position, zero))
        .otherwise(F.overlay(digits, F.lit("."), point_position + 1, 0))
    )
    return F.concat(sign, magnitude)


def shortest_decimal(number: Column) -> Column:
    """Format a double as the shortest string without an exponent that round-trips; null if it isn't finite."""
    text = number.cast("string")
    # Before version 19, Java formats some very large doubles with more digits than necessary.
    candidates = [
        F.format_string(f"%.{precision}e", number) for precision in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *(
            F.when(candidate.cast("double") == number, candidate)
            for candidate in candidates
        )
    )
    return (
        F.when(number == 0, "0")
        .when(text.contains("E"), let(shortest, _expand_scientific_notation))
        .when(text.contains("."), strip_trailing_zeros(text))
    )
