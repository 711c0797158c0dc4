"""Declarative data cleaning rules. The same rule list is used to clean rows and to count the corrections."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import is_null_or_empty

RuleValue = Column | str | int | float | bool


@dataclass(frozen=True)
class CleaningRule:
    """Set `field` to `value` where `applies` is true for the input row. Only a field's first matching rule is used."""

    field: str
    kind: str
    applies: Column
    value: RuleValue


def cap(field: str, max_value: float) -> CleaningRule:
    return CleaningRule(field, "capped", F.col(field) > max_value, max_value)


def floor(field: str, min_value: float) -> CleaningRule:
    return CleaningRule(field, "floored", F.col(field) < min_value, min_value)


def fill_null(field: str, default: RuleValue) -> CleaningRule:
    return CleaningRule(field, "filled", F.col(field).isNull(), default)


def fill_blank(field: str, default: RuleValue) -> CleaningRule:
    return CleaningRule(field, "filled", is_null_or_empty(F.col(field)), default)


def overwrite(field: str, condition: Column, value: RuleValue) -> CleaningRule:
    return CleaningRule(field, "overwritten", condition, value)


def _build_case_expressions(
    rules: Sequence[CleaningRule], results: Sequence[RuleValue]
) -> dict[str, Column]:
    """Build a CASE expression per field, with no ELSE, that returns the result for the first matching rule."""
    cases: dict[str, Column] = {}
    for rule, result in zip(rules, results):
        when = cases[rule.field].when if rule.field in cases else F.when
        cases[rule.field] = when(rule.applies, result)
    return cases


def apply_rules(df: DataFrame, rules: Sequence[CleaningRule]) -> DataFrame:
    """Apply cleaning rules to a batch or streaming DataFrame in one projection. No rows are dropped."""
    cases = _build_case_expressions(rules, [rule.value for rule in rules])
    return df.withColumns(
        {field: case.otherwise(F.col(field)) for field, case in cases.items()}
    )


def count_rule_matches(
    df: DataFrame, rules: Sequence[CleaningRule], group_by: Sequence[str]
) -> DataFrame:
    """Count the corrected `rows` per group, `field` and `rule` kind. Assumes one rule per field and kind."""
    matched_index = _build_case_expressions(rules, range(len(rules)))
    counters = (
        F.struct(
            F.lit(rule.field).alias("field"),
            F.lit(rule.kind).alias("rule"),
            F.count_if(matched_index[rule.field] == index).alias("rows"),
        )
        for index, rule in enumerate(rules)
    )
    match_counts = df.groupBy(*group_by).agg(F.array(*counters).alias("counters"))
    return match_counts.select(*group_by, F.inline("counters")).filter(
        F.col("rows") > 0
    )
