"""Remove blocks of lines duplicated from an earlier document, using pairwise patience diff."""

import string
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from fleetfolio.functions.columns import let
from fleetfolio.llm.corpus import (
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    make_text_udf,
    join_findings,
)
from fleetfolio.operators.joins import lookup
from fleetfolio.sources.scratch import release_staged, stage

# For each non-blank line: its line number, length and hash, and the hashes of the passages starting and ending at it.
_OUTLINE_SCHEMA = "numbers ARRAY<INT>, lengths ARRAY<INT>, hashes ARRAY<BIGINT>, begun ARRAY<BIGINT>, ended ARRAY<BIGINT>"
# Line ranges to delete from the document `row` because they also appear in an earlier document.
_BLOCKS_SCHEMA = (
    f"ARRAY<STRUCT<row: {ROW_KEY_SCHEMA}, source_id: BIGINT, first: INT, last: INT>>"
)


def remove_common_blocks(
    documents: DataFrame, min_block_chars: int = 40, bundle_lines: int = 10_000
) -> DataFrame:
    """Remove from `text` every line block of at least `min_block_chars` that also appears in an earlier document.

    A *passage* is a line of at least `min_block_chars`, or a shorter line extended forwards or backwards to reach
    that length. Every document containing a passage is paired with the first document that contains it. Passages
    cover every line of a block, so none is missed, and the pair count is linear in the number of lines rather than
    quadratic in the group size.

    Each pair is aligned by patience diff on the original texts, and aligned runs of at least `min_block_chars` are
    removed from the later document. A single alignment cannot capture passages that were reordered or that repeat
    in either document, so these are matched afterwards and also removed. Lines are compared by 64-bit hash after
    trimming whitespace; blank lines are removed only inside a block. Adds `n_lines` (non-blank), `n_removed_lines`,
    and `source_ids`, the earlier documents containing the blocks. `bundle_lines` (see `bundle_pairs`) affects only
    performance.

    Documents are ordered by id, nulls first, with ties broken by text hash. Duplicate rows are treated as one
    document. Null and empty texts are unchanged, texts are never truncated, and an empty input returns an empty
    result.
    """
    outline_udf = make_text_udf(
        partial(_build_outlines, min_chars=min_block_chars), _OUTLINE_SCHEMA
    )
    outlines = (
        select_keyed_texts(documents)
        .select("row", F.inline(F.array(outline_udf("text"))))
        .dropDuplicates(["row"])
    )
    outlines = stage(
        outlines.withColumn("row", F.col("row").withField("lines", F.size("hashes")))
    )
    pairs = stage(find_overlapping_pairs(outlines))
    blocks = bundle_pairs(pairs, outlines, bundle_lines).select(
        F.inline(_make_alignment_udf(min_block_chars)("host", "guests"))
    )
    deletions = stage(
        blocks.select(
            "row", "source_id", F.explode(F.sequence("first", "last")).alias("number")
        )
        .groupBy("row")
        .agg(
            F.collect_set("number").alias("numbers"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        )
    )
    release_staged(outlines, pairs)
    return join_findings(documents, deletions, _remove_duplicate_lines)


def find_overlapping_pairs(outlines: DataFrame) -> DataFrame:
    """Return distinct (`row`, `earlier`) pairs, where `earlier` is the first document with one of `row`'s passages."""
    passages = F.array_distinct(F.array_compact(F.concat("begun", "ended")))
    doc_passages = outlines.select("row", F.explode(passages).alias("passage"))
    passage_stats = doc_passages.groupBy("passage").agg(
        F.count("*").alias("holders"), F.min("row").alias("earlier")
    )
    pairs = lookup(
        doc_passages, passage_stats.where("holders > 1"), ["passage"], "inner"
    ).select("row", "earlier")
    return pairs.where(F.col("earlier") < F.col("row")).distinct()


def bundle_pairs(pairs: DataFrame, outlines: DataFrame, bundle_lines: int) -> DataFrame:
    """Group pairs by their longer document, returning its outline as `host` and the shorter outlines as `guests`.

    The shorter documents are hash-partitioned into bundles of about `bundle_lines` lines, or the longer document's
    line count if that is greater. This spreads a document with many pairs across tasks to limit skew, and avoids
    shuffling a very long document once per pair.
    """
    ordered = F.when(
        F.col("earlier.lines") >= F.col("row.lines"), F.array("earlier", "row")
    )
    ordered = ordered.otherwise(F.array("row", "earlier"))
    ordered_pairs = pairs.select(
        ordered[0].alias("longer"), ordered[1].alias("shorter")
    )
    n_bundles = F.ceil(
        F.sum("shorter.lines") / F.greatest(F.max("longer.lines"), F.lit(bundle_lines))
    )
    with_counts = lookup(
        ordered_pairs,
        ordered_pairs.groupBy("longer").agg(n_bundles.alias("bundles")),
        ["longer"],
    )
    # Force a sort-merge join: outlines grow with the corpus, so they must not be broadcast.
    outlines_by_row = outlines.select("row", F.struct("*")).hint("merge")
    bundles = (
        lookup(with_counts, outlines_by_row.toDF("shorter", "guest"), ["shorter"])
        .groupBy("longer", F.pmod(F.xxhash64("shorter"), F.col("bundles")))
        .agg(
            F.collect_list(
                F.col("guest").withField("is_later", F.col("shorter") > F.col("longer"))
            ).alias("guests")
        )
    )
    return lookup(bundles, outlines_by_row.toDF("longer", "host"), ["longer"]).select(
        "host", "guests"
    )


def _remove_duplicate_lines(found: Column) -> Column:
    def count_non_blank(lines: Column) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(r"\S"))).cast("long")

    def build_result(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), found["numbers"]
        )
        deduplicated_text = F.array_join(
            F.transform(retained_indices, lambda i: lines[i]), "\n"
        )
        removed_lines = F.transform(
            F.coalesce(found["numbers"], F.array()), lambda i: lines[i]
        )
        return F.struct(
            F.coalesce(deduplicated_text, "text").alias("text"),
            count_non_blank(lines).alias("n_lines"),
            count_non_blank(removed_lines).alias("n_removed_lines"),
            F.coalesce(found["source_ids"], F.array()).alias("source_ids"),
        )

    return let(F.split(F.coalesce("text", F.lit("")), "\n"), build_result)


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - (1 << 63)


def _build_outlines(texts: pa.Array, min_chars: int) -> dict:
    outlines = {"numbers": [], "lengths": [], "hashes": [], "begun": [], "ended": []}
    for text in texts.to_pylist():
        stripped = [line.strip(string.whitespace) for line in text.split("\n")]
        lines = list(filter(None, stripped))
        lengths, hashes = list(map(len, lines)), list(map(_hash, lines))
        offsets = list(accumulate(lengths, initial=0))
        forward_hashes = hashes.copy()
        backward_hashes = [None] * len(lines)
        for i in (i for i, length in enumerate(lengths) if length < min_chars):
            start = _passage_ending_at(i, offsets, min_chars).start
            end = _passage_starting_at(i, offsets, min_chars).stop
            forward_hashes[i] = (
                _hash("\n".join(lines[i:end])) if end <= len(lines) else None
            )
            # A passage that needs its last line to reach `min_chars` is already its first line's forward passage.
            if start >= 0 and offsets[i] - offsets[start] >= min_chars:
                backward_hashes[i] = _hash("\n".join(lines[start : i + 1]))
        outlines["numbers"].append(
            [line_number for line_number, line in enumerate(stripped) if line]
        )
        outlines["lengths"].append(lengths)
        outlines["hashes"].append(hashes)
        outlines["begun"].append(forward_hashes)
        outlines["ended"].append(backward_hashes)
    return outlines


def _passage_starting_at(line: int, before: list[int], min_chars: int) -> range:
    """Return the line range of the passage starting at `line`, given each line's character offset in `before`.

    The range extends past the last line if too few characters remain.
    """
    return range(line, bisect_left(before, before[line] + min_chars, lo=line + 1))


def _passage_ending_at(line: int, before: list[int], min_chars: int) -> range:
    """Return the line range of the passage ending at `line`. It starts at -1 if there are too few characters."""
    return range(
        bisect_right(before, before[line + 1] - min_chars, hi=line + 1) - 1, line + 1
    )


def _make_alignment_udf(min_chars: int) -> Callable[..., Column]:
    """Build an Arrow UDF that aligns a bundle's `host` and `guests` outlines and returns the blocks to delete."""
    schema = DataType.fromDDL(_BLOCKS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def align(longer_docs: pa.Array, bundles: pa.Array) -> pa.Array:
        blocks = [
            list(_align_bundle(doc.as_py(), bundle.as_py(), min_chars))
            for doc, bundle in zip(longer_docs, bundles)
        ]
        return pa.array(blocks, arrow_type)

    return F.arrow_udf(align, schema)


def _align_bundle(longer: dict, bundle: list[dict], min_chars: int) -> Iterator[dict]:
    index = LineIndex(longer["hashes"])
    for shorter in bundle:
        positions = index.excerpt(shorter["hashes"])
        excerpt = longer | {
            name: [values[pos] for pos in positions]
            for name, values in longer.items()
            if name != "row"
        }
        earlier, later = (
            (excerpt, shorter) if shorter["is_later"] else (shorter, excerpt)
        )
        for block in _find_common_blocks(earlier, later, min_chars):
            first = later["numbers"][block[0]]
            last = later["numbers"][block[-1]]
            yield {
                "row": later["row"],
                "source_id": earlier["row"]["doc_id"],
                "first": first,
                "last": last,
            }


class LineIndex:
    """Inverted index from a document's lines to their positions, so it is scanned only once for all of its pairs."""

    def __init__(self, lines: Sequence):
        self._size = len(lines)
        self._places = defaultdict(list)
        for pos, line in enumerate(lines):
            self._places[line].append(pos)

    def excerpt(self, other_lines: Sequence) -> list[int]:
        """Return the positions of the lines shared with `other_lines`, plus the first position of each gap.

        Aligning this subset gives the same result as aligning the full document.
        """
        shared_positions = [
            pos for line in set(other_lines) for pos in self._places.get(line, ())
        ]
        return sorted(
            {0, *shared_positions, *(pos + 1 for pos in shared_positions)}
            - {self._size}
        )


def _find_common_blocks(
    earlier: dict, later: dict, min_chars: int
) -> list[Sequence[int]]:
    """Return the line indices in `later` of aligned runs of at least `min_chars`, and of shared passages they miss."""
    matches = patience_diff(earlier["hashes"], later["hashes"])
    shifts = [
        (source_line - rank, line - rank, line)
        for rank, (source_line, line) in enumerate(matches)
    ]
    runs = (
        [line for _, _, line in run]
        for _, run in groupby(shifts, lambda entry: entry[:2])
    )
    blocks = [
        run for run in runs if sum(later["lengths"][line] for line in run) >= min_chars
    ]

    aligned_lines = {line for block in blocks for line in block}
    offsets = list(accumulate(later["lengths"], initial=0))
    for field, get_range in (
        ("begun", _passage_starting_at),
        ("ended", _passage_ending_at),
    ):
        seen = set(earlier[field]) - {None}
        shared = (
            get_range(line, offsets, min_chars)
            for line, passage in enumerate(later[field])
            if passage in seen
        )
        blocks += [lines for lines in shared if not aligned_lines.issuperset(lines)]
    return blocks


def patience_diff(left: Sequence, right: Sequence) -> list[tuple[int, int]]:
    """Align two sequences and return the index pairs of matching items in ascending order.

    The common prefix and suffix are matched first. The longest common subsequence of the remaining items that are
    unique on each side then provides anchors, and the gaps between anchors are aligned in the same way.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and left[a] == right[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        a_unique, b_unique = _find_unique_items(left, a, a_end), _find_unique_items(
            right, b, b_end
        )
        anchors = _longest_increasing_subsequence(
            [
                (pos, b_unique[item])
                for item, pos in a_unique.items()
                if item in b_unique
            ]
        )
        if anchors:
            matches += anchors
            bounds = pairwise([(a - 1, b - 1), *anchors, (a_end, b_end)])
            gaps += [
                (lower[0] + 1, upper[0], lower[1] + 1, upper[1])
                for lower, upper in bounds
            ]
    return sorted(matches)


def _find_unique_items(items: Sequence, start: int, end: int) -> dict:
    """Map each item that occurs exactly once in `items[start:end]` to its position, preserving order."""
    counts = Counter(items[start:end])
    return {items[pos]: pos for pos in range(start, end) if counts[items[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of `pairs` with increasing second elements, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
