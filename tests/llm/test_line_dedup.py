from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfolio.llm import plans
from fleetfolio.llm.line_dedup import (
    LineIndex,
    bundle_pairs,
    patience_diff,
    remove_common_blocks,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
    generate_text,
    read_table_rows,
)

NOTICE = "This made-up notice stands under a great many documents."


def line(seed) -> str:
    return generate_text(seed, 14)


def split_lines(text: str) -> list[str]:
    return [line_text.strip() for line_text in text.split("\n") if line_text.strip()]


def reference_line_dedup(texts: dict[int, str]) -> dict[int, list[str]]:
    """Return each document's lines, dropping blocks of 40+ characters that occur anywhere in an earlier document."""
    lines = {doc_id: split_lines(texts[doc_id]) for doc_id in sorted(texts)}
    occurrences = defaultdict(list)
    deduplicated = {}
    for doc_id, doc_lines in lines.items():
        duplicate_positions = set()
        for start, line_text in enumerate(doc_lines):
            for source_id, source_start in occurrences[line_text]:
                match_length = [
                    *(
                        a == b
                        for a, b in zip(
                            doc_lines[start:], lines[source_id][source_start:]
                        )
                    ),
                    False,
                ].index(False)
                if sum(map(len, doc_lines[start : start + match_length])) >= 40:
                    duplicate_positions.update(range(start, start + match_length))
        deduplicated[doc_id] = [
            line_text
            for pos, line_text in enumerate(doc_lines)
            if pos not in duplicate_positions
        ]
        for pos, line_text in enumerate(doc_lines):
            occurrences[line_text].append((doc_id, pos))
    return deduplicated


@given(
    st.lists(st.integers(0, 6), max_size=14), st.lists(st.integers(0, 6), max_size=14)
)
@settings(deadline=None)
def test_alignment_pairs_equal_items_in_order(left, right):
    aligned = patience_diff(left, right)
    assert all(left[a] == right[b] for a, b in aligned)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(aligned))
    assert patience_diff(left, left) == [(pos, pos) for pos in range(len(left))]


@given(st.permutations(range(7)))
@settings(deadline=None)
def test_alignment_of_distinct_items_has_maximum_length(permutation):
    increasing_subsequences = (
        seq
        for size in range(8)
        for seq in combinations(permutation, size)
        if list(seq) == sorted(seq)
    )
    assert len(patience_diff(range(7), permutation)) == max(
        map(len, increasing_subsequences)
    )


def test_alignment_is_anchored_on_unique_items():
    assert patience_diff("x..U", "U..y") == [(3, 0)]


@given(
    st.lists(st.integers(0, 12), max_size=30), st.lists(st.integers(0, 6), max_size=10)
)
@settings(deadline=None, max_examples=500)
def test_excerpt_alignment_matches_full_document_alignment(full_doc, other_doc):
    positions = LineIndex(full_doc).excerpt(other_doc)
    excerpt = [full_doc[pos] for pos in positions]
    assert [
        (positions[a], b) for a, b in patience_diff(excerpt, other_doc)
    ] == patience_diff(full_doc, other_doc)
    assert [
        (a, positions[b]) for a, b in patience_diff(other_doc, excerpt)
    ] == patience_diff(other_doc, full_doc)
    assert len(excerpt) <= 2 * sum(item in other_doc for item in full_doc) + 1


def test_bundling_shuffles_long_document_once_and_splits_hot_key(spark):
    key_type = "STRUCT<doc_id: BIGINT, lines: INT>"
    long_doc = (0, 5000)
    hot_doc = (1, 10)
    short_docs = [(doc_id, 10) for doc_id in range(2, 302)]
    rows = [(row, earlier) for row in short_docs for earlier in (long_doc, hot_doc)]
    pairs_df = spark.createDataFrame(rows, f"row {key_type}, earlier {key_type}")
    outlines_df = spark.createDataFrame(
        [(row,) for row in (long_doc, hot_doc, *short_docs)], f"row {key_type}"
    )
    bundles = bundle_pairs(pairs_df, outlines_df, 500).collect()
    assert Counter(bundle.host.row for bundle in bundles) == {long_doc: 1, hot_doc: 6}
    assert (
        sorted(
            (paired_doc.row, bundle.host.row)
            for bundle in bundles
            for paired_doc in bundle.guests
        )
        == rows
    )


def test_long_document_keeps_only_first_occurrence_lines(spark):
    doc_ids = [doc_id for doc_id in range(401) if doc_id != 200]
    rows = [
        (200, "\n".join(map(line, doc_ids))),
        *((doc_id, f"{line(doc_id)}\nBy {doc_id}.") for doc_id in doc_ids),
    ]
    result = collect_and_check_passthrough(
        remove_common_blocks(create_documents_df(spark, rows), bundle_lines=1)
    )
    expected = {
        doc_id: (text, []) if doc_id < 200 else (f"By {doc_id}.", [200])
        for doc_id, text in rows
    }
    expected[200] = "\n".join(map(line, doc_ids[200:])), doc_ids[:200]
    assert {
        row["doc_id"]: (row["text"], row["source_ids"]) for row in result
    } == expected


def test_removes_aligned_blocks_from_later_document_only(spark):
    a, b, c, d = map(line, "abcd")
    passage = "\n".join(generate_text(f"verse {i}", 5) for i in range(12))
    input_and_expected = {
        1: (f"{a}\nYes.\n{b}\n{c}\nNo.",) * 2,
        2: (
            f"{line(2)}\n\n  {a}\r\nYes.\n\n{b}\n{line(-1)}\nNo.",
            f"{line(2)}\n\n{line(-1)}\nNo.",
        ),
        3: (f"{a}\nYes.\n{b}\n{c}\nNo.", ""),
        4: (f"{d}\nYes.",) * 2,
        5: (f"{d}\n{line(5)}\n{c}", line(5)),
        10: (f"{passage}\n{line(10)}",) * 2,
        **{
            doc_id: (f"{line(doc_id)}\n{passage}", line(doc_id))
            for doc_id in range(11, 40)
        },
        40: (f"{line(40)}\n{NOTICE}",) * 2,
        **{
            doc_id: (f"{line(doc_id)}\n{NOTICE}", line(doc_id))
            for doc_id in range(41, 70)
        },
    }
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, text) for doc_id, (text, _) in input_and_expected.items()),
    ]
    result = collect_and_check_passthrough(
        remove_common_blocks(create_documents_df(spark, rows))
    )
    expected = [
        *EDGE_CASE_ROWS,
        *((doc_id, text) for doc_id, (_, text) in input_and_expected.items()),
    ]
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
    stats = {
        row["doc_id"]: (row["n_lines"], row["n_removed_lines"], row["source_ids"])
        for row in result
    }
    assert [stats[doc_id] for doc_id in (900, 1, 2, 5, 39)] == [
        (0, 0, []),
        (5, 0, []),
        (6, 3, [1]),
        (3, 2, [1, 4]),
        (13, 12, [10]),
    ]


def test_removes_reordered_and_repeated_passages(spark):
    passage_a, passage_b, passage_c = (
        "\n".join(generate_text(f"{name} {i}", 5) for i in range(12)) for name in "abc"
    )

    def build_document(doc_id, *passages):
        unique_lines = [line(f"{doc_id} {i}") for i in range(len(passages) + 1)]
        interleaved = [
            unique_lines[0],
            *(part for pair in zip(passages, unique_lines[1:]) for part in pair),
        ]
        return doc_id, "\n".join(interleaved), "\n".join(unique_lines)

    originals = [
        build_document(1, passage_a, passage_b),
        build_document(2, passage_c, passage_c),
    ]
    partial_copies = [
        build_document(3, passage_b, passage_a),
        build_document(4, passage_a, passage_a),
        build_document(5, passage_c),
    ]
    rows = [(doc_id, text) for doc_id, text, _ in originals + partial_copies]
    result = {
        row["doc_id"]: row["text"]
        for row in collect_and_check_passthrough(
            remove_common_blocks(create_documents_df(spark, rows))
        )
    }
    assert result == {doc_id: text for doc_id, text, _ in originals} | {
        doc_id: unique_text for doc_id, _, unique_text in partial_copies
    }


def test_removes_duplicate_blocks_regardless_of_document_frequency(spark):
    rows, expected = [], {}
    for num_docs in (2, 17, 1000):
        multiline_block = "\n".join(f"Verse {i} of {num_docs:04d}" for i in range(3))
        for block, suffix in (
            (f"{num_docs:040d}", "By {}."),
            (multiline_block, "By {}."),
            (f"{num_docs:0150d}", ""),
        ):
            first_id = len(rows)
            rows += [
                (doc_id, f"{block}\n{suffix.format(doc_id)}".strip())
                for doc_id in range(first_id, first_id + num_docs)
            ]
            expected |= {
                doc_id: (suffix.format(doc_id), [first_id])
                for doc_id, _ in rows[first_id:]
            } | {first_id: (rows[first_id][1], [])}
    result = collect_and_check_passthrough(
        remove_common_blocks(create_documents_df(spark, rows))
    )
    assert {
        row["doc_id"]: (row["text"], row["source_ids"]) for row in result
    } == expected


def test_removes_short_boundary_lines_when_long_line_first_occurs_alone(spark):
    rows = list(enumerate([NOTICE, *[f"{NOTICE}\nYes."] * 2, *[f"No.\n{NOTICE}"] * 2]))
    result = {
        row["doc_id"]: row["text"]
        for row in collect_and_check_passthrough(
            remove_common_blocks(create_documents_df(spark, rows))
        )
    }
    assert result == dict(enumerate([NOTICE, "Yes.", "", "No.", ""]))


def test_matches_reference_with_few_distinct_lines(spark):
    rng = Random(0)
    line_pool = [
        "x" * length for length in (1, 3, 6, 9, 13, 19, 20, 21, 30, 39, 40, 60)
    ]
    texts = {
        doc_id: "\n".join(rng.choices(line_pool, k=rng.randint(1, 25)))
        for doc_id in range(150)
    }
    result = collect_and_check_passthrough(
        remove_common_blocks(create_documents_df(spark, list(texts.items())))
    )
    assert {
        row["doc_id"]: split_lines(row["text"]) for row in result
    } == reference_line_dedup(texts)


def test_empty_table(spark):
    assert remove_common_blocks(create_documents_df(spark, [])).collect() == []


def test_plan_matches_reference(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    result = plans.deduplicated_lines(spark, sample_dir).collect()
    assert len(result) == len(texts) and sum(row.n_removed_lines for row in result) > 0
    assert {
        row.doc_id: split_lines(row.text) for row in result
    } == reference_line_dedup(texts)
