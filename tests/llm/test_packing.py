import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetfolio.llm import plans
from fleetfolio.llm.packing import (
    TOKEN_DTYPE,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from fleetfolio.session import get_shuffle_parallelism
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
)


def get_tokenizer_path(filename=plans.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_pieces(rows, capacity, tokenizer_file=plans.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_DTYPE,
        )
        for start in range(0, len(token_ids), capacity):
            yield doc_id, start, len(token_ids), token_ids[
                start : start + capacity
            ].tobytes()


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@given(
    st.integers(1, 17).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=40)
        )
    )
)
@settings(deadline=None)
def test_assigns_each_piece_to_best_fit_bin(case):
    capacity, lengths = case
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    bin_loads = defaultdict(int)
    for piece_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        best_fit_load = max(
            (
                load
                for load in bin_loads.values()
                if load + lengths[piece_idx] <= capacity
            ),
            default=0,
        )
        assert offsets[piece_idx] == bin_loads[bin_ids[piece_idx]] == best_fit_load
        bin_loads[bin_ids[piece_idx]] += lengths[piece_idx]


@pytest.mark.parametrize(
    ("name", "by_word"), [(plans.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packs_every_token_exactly_once(spark, name, by_word):
    edge_case_text = (
        "It's ΣΑΣ e \N{COMBINING ACUTE ACCENT}a<|endoftext|>b \N{EM SPACE} 12'll ' s"
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, edge_case_text),
        *[(2, generate_text("flood", 30))] * 1500,
    ]
    pieces = pack_documents(
        create_documents_df(spark, rows),
        get_tokenizer_path(name),
        2,
        100,
        by_word,
        50_000,
    ).collect()
    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, bytes(piece.ids))
        for piece in pieces
    )
    assert actual == Counter(expected_pieces(rows, 100, name))
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    assert max(sequence_lengths(pieces)) == 100


def test_result_is_independent_of_partition_count(spark, settings):
    rows = [(doc_id, generate_text(doc_id, doc_id % 7)) for doc_id in range(200)]
    results = []
    for num_partitions in (1, 3):
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        documents_df = create_documents_df(spark, rows, num_partitions)
        results.append(
            sorted(
                pack_documents(
                    documents_df, get_tokenizer_path(), 2, 32, True, 4000
                ).collect()
            )
        )
    assert results[0] == results[1]


def test_partition_count_scales_with_corpus_beyond_shuffle_parallelism(spark):
    documents_df = create_documents_df(
        spark,
        [
            (doc_id, "word " * 100)
            for doc_id in range(200 * get_shuffle_parallelism(spark))
        ],
    )
    pieces_df = pack_documents(documents_df, get_tokenizer_path(), 2, pool_bytes=500)
    assert pieces_df.rdd.getNumPartitions() > 3 * get_shuffle_parallelism(spark)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def build_piece(sequence_id, offset, *token_ids):
        return (
            sequence_id,
            offset,
            len(token_ids),
            0,
            0,
            np.array(token_ids, TOKEN_DTYPE).tobytes(),
        )

    rows = [
        build_piece(0, 2, 7),
        build_piece(0, 0, 5, 6),
        build_piece(1, 0, 1, 2, 3, 4),
    ]
    schema = "sequence_id BIGINT, offset BIGINT, length BIGINT, doc_id BIGINT, start BIGINT, ids BINARY"
    sequences_df = assemble_sequences(
        spark.createDataFrame(rows, schema), capacity=8, pad_id=9
    ).orderBy("sequence_id")
    token_ids = [
        np.frombuffer(row.ids, TOKEN_DTYPE).tolist() for row in sequences_df.collect()
    ]
    assert token_ids == [[5, 6, 7, 9, 9, 9, 9, 9], [1, 2, 3, 4]]


def test_empty_table(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), get_tokenizer_path(), 2
        ).collect()
        == []
    )


def test_plan_packs_all_tokens_with_little_padding(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    pieces = plans.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_pieces(rows, 4096)
    ]
    assert sorted(
        (row.doc_id, row.start, row.doc_tokens, row.ids_crc32) for row in pieces
    ) == sorted(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
