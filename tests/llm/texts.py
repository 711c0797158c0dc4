"""Small test corpora and shared helpers. All prose is generated from random syllables."""

import re
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ne su ta vé ri po zu fa gö".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "_row0",
    "_found0",
    "_result0",
    "_scan0",
    "document",
    "words",
    "stratum",
    "unique",
    "a.b",
]


def generate_text(seed, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (
        904,
        "No\N{NO-BREAK SPACE}Break \N{GRINNING FACE} İSTANBUL \x00 \x1c end\N{LINE SEPARATOR}less",
    ),
    (None, generate_text("no id", 70)),
    (None, generate_text("no id either", 70)),
    (None, None),
    (905, generate_text("shared id", 70)),
    (905, generate_text("shared id too", 70)),
    (906, generate_text("repeated", 70)),
    (906, generate_text("repeated", 70)),
    (907, "x" * 70_000),
    (-908, generate_text("long", 30_000)),
]


def create_documents_df(spark, rows, num_partitions: int = 2):
    """Create a DataFrame from (doc_id, text) rows, adding columns that collide with internal column names."""
    doc_ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def collect_and_check_passthrough(result_df) -> list[dict]:
    """Collect rows as dicts, asserting that column names are unique and the conflicting columns are unchanged."""
    rows = result_df.toArrow().to_pylist()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(result_df, data_dir: str, sql: str) -> None:
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
