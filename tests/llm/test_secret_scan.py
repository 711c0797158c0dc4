"""Tests for secret scanning. All passwords, tokens and keys here are fake."""

import base64
import bz2
import gzip
import json
import lzma
import re
import tarfile
import zlib
from collections import Counter
from hashlib import sha256
from random import Random
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfolio.llm import plans, secret_scan
from fleetfolio.llm.secret_scan import find_secrets, scan_text
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
    read_table_rows,
)

CONFIG_WITH_SECRET = b'user=me; password = "made-up_99"; port=1'
LIMIT = 1 << 20

ENCODERS = {
    "url": lambda data: quote(data, safe="").encode(),
    "form": lambda data: quote_plus(data).encode(),
    "json string": lambda data: json.dumps(data.decode()).encode(),
    "unicode": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "entities": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "base64": base64.b64encode,
    "url-safe base64": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "mail base64": base64.encodebytes,
    "utf-16": lambda data: base64.b64encode(data.decode().encode("utf-16")),
    "gzip": lambda data: base64.b64encode(gzip.compress(data, mtime=0)),
    "zlib": lambda data: base64.b64encode(zlib.compress(data)),
    "deflate": lambda data: base64.b64encode(
        zlib.compress(data, wbits=-zlib.MAX_WBITS)
    ),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
    "zstd": lambda data: base64.b64encode(zstandard.compress(data)),
    "gzip in a url": lambda data: quote(gzip.compress(data, mtime=0), safe="").encode(),
}


def reference_spans(text, group=1):
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def found_in(text):
    secrets, complete = scan_text(text, LIMIT)
    assert complete
    return [
        (secret["kind"], text[secret["start"] : secret["end"]], secret["layers"])
        for secret in secrets
    ]


TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſwd",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "ABCD1234",
    "0123456789ab",
    "é",
    "%41",
    "\\",
    "\n",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=500)
def test_plaintext_findings_match_reference_regardless_of_decoding(text):
    secrets, _ = scan_text(text, LIMIT)
    assert [
        tuple(secret.values())[:3] for secret in secrets if not secret["layers"]
    ] == reference_spans(text)
    assert all(0 <= secret["start"] < secret["end"] <= len(text) for secret in secrets)


@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=3))
@settings(deadline=None, max_examples=400, derandomize=True)
def test_finds_secret_in_nested_encodings(layers):
    data = CONFIG_WITH_SECRET
    for encoding in layers:
        data = ENCODERS[encoding](data)
    prefix = "Voilà, \N{GRINNING FACE} here: "
    secrets, complete = scan_text(f"{prefix}{data.decode()} (the end)", LIMIT)
    spans = [
        (secret["start"], secret["end"])
        for secret in secrets
        if secret["kind"] == "assign"
    ]
    assert (
        complete
        and spans
        and all(
            len(prefix) <= start < end <= len(prefix) + len(data)
            for start, end in spans
        )
    )


def test_decoded_spans_map_to_original_offsets():
    assert found_in("é?q=token%253Dmade%252Dup1&b") == [
        ("assign", "made%252Dup1", ["escapes", "escapes"])
    ]
    obfuscated = "pass\N{ZERO WIDTH SPACE}word\N{FULLWIDTH EQUALS SIGN}madeup1 !"
    assert found_in(obfuscated) == [("assign", "madeup1", ["escapes"])]
    blob = base64.b64encode(b"my token=madeup123 and more").decode()
    assert found_in(f"see /files/v2/{blob}") == [
        ("assign", base64.b64encode(b"madeup123").decode(), ["base64"])
    ]
    compressed = ENCODERS["gzip"](CONFIG_WITH_SECRET * 9).decode().rstrip("=")
    assert (
        found_in(f"{compressed} {compressed}")
        == [("assign", compressed, ["base64", "gzip"])] * 2
    )


def test_decodes_plus_as_space_in_form_data():
    assert found_in("q=password+%3D+%22madeup1%22&b") == [
        ("assign", "madeup1", ["form", "escapes"])
    ]


def test_finds_secret_across_escaped_line_breaks_in_wrapped_base64():
    wrapped = json.dumps(base64.encodebytes(b"x" * 44 + CONFIG_WITH_SECRET).decode())
    assert [(kind, layers) for kind, _, layers in found_in(wrapped)] == [
        ("assign", ["escapes", "lines", "base64"])
    ]


@pytest.mark.parametrize("label", ["b_", "v1-", "key_", "blob-", "session_v1-"])
@pytest.mark.parametrize("encoding", ["base64", "gzip", "deflate"])
def test_prefix_before_base64_does_not_affect_findings(label, encoding):
    blob = ENCODERS[encoding](CONFIG_WITH_SECRET).decode()
    assert found_in(label + blob) == found_in(blob) != []


def test_finds_secrets_in_an_encoded_archive():
    content = CONFIG_WITH_SECRET + b"\nAKIA" + b"X" * 16
    member = tarfile.TarInfo("made-up/settings.txt")
    member.size = len(content)
    findings = found_in(
        base64.b64encode(member.tobuf() + content.ljust(1536, b"\0")).decode()
    )
    assert [(kind, layers) for kind, _, layers in findings] == [
        ("assign", ["base64"]),
        ("access", ["base64"]),
    ]


@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "token=madeup", "\0", "x\0" * 11]),
        max_size=25,
    ).map("".join)
)
@settings(deadline=None, max_examples=500)
def test_finds_all_pattern_matches_in_binary_data(text):
    data = b"\xff" * 400 + text.encode()
    secrets, _ = scan_text(base64.b64encode(data).decode(), LIMIT)
    expected = {
        (kind, start * 4 // 3, -(-end * 4 // 3))
        for kind, start, end in reference_spans(data.decode("latin-1"))
    }
    assert {tuple(secret.values())[:3] for secret in secrets} >= expected


@pytest.mark.parametrize("encoding", [*ENCODERS, "utf-16-le", "utf-16-be"])
def test_recursively_decodes_text_embedded_in_binary_data(encoding):
    payload = (
        ENCODERS[encoding](CONFIG_WITH_SECRET)
        if encoding in ENCODERS
        else CONFIG_WITH_SECRET.decode().encode(encoding)
    )
    findings = found_in(base64.b64encode(b"\xff" * 500 + payload + bytes(500)).decode())
    assert "assign" in [kind for kind, _, _ in findings]


def test_random_bytes_yield_no_findings_and_do_not_exhaust_scan_budget():
    assert scan_text(base64.encodebytes(Random(0).randbytes(50_000)).decode(), 0) == (
        [],
        True,
    )


def test_data_that_decompresses_to_itself_is_scanned_once(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "_decompress",
        lambda layer, limit: ("gzip", layer.encode("latin-1")),
    )
    assert found_in(base64.b64encode(CONFIG_WITH_SECRET).decode())


def test_stops_decompression_bomb_and_reports_incomplete_scan():
    bomb = base64.b64encode(gzip.compress(b" " * 20_000_000)).decode()
    secrets, complete = scan_text(f"{bomb} secret=madeup1", LIMIT)
    assert not complete and [secret["kind"] for secret in secrets] == ["assign"]


def test_redacts_secrets_and_preserves_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"a token='{'0f' * 12}' b AKIA{'X' * 16} c AKIA{'X' * 15}"),
    ]
    result = collect_and_check_passthrough(
        find_secrets(create_documents_df(spark, rows), mask="*")
    )
    expected = [*EDGE_CASE_ROWS, (1, f"a token='*' b * c AKIA{'X' * 15}")]
    assert Counter((row["doc_id"], row["redacted_text"]) for row in result) == Counter(
        expected
    )
    assert [secret["kind"] for row in result for secret in row["secrets"]] == [
        "assign",
        "hex",
        "access",
    ]
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_plan_reports_full_matches_sorted_by_start_offset(spark, tmp_path):
    cases = [
        (None, "", ""),
        ("token=short", "", ""),
        ("\N{GRINNING FACE} PassWord = 'madeup1'", "assign:2:21", "assign:2:21"),
        (f'token = "{"0f" * 12}"', "assign:0:33,hex:9:33", "assign:0:33,hex:9:33"),
        (
            f"AKIA{'X' * 11}TOKEN=madeup1",
            "access:0:20,assign:15:28",
            "access:0:20,assign:15:28",
        ),
        (
            "a token%3Dmadeup1 secret:madeup2",
            "assign:18:32",
            "assign:2:17,assign:18:32",
        ),
        ("token=+madeup12345%20", "assign:0:18", "assign:0:18"),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    create_documents_df(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = (
        plans.secret_findings(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("base_sha256", "spans")
    )
    assert result_df.collect() == [
        (sha256(plaintext_spans.encode()).hexdigest(), spans)
        for _, plaintext_spans, spans in cases
    ]


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir"])
def test_plan_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = {
        row.doc_id: row for row in plans.secret_findings(spark, data_dir).collect()
    }
    for document in read_table_rows(data_dir, "documents"):
        row, spans = result[document["doc_id"]], reference_spans(
            document["text"], group=0
        )
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
