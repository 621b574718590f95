# All credentials in this file are fake test values.
import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from functools import reduce
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crosscurrent.llm import decoding, queries
from crosscurrent.llm.secret_scan import find_secrets, scan_text, redact
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import get_executed_plan

SECRET = 'password = "madeUp+123"'
ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "all url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "references": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "base64": lambda text: b64(text.encode()),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "utf-16": lambda text: b64(text.encode("utf-16-le")),
    "gzip": lambda text: b64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: b64(zlib.compress(text.encode())),
    "bzip2": lambda text: b64(bz2.compress(text.encode())),
    "xz": lambda text: b64(lzma.compress(text.encode())),
    "zstandard": lambda text: b64(zstandard.compress(text.encode())),
    "gzip in a url": lambda text: quote(gzip.compress(text.encode(), mtime=0), safe=""),
    "zstandard in a url": lambda text: quote(
        zstandard.compress(text.encode()), safe=""
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_nested_encodings_are_decoded_and_mapped_to_source_span(encodings):
    encoded = reduce(lambda text, name: ENCODERS[name](text), encodings, SECRET)
    findings = [
        finding
        for finding in scan_text(f"😀 see {encoded} there")
        if finding.rule == "assign"
    ]
    assert findings and all(finding.kind == "encoded" for finding in findings)
    assert all(
        6 <= finding.start < finding.end <= 6 + len(encoded) for finding in findings
    )


@pytest.mark.parametrize(
    ("before", "secret", "after", "layers"),
    [
        ("?a=%20&token%3D", "abc%2Bdef", "&b=1", ["url"]),
        ("token%25253D", "abcdef", "", ["url", "url", "url"]),
        ('{\\"secret\\": \\"', "abcdef", '\\"}', ["unicode"]),
        ("ｔｏｋｅｎ＝", "ab\u200bcdef", "\u200b!", ["unicode"]),
        (
            "https://host.",
            "example/v1/" + b64(f" {ACCESS_KEY_ID} ".encode()),
            "?x",
            ["base64"],
        ),
        (
            "mail:\n",
            base64.encodebytes(f"{'x ' * 24}{ACCESS_KEY_ID}".encode()).decode().strip(),
            "\n\n",
            ["base64"],
        ),
        (
            "",
            ENCODERS["all url"](ENCODERS["gzip"](SECRET)),
            " end",
            ["url", "base64", "compressed"],
        ),
        (
            quote("ｔｏｋｅｎ＝"),
            quote("ab\u200bcdeｆ"),
            "&b=1",
            ["url", "unicode", "unicode"],
        ),
        (
            "😀 ?a=",
            quote(zlib.compress(SECRET.encode())),
            "&b=%20",
            ["url", "compressed"],
        ),
        (
            "😀 ?a=",
            quote(bz2.compress(SECRET.encode())),
            "&b=%20",
            ["url", "compressed"],
        ),
        (
            "",
            b64(b"v1:" + gzip.compress(SECRET.encode(), mtime=0)),
            "",
            ["base64", "compressed"],
        ),
    ],
)
def test_spans_map_to_exact_source_offsets(before, secret, after, layers):
    (finding,) = scan_text(before + secret + after)
    assert (finding.start, finding.end, finding.layers) == (
        len(before),
        len(before + secret),
        layers,
    )


@pytest.mark.parametrize("codec", [gzip, zlib, bz2, lzma, zstandard])
def test_scans_concatenated_compressed_streams(codec):
    filler = str(random.Random(0).sample(range(3000), 3000)).encode()
    concatenated = b64(codec.compress(filler) + codec.compress(SECRET.encode() * 9))
    layers = decoding.layers(concatenated, 10**6)
    assert any(
        layer.text == SECRET * 9 and layer.encodings() == ["base64", "compressed"]
        for layer in layers
    )
    assert [finding[:4] for finding in scan_text(concatenated)] == [
        ("encoded", 0, len(concatenated), "assign")
    ]


def test_truncated_stream_is_partially_decoded():
    truncated = b64(gzip.compress(f"{SECRET} {list(range(3000))}".encode())[:999])
    assert scan_text(truncated) == [
        ("encoded", 0, len(truncated), "assign", ["base64", "truncated"])
    ]


def test_nesting_depth_is_unlimited():
    (finding,) = scan_text(
        reduce(lambda text, _: ENCODERS["zlib"](text), range(40), SECRET)
    )
    assert finding.layers == ["base64", "compressed"] * 40


def test_plaintext_secret_next_to_escape_is_reported_once():
    assert [
        finding.kind
        for finding in scan_text(f"a%20b {SECRET} {b64(b'harmless words only')}")
    ] == ["assign"]


def test_repeated_secret_is_reported_at_each_occurrence():
    assert len(scan_text(" and ".join([ENCODERS["gzip"](SECRET)] * 3))) == 3


def test_detects_decompression_cycle(monkeypatch):
    monkeypatch.setattr(
        decoding,
        "_decompressed",
        lambda layer, _: [layer.child(layer.text, "compressed", 0, 4)],
    )
    assert [layer.text for layer in decoding.layers("loop", 10**9)] == ["loop", "loop"]


def test_payload_over_decode_limit_is_reported_as_opaque():
    decompression_bomb = b64(bz2.compress(b" " * (20 << 20)))
    assert [finding[:3] for finding in scan_text(f"a {decompression_bomb} b")] == [
        ("opaque", 2, 2 + len(decompression_bomb))
    ]
    deeply_nested = "token%" + "25" * 20_000 + "3Dabcdef"
    assert ("opaque", 2, 2 + len(deeply_nested)) in [
        finding[:3] for finding in scan_text(f"a {deeply_nested} b")
    ]


def test_query_matches_reference_spans(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀 API_KEY':  '{ACCESS_KEY_ID}' Token={'ab12' * 6} {'f' * 23} {ACCESS_KEY_ID[:-1]}",
        "token=token:abcdefg secret=short to\u212aen=abcdefg passwd\t=abcdefg",
        "word " * 100_000 + SECRET,
    ]
    make_documents(spark, texts).withColumn("secrets", F.lit(1)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.secret_spans(spark, str(tmp_path))
    for row, text in zip(sorted(result.collect()), texts, strict=True):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
    assert get_executed_plan(result).count("scan_texts(") == 1


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    make_documents(spark, [f"😀 Token = '{'ab12' * 6}' secret%3Dabcdef"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,) = queries.secret_spans(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
    assert row.spans == "assign:2:35,hex:11:35,encoded:37:52"
    assert row.base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()


def test_redaction_removes_all_findings_and_preserves_other_text(spark):
    secrets = [
        f"a token={'0f' * 16} b {ENCODERS['xz'](ACCESS_KEY_ID)} c",
        SECRET,
        SECRET,
    ]
    docs = make_documents(spark, EDGE_CASE_TEXTS + secrets).withColumn(
        "doc_id", F.lit(None).cast("long")
    )
    redacted = [
        "a token=[REDACTED] b [REDACTED] c",
        'password = "[REDACTED]"',
        'password = "[REDACTED]"',
    ]
    assert [row.text for row in redact(docs).collect()] == EDGE_CASE_TEXTS + redacted
    assert not any(row.secrets for row in find_secrets(redact(docs)).collect())
    assert find_secrets(redact(docs.limit(0))).count() == 0
