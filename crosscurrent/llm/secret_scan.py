"""Find and redact credentials, including those inside nested URL, Unicode, base64 and compression layers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from crosscurrent.llm import decoding
from crosscurrent.llm.rows import sanitise_text

# Maps each kind of secret to (pattern, minimum length). The secret is the last capture group, or else the whole match.
RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
KINDS = (*RULES, "encoded", "opaque")
PLACEHOLDER = "[REDACTED]"

# Decoded output is limited to a base number of characters plus a multiple of the input length.
_BASE_CHARACTER_BUDGET = 16 << 20
_MAX_EXPANSION = 16

_COMPILED_RULES = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in RULES.items()
}
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in RULES.values()), *decoding.PATTERNS]
)
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_FINDINGS_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | {"rule": pa.string(), "layers": pa.list_(pa.string())})
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    rule: str | None
    layers: list[str]


def _iter_rule_matches(
    text: str, whole_matches: bool
) -> Iterator[tuple[str, int, int]]:
    for rule, (pattern, min_length) in _COMPILED_RULES.items():
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                yield rule, match.start() if whole_matches else start, end


def scan_text(text: str, whole_matches: bool = False) -> list[Finding]:
    """Return the secrets found in ``text``, sorted by start offset and then in the order of ``KINDS``."""
    findings = {}
    for layer in decoding.layers(
        text, _BASE_CHARACTER_BUDGET + _MAX_EXPANSION * len(text)
    ):
        for rule, start, end in (
            [(None, 0, 1)]
            if layer.text is None
            else _iter_rule_matches(layer.text, whole_matches)
        ):
            kind = rule if not layer.parent else "encoded" if rule else "opaque"
            span = layer.origin(start, end)
            findings.setdefault(
                (rule, span), Finding(kind, *span, rule, layer.encodings())
            )
    return sorted(
        findings.values(),
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _scan_batch(
    texts: pa.StringArray, whole_matches: bool = False
) -> Iterator[tuple[str | None, list[Finding]]]:
    """Yield each text with its findings.

    A single regex prefilter skips texts that no rule or decoder could match, yielding ``(None, [])`` for them.
    """
    for text, is_candidate in zip(
        texts, pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    ):
        content = text.as_py() if is_candidate else None
        yield content, scan_text(content, whole_matches) if is_candidate else []


def _redact_findings(text: str, findings: list[Finding], placeholder: str) -> str:
    clean_segments, position = [], 0
    for finding in findings:
        if finding.start >= position:
            clean_segments.append(text[position : finding.start])
        position = max(position, finding.end)
    return placeholder.join([*clean_segments, text[position:]])


def find_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Add a ``secrets`` column: an array of structs with ``kind``, ``start``, ``end``, ``rule`` and ``layers``.

    Spans are end-exclusive code point offsets into the original text and may overlap; the span of an
    assignment covers its value. The kind of a plaintext secret is its rule name. A secret found only after
    decoding the ``layers`` has kind ``encoded`` and spans the encoded text. Content that would decode to more
    than 16 Mi characters plus 16 times the text length, such as a decompression bomb, is reported as
    ``opaque`` rather than treated as clean. Null or empty text yields an empty array.

    With ``whole_matches``, the span of an assignment starts at its keyword instead.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [findings for _, findings in _scan_batch(texts, whole_matches)],
            _FINDINGS_TYPE,
        )

    return docs.withColumn("secrets", scan_texts(sanitise_text()))


def redact(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace each ``find_secrets`` span in ``text`` with ``placeholder``, merging overlapping spans.

    Texts without findings are left unchanged.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = [
            _redact_findings(text, findings, placeholder) if findings else None
            for text, findings in _scan_batch(texts)
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", F.coalesce(redact_texts(sanitise_text()), "text"))
