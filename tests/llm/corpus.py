"""Small synthetic corpora and reference implementations for verifying results."""

import random
import re
import string

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "an ber ci do é fu ga hi jo ka lu mé no ö pa qui ri so tu ve".split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\nLeading and trailing\n\n",
    "no\xa0break\u2003em\x1cseparator\x85next\0null",
    "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301x 😀 漢字 <|endoftext|> it's 12,345",
    "x" * 30_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def prose(chance: random.Random, n_words: int) -> str:
    """Generate sentences and paragraphs of synthetic words mixed with a few common stop words."""
    parts, is_sentence_start = [], True
    for _ in range(n_words):
        word = "".join(chance.choices(_SYLLABLES, k=chance.randint(2, 3)))
        word = (
            chance.choice(["the", "of", "and", "a", "in"])
            if chance.random() < 0.3
            else word
        )
        separator = chance.choices([" ", ", ", ". ", ".\n"], [80, 6, 10, 4])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def junk(chance: random.Random, n_words: int) -> str:
    """Generate low-quality text: symbol-heavy prose, all-caps prose or a single repeated word."""
    text = prose(chance, n_words)
    return chance.choice(
        [text.replace(" ", "### "), text.upper().replace(" ", "!! "), "Spam " * n_words]
    )


def make_documents(spark, texts, sources=None) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    sources = sources or ["web"] * len(texts)
    rows = [
        (i, text, "xx", sources[i], None if text is None else len(text))
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def components(node_ids, edges) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    groups = {node: {node} for node in node_ids}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src].update(dst_group := groups[dst])
            groups.update(dict.fromkeys(dst_group, groups[src]))
    return {node: min(group) for node, group in groups.items()}
