import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crosscurrent.llm import packing, queries
from crosscurrent.llm.subwords import JsonTokenizer, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import rows


@pytest.fixture(scope="module")
def tokenizer():
    return queries.training_tokenizer()


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids + [1]


def reference_window_loads(sizes: list[int], n_windows: int) -> list[int]:
    partitions = [[0] * (n_windows - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return [load for load in partitions[0] if load]


@pytest.mark.parametrize("n_windows", [2, 3, 7, 25, 80])
def test_differencing_matches_reference_karmarkar_karp(n_windows):
    sizes = random.Random(n_windows).sample(range(1, 10**9), 60)
    assert [
        load for load, _ in packing.partition_by_differencing(sizes, n_windows)
    ] == reference_window_loads(sizes, n_windows)


def test_adds_window_when_differencing_exceeds_capacity():
    assert [
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 2)
    ] == [14, 16]
    assert [
        len(packing.pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15)
    ] == [2, 3]


@given(st.lists(st.integers(1, 20), max_size=50))
def test_packs_each_item_once_within_window_capacity(sizes):
    windows = packing.pack_windows(sizes, 20)
    assert sorted(sum(windows, [])) == list(range(len(sizes)))
    assert all(0 < sum(sizes[item] for item in items) <= 20 for items in windows)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.text("aΣİe\u0301's1 \n\xa0.")
        | st.sampled_from(EDGE_CASE_TEXTS[1:-1]),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, ids_of, texts):
    assert [
        token_ids.tolist() for token_ids in tokenizer.encode(pa.array(texts)).runs()
    ] == list(map(ids_of, texts))


def test_latin_letters_and_trailing_punctuation_match_full_text_encoding(
    tokenizer, ids_of
):
    text = " ".join(
        f"{chr(code)}a{chr(code)}{punct}"
        for code in range(0x180)
        for punct in ["", *".,;:!?'"]
    )
    assert tokenizer.encode(pa.array([text])).values.tolist() == ids_of(text)


def test_full_word_cache_does_not_change_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr("crosscurrent.llm.subwords._CACHED_WORDS", 8)
    tokenizer = queries.training_tokenizer()
    rng = random.Random(1)
    for text in [prose(rng, 30) for _ in range(4)]:
        assert tokenizer.encode(pa.array([text])).values.tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_round_trips():
    path = vocabulary_path("byte_bpe_50k.json")
    text = "Two  spaces,\n\ta tab é"
    *ids, eos_id = JsonTokenizer(path, 50256).encode(pa.array([text])).values.tolist()
    assert (Tokenizer.from_file(path).decode(ids), eos_id) == (text, 50256)


def test_packed_pieces_covers_each_token_once_with_low_padding(
    spark, sample_folder, ids_of
):
    pieces_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for piece in queries.packed_pieces(spark, sample_folder).collect():
        pieces_by_doc[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for doc in queries.read(spark, sample_folder, "documents").collect():
        ids = np.array(ids_of(doc.text), "<u4")
        chunks = [
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        ]
        expected = [
            (start, len(chunk), zlib.crc32(chunk), len(ids)) for start, chunk in chunks
        ]
        assert sorted(piece[1:5] for piece in pieces_by_doc.pop(doc.doc_id)) == expected
    token_counts = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
        token_counts.append(sum(lengths))
    assert (
        not pieces_by_doc
        and max(token_counts) <= 2048
        and np.mean(token_counts) > 0.97 * 2048
    )


def test_edge_cases_round_trip_through_assembled_sequences(spark, tokenizer, ids_of):
    docs = make_documents(spark, EDGE_CASE_TEXTS).withColumns(
        {name: F.lit("clash") for name in ("ids", "shard", "lot", "offset")}
    )
    packed = packing.pack_pieces(packing.split_into_pieces(docs, tokenizer, 100), 100)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed, 100, pad_id=7).collect()
    }
    ids_by_doc = defaultdict(list)
    for doc_id, _, length, sequence, offset in rows(
        packed, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        ids_by_doc[doc_id] += np.frombuffer(sequences[sequence].ids, "<u4")[
            offset : offset + length
        ].tolist()
    assert list(ids_by_doc.values()) == list(map(ids_of, EDGE_CASE_TEXTS))
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [7] * padding
        )
    assert rows(
        packing.pack_pieces(
            packing.split_into_pieces(docs.repartition(5), tokenizer, 100), 100
        )
    ) == rows(packed)
    assert (
        packing.pack_pieces(packing.split_into_pieces(docs.limit(0), tokenizer)).count()
        == 0
    )


@pytest.mark.parametrize("doc_id", [5, None])
def test_heavily_duplicated_rows_are_all_packed_and_spread_across_shards(
    spark, tokenizer, doc_id
):
    docs = spark.range(5000, numPartitions=2).withColumns(
        {"doc_id": F.lit(doc_id).cast("long"), "text": F.lit("a")}
    )
    pieces = packing.split_into_pieces(docs, tokenizer)
    assert max(rows(pieces.groupBy("shard").count(), "count")) < (1300,)
    assert len(set(rows(packing.pack_pieces(pieces), "sequence_id", "offset"))) == 5000
