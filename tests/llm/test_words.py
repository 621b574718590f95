import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crosscurrent.llm.rows import prepare_documents
from crosscurrent.llm.words import Ragged, chunk_slices, split_words
from tests.llm.corpus import words
from tests.support import rows


@settings(deadline=None)
@given(st.lists(st.text("aAbÉ \t\n\r\x0b\x0c\x1c\x85\xa0\0😀"), min_size=2))
def test_splits_sliced_array_on_ascii_whitespace(texts):
    vocabulary, token_ids = split_words(pc.ascii_lower(pa.array(texts))[1:])
    assert [vocabulary.take(ids).to_pylist() for ids in token_ids.runs()] == [
        words(text) for text in texts[1:]
    ]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=9)))
def test_chunks_cover_all_values_and_round_trip_through_ragged(values):
    binary_array = pa.array(values, pa.binary())
    parts = [
        Ragged.from_binary(binary_array[chunk], "u1").to_binary().to_pylist()
        for chunk in chunk_slices(binary_array, 10)
    ]
    assert sum(parts, []) == values


def test_prepare_documents_returns_one_valid_utf8_text_per_id(spark):
    input_rows = [
        (1, b"b"),
        (1, b"a"),
        (1, None),
        (2, None),
        (None, b"lost"),
        (3, b"bad \xff"),
        (3, b"bad \xff"),
    ]
    docs = spark.createDataFrame(input_rows, "doc_id int, row binary").withColumn(
        "text", F.col("row").cast("string")
    )
    assert rows(prepare_documents(docs)) == [(1, "a"), (2, ""), (3, "bad \ufffd")]
