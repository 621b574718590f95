"""Tests for strict JSON parsing and locating records in payloads. The malformed documents are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crosscurrent.functions.json_text import (
    decode,
    decode_envelope,
    is_json,
    extract_raw_member,
    unescape,
)
from crosscurrent.functions.payloads import locate_records
from crosscurrent.operators import extraction, responses
from tests import brute_force
from tests.support import rows, table

RECORD = {"period_start": "2020-01", "value": "1"}
OTHER_RECORD = {"PERIOD": "2020-02", "Obs_Value": 2}

json_documents = st.recursive(
    st.none() | st.integers(0, 1) | st.sampled_from(["é \\u00e9", '}, "data": 1']),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(
        st.sampled_from(["observations", "Period", "data", "a"]), children, max_size=3
    ),
)
property_test_settings = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


@pytest.mark.parametrize(
    ("data", "path"),
    [
        (
            {"series": [{"last_update_date": "x", "observations": [RECORD]}]},
            "/series/0/observations",
        ),
        ({"rows": [OTHER_RECORD], "observations": [RECORD]}, "/observations"),
        ({"z": [RECORD], "a": [OTHER_RECORD]}, "/z"),
        (
            {"series": [{"observations": []}, {"observations": [OTHER_RECORD]}]},
            "/series/1/observations",
        ),
        ({"series": [{"period_type": "M", "observations": [RECORD]}]}, "/series"),
        ([OTHER_RECORD], ""),
        ({"observations": [], "rows": [RECORD]}, None),
        ({"rows": [1, RECORD]}, None),
        (json.dumps([RECORD]), None),
    ],
)
def test_locate_records_returns_expected_path(data, path):
    assert locate_records(data)[0] == path


@property_test_settings
@given(json_documents)
def test_locate_records_matches_brute_force(data):
    assert locate_records(data) == brute_force.find_records({"data": data})


@property_test_settings
@given(json_documents, json_documents, st.sampled_from([None, 2]))
def test_extract_raw_member_preserves_values_and_order(sibling, data, indent):
    text = json.dumps(
        {"before": sibling, "data": data, "after": sibling}, indent=indent
    )
    assert json.dumps(
        json.loads(extract_raw_member(unescape(text), "data"))
    ) == json.dumps(data)


def test_is_json_matches_python_parser(spark):
    rng = random.Random(0)
    tokens = [
        *'{}[],:"\\ \n\t-.e01',
        '"a"',
        "null",
        "true",
        "NaN",
        "'a'",
        '"a":',
        "/**/",
        " ",
        "\\u12",
    ]
    texts = {
        "",
        "1,2",
        '1,"a":2',
        "[]]",
        "{}{}",
        "Infinity",
        "﻿1",
        '{"a":1,"a":2}',
        "1e999",
        '"\\ud800"',
    }
    for _ in range(20000):
        text = rng.choice(["", '{"a":[1,"b"]}', "[1.5,{}]", '"a"'])
        offset = rng.randint(0, len(text))
        inserted = "".join(rng.choices(tokens, k=rng.randint(0, 3)))
        texts.add(text[:offset] + inserted + text[offset + rng.randint(0, 1) :])
    df = spark.createDataFrame([(text,) for text in [None, *texts]], "text string")
    for text, is_valid in df.select("text", is_json(F.col("text"))).collect():
        assert is_valid == (
            brute_force.parse_json(text) is not brute_force.INVALID
        ), text


def test_is_json_distinguishes_decoder_limits_from_malformed_input(spark):
    valid_texts = [
        "[" * 1001 + "]" * 1001,
        '{"a":' * 50_000 + "1" + "}" * 50_000,
        "9" * 5000,
    ]
    df = spark.createDataFrame(
        [(text + suffix,) for text in valid_texts for suffix in ("", "]")],
        "text string",
    )
    assert [
        is_valid for (is_valid,) in df.select(is_json(F.col("text"))).collect()
    ] == [True, False] * 3


@pytest.mark.parametrize(
    "text",
    [
        '{"a" : [1, {}, [ ]], "b":"]"}',
        "[1,]",
        "[,1]",
        "[1 2]",
        '{"a"}',
        "{1:2}",
        '{"a":1,}',
        "[}",
        "NaN",
        "[[]",
    ],
)
def test_decode_is_independent_of_nesting_depth(text):
    decoded = decode("[" * 30_000 + text + "]" * 30_000)
    for _ in range(30_000 if decoded else 0):
        (decoded,) = decoded
    assert decoded == decode(text)


def test_decode_envelope_preserves_numeric_precision():
    envelope = decode_envelope('{"data": [1.10, 12345678901234567890.123456]}')
    assert envelope["data"] == ["1.10", "12345678901234567890.123456"]


def test_only_non_ascii_characters_are_unescaped():
    assert unescape(r'"ก 😀 \\u0e01 " \n \ud800"') == r'"ก 😀 \\u0e01 " \n \ud800"'


def test_lone_surrogates_and_deep_nesting_do_not_fail_jobs(spark):
    contents = {
        "half_pair": '{"data":{"\\ud800":[{"period\\udc00":"\\ud800"}]}}',
        "deep": '{"data":' + "[" * 1500 + json.dumps(RECORD) + "]" * 1500 + "}",
        "bottomless": '{"data":' + "[" * 1_000_000,
    }
    files_df = table(spark, "raw_files", contents.items())
    outcomes = rows(extraction.scan_cells(files_df), "file_name", "outcome")
    assert outcomes == [
        ("bottomless", "unreadable"),
        ("deep", "found"),
        ("half_pair", "found"),
    ]
    assert (
        responses.profile_json_paths(files_df)
        .filter(F.col("json_path") == "$" + "[]" * 1500 + ".value")
        .count()
        == 1
    )


def test_deeply_nested_response_is_compared_and_compacted(spark):
    body = "[" * 30_000 + "]" * 30_000
    files_df = table(
        spark,
        "raw_files",
        [(f"a_2025-01-0{day}.json", f'{{"data":{body}}}') for day in (1, 2)],
    )
    assert rows(responses.flag_unchanged_fetches(files_df), "unchanged") == [
        (False,),
        (True,),
    ]
    assert extract_raw_member(f'{{"data":{body} }}', "data") == body
