"""Tests that grouping runs in small tasks, even if all records come from one input split. The records are synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from crosscurrent.operators import cleaning, reshape
from crosscurrent.operators.hot_keys import repartition_and_group
from tests.support import configured, get_executed_plan, rows, table

MONTH = date(2020, 1, 1)


@pytest.fixture
def records(spark):
    """Return two fetches of one observation for each of 1,000 entities, in a single partition."""
    return spark.range(2000, numPartitions=1).selectExpr(
        "id % 1000 AS entity_id",
        "'cheque_volume' AS metric",
        "concat('file_', id div 1000) AS source",
        "date_add(date'2025-01-01', int(id div 1000)) AS fetched_at",
        "0 AS pos",
        "'2020-01' AS period_raw",
        "string(id) AS value_raw",
    )


def scan_stage_sorts_or_aggregates(df: DataFrame) -> bool:
    """Return whether the executed plan sorts or aggregates in the scan stage."""
    scan_stage = (
        get_executed_plan(df).partition("Range (")[0].rpartition("Exchange ")[2]
    )
    return bool(re.search("Sort|Aggregate", scan_stage))


def test_repartition_and_group_splits_skewed_partition_and_keeps_null_keys(spark):
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, NULL) AS key"
    )
    with configured(spark, {"adaptive.advisoryPartitionSizeInBytes": "32k"}):
        sums_df = repartition_and_group(skewed_df, ["key"]).sum("id")
        assert re.search("AQEShuffleRead.*skewed", get_executed_plan(sums_df))
        assert rows(sums_df) == rows(skewed_df.groupBy("key").sum("id"))


def test_deduplication_with_reject_counts_shuffles_before_grouping(records):
    deduplicated_df = cleaning.keep_first_with_reject_counts(records)
    assert not scan_stage_sorts_or_aggregates(deduplicated_df)
    assert rows(deduplicated_df) == [
        (entity, "cheque_volume", MONTH, entity, 0) for entity in range(1000)
    ]


@pytest.mark.parametrize(
    ("keep", "revision"), [(cleaning.keep_first, 0), (cleaning.keep_latest, 1000)]
)
def test_deduplication_shuffles_before_grouping(records, keep, revision):
    deduplicated_df = keep(cleaning.valid_records(records))
    assert not scan_stage_sorts_or_aggregates(deduplicated_df)
    assert rows(deduplicated_df, "entity_id", "value") == [
        (entity, entity + revision) for entity in range(1000)
    ]


def test_union_sources_shuffles_before_grouping(records, monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = reshape.checkpoint
    monkeypatch.setattr(
        reshape,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    combined_df = reshape.union_sources({"records": cleaning.valid_records(records)})
    assert not scan_stage_sorts_or_aggregates(checkpointed_dfs[0])
    assert rows(combined_df, "value", "n_values") == [
        (value, 2) for value in range(2000)
    ]
