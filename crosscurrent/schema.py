"""Terminology and table schemas shared by all jobs.

An *entity* reports one *series* per metric. A *figure* is the value of a series in one period.
The *long* table has one row per figure; the *wide* table has one row per entity and period and
one column per metric. A *record* is a raw figure as fetched: unparsed and possibly duplicated.

Operators identify an entity by the key columns in ``by``; ``by=()`` treats the table as a single entity.

Both tables have at most one row per series and day, so a series is bounded by its date range
regardless of table size and is safe to use as a window partition. Records and files are unbounded,
so they are reduced by partial aggregation before any step processes a whole group.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

Keys = Sequence[str]

ENTITY_KEYS = ("entity_id",)
FIGURE_TYPE = "decimal(28,6)"
TOTAL_TYPE = "decimal(38,6)"

CHANNELS = ("cheque", "mobile", "card", "ewallet", "wire")

# Converts billion baht per thousand transactions to baht per transaction.
TICKET_SCALE = 1_000_000


def channel_metric_names(channels: Sequence[str]) -> list[str]:
    """Return the volume and value metric names for each channel."""
    return [
        f"{channel}_{measure}"
        for channel in channels
        for measure in ("volume", "value")
    ]


class ChannelPair(NamedTuple):
    """Two payment channels to compare: the established channel and the one replacing it."""

    incumbent: str
    challenger: str

    @property
    def volumes(self) -> list[str]:
        return [f"{channel}_volume" for channel in self]

    @property
    def values(self) -> list[str]:
        return [f"{channel}_value" for channel in self]

    @property
    def metrics(self) -> list[str]:
        return channel_metric_names(self)


DEFAULT_CHANNEL_PAIR = ChannelPair("cheque", "mobile")

SCHEMAS = {
    "entities": "entity_id bigint, entity_name string, kind string, province string, parent_id bigint",
    "metric_units": "metric string, channel string, measure_kind string, unit string, unit_factor bigint",
    "series_list": "dataset string, series_code string, start_period date, end_period date",
    "search_keywords": "dataset string, keyword string",
    "api_replies": "dataset string, attempt int, replied_at timestamp_ntz, status int, elapsed_ms int, body string",
    "metric_registry": "prefix string, entity_id bigint, metric string",
    "raw_files": "file_name string, content string",
    "catalog_responses": "entity_id bigint, fetched_at date, body string",
    "raw_records": (
        "entity_id bigint, metric string, source string, fetched_at date, pos int, "
        "period_raw string, value_raw string, loaded_at timestamp_ntz"
    ),
    "observations_long": f"entity_id bigint, period date, metric string, value {FIGURE_TYPE}",
    "payments": "entity_id bigint, period date, "
    + ", ".join(f"{name} {FIGURE_TYPE}" for name in DEFAULT_CHANNEL_PAIR.metrics),
}


def require_columns(df: DataFrame, columns: Sequence[str], description: str) -> None:
    """Raise ``ValueError`` listing any required ``columns`` missing from ``df``."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{description} lacks the columns {', '.join(missing_columns)}"
        )
