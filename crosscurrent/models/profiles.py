"""Feature vectors that describe each entity's shift between channels over time, independent of its size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import quotient
from crosscurrent.operators.reshape import repartition_by_series
from crosscurrent.schema import ENTITY_KEYS, DEFAULT_CHANNEL_PAIR, ChannelPair


def share_profiles(
    wide: DataFrame,
    years: Sequence[int] = range(2019, 2025),
    channel_pair: ChannelPair = DEFAULT_CHANNEL_PAIR,
) -> DataFrame:
    """Return the challenger's yearly share of the two channels' combined value, as ``share_YEAR`` columns.

    Only periods where both values are positive are included. Entities missing any of the years are dropped.
    """
    incumbent, challenger = (F.col(name) for name in channel_pair.values)
    in_range = F.col("period").between(
        f"{min(years):04}-01-01", f"{max(years):04}-12-31"
    )
    yearly_shares = (
        repartition_by_series(
            wide.filter(in_range & (incumbent > 0) & (challenger > 0)), ENTITY_KEYS
        )
        .groupBy("entity_id", F.year("period").alias("yr"))
        .agg(
            quotient(F.sum(challenger), F.sum(challenger) + F.sum(incumbent)).alias(
                "share"
            )
        )
    )
    share_cols = [
        F.max(F.when(F.col("yr") == year, F.col("share"))).alias(f"share_{year}")
        for year in years
    ]
    return yearly_shares.groupBy("entity_id").agg(*share_cols).dropna()
