"""Detect when the challenger channel exceeds the incumbent in transaction value.

Values are compared without conversion, so both must use the same unit; ``channels`` converts units first.
A tie does not count as a lead. No sign change is required: a challenger may lead from the first period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.schema import (
    ENTITY_KEYS,
    DEFAULT_CHANNEL_PAIR,
    TOTAL_TYPE,
    Keys,
    ChannelPair,
)


def is_ahead(rivals: ChannelPair = DEFAULT_CHANNEL_PAIR) -> Column:
    """Return whether the challenger's value exceeds the incumbent's, or null if either is missing."""
    incumbent, challenger = rivals.values
    return F.col(challenger) > F.col(incumbent)


def first_period_ahead(rivals: ChannelPair = DEFAULT_CHANNEL_PAIR) -> Column:
    """Return an aggregate expression for the earliest period in which the challenger leads."""
    return F.min(F.when(is_ahead(rivals), F.col("period")))


def first_months_ahead(
    wide: DataFrame,
    k: int = 3,
    rivals: ChannelPair = DEFAULT_CHANNEL_PAIR,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Return each entity's first ``k`` periods in which the challenger leads. Each task shuffles only its local top ``k``."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("period"))
    earliest = (
        wide.filter(is_ahead(rivals))
        .withColumn("place", row_number)
        .filter(F.col("place") <= k)
    )
    return earliest.select(
        *by, F.col("period").alias("crossover_month"), *rivals.values
    )


def with_crossover_flag(
    wide: DataFrame, rivals: ChannelPair = DEFAULT_CHANNEL_PAIR, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Add ``is_crossover``, true only for each entity's first period in which the challenger leads."""
    crossover_period = first_period_ahead(rivals).over(Window.partitionBy(*by))
    return wide.withColumn("is_crossover", F.col("period").eqNullSafe(crossover_period))


def marked_values(
    wide: DataFrame, rivals: ChannelPair = DEFAULT_CHANNEL_PAIR, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Return both channels' values for every period, including nulls, with the first crossover flagged."""
    return with_crossover_flag(wide.select(*by, "period", *rivals.values), rivals, by)


def lead_spells(
    wide: DataFrame, rivals: ChannelPair = DEFAULT_CHANNEL_PAIR, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Group the periods that have both values into consecutive runs with the same ``leader``.

    ``is_lasting`` is true for an entity's latest run if the challenger leads it.
    """
    incumbent, challenger = (F.col(name) for name in rivals.values)
    period_window = Window.partitionBy(*by).orderBy("period")
    leader = F.when(challenger > incumbent, rivals.challenger).when(
        challenger < incumbent, rivals.incumbent
    )
    periods = (
        wide.filter(incumbent.isNotNull() & challenger.isNotNull())
        .select(
            *by,
            "period",
            leader.otherwise("tie").alias("leader"),
            F.abs(challenger - incumbent).alias("gap")
        )
        .withColumns(
            {
                "starts_spell": ~F.col("leader").eqNullSafe(
                    F.lag("leader").over(period_window)
                ),
                "is_latest": F.lead("period").over(period_window).isNull(),
            }
        )
        .withColumn(
            "spell_no", F.count_if("starts_spell").over(period_window).cast("int")
        )
    )
    return periods.groupBy(*by, "spell_no", "leader").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count("*").alias("n_periods"),
        F.max("gap").cast(TOTAL_TYPE).alias("widest_gap"),
        (F.bool_or("is_latest") & (F.col("leader") == rivals.challenger)).alias(
            "is_lasting"
        ),
    )
