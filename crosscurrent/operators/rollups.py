"""Compare and aggregate entities by province, by kind and nationally.

Provinces and kinds can be heavily skewed, so rows are pre-aggregated per entity before joining entity
attributes. Groups are then aggregated, ranked or limited on the map side.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.bitsets import bit_mask, block, count_set_bits
from crosscurrent.functions.months import month_number, month_start
from crosscurrent.operators.crossovers import first_period_ahead, with_crossover_flag
from crosscurrent.operators.growth import (
    annual_growth,
    full_year_growth,
    with_volume_index,
)
from crosscurrent.operators.hot_keys import exact_quantiles, number_rows
from crosscurrent.operators.reshape import annual_totals, sum_columns
from crosscurrent.operators.tickets import average_ticket, ticket
from crosscurrent.schema import DEFAULT_CHANNEL_PAIR, ChannelPair
from crosscurrent.sources.scratch import checkpoint


def _with_entity_attributes(
    df: DataFrame, entities: DataFrame, *attributes: str
) -> DataFrame:
    """Left join the given entity attributes, which are null for unmatched entities."""
    return df.join(entities.select("entity_id", *attributes), "entity_id", "left")


def national_series(
    wide: DataFrame, rivals: ChannelPair = DEFAULT_CHANNEL_PAIR
) -> DataFrame:
    """Aggregate all entities to one row per month, with volume indexes and a flag for the first crossover."""
    block_totals = wide.groupBy(
        F.trunc("period", "month").alias("period"), block("entity_id")
    ).agg(
        F.bit_or(bit_mask("entity_id")).alias("reporting"), *sum_columns(rivals.metrics)
    )
    monthly = block_totals.groupBy("period").agg(
        count_set_bits("reporting").alias("n_entities"), *sum_columns(rivals.metrics)
    )
    return with_crossover_flag(with_volume_index(monthly, rivals, by=()), rivals, by=())


def national_years(
    wide: DataFrame, rivals: ChannelPair = DEFAULT_CHANNEL_PAIR
) -> DataFrame:
    """Compute annual volumes, growth and ticket sizes from the combined monthly totals of all entities."""
    monthly = checkpoint(
        wide.groupBy(F.trunc("period", "month").alias("period")).agg(
            *sum_columns(rivals.metrics)
        )
    )
    return annual_growth(monthly, rivals, by=()).join(
        average_ticket(monthly, rivals, by=()), "yr"
    )


def province_rollup(
    wide: DataFrame, entities: DataFrame, rivals: ChannelPair = DEFAULT_CHANNEL_PAIR
) -> DataFrame:
    """Roll up annual volumes and ticket sizes by province and kind. ``grain`` distinguishes subtotals from null keys."""
    base_totals = (
        _with_entity_attributes(
            annual_totals(wide, rivals.metrics), entities, "province", "kind"
        )
        .groupBy("province", "kind", "yr")
        .agg(F.count("*").alias("n_entities"), *sum_columns(rivals.metrics))
    )
    # Ordered by grouping_id, whose bits mark the columns excluded from the grouping set.
    grains = {
        "province_kind": ["province", "kind"],
        "province": ["province"],
        "kind": ["kind"],
        "national": [],
    }
    rollup = base_totals.groupingSets(
        [["yr", *columns] for columns in grains.values()], "yr", "province", "kind"
    ).agg(
        F.grouping_id().cast("int").alias("level"),
        *sum_columns(["n_entities", *rivals.metrics]),
    )
    return rollup.select(
        F.get(F.lit(list(grains)), "level").alias("grain"),
        "province",
        "kind",
        "yr",
        "n_entities",
        *[F.col(f"{channel}_volume").alias(f"{channel}_vol") for channel in rivals],
        *[ticket(channel).alias(f"{channel}_avg") for channel in rivals],
    )


def decline_by_era(
    wide: DataFrame,
    entities: DataFrame,
    channel: str = DEFAULT_CHANNEL_PAIR.incumbent,
    shock_years: tuple[int, int] = (2020, 2021),
) -> DataFrame:
    """Compute exact quartiles of full-year volume growth per kind before, during and after ``shock_years``."""
    era = (
        F.when(F.col("yr") < shock_years[0], "before")
        .when(F.col("yr") <= shock_years[1], "shock")
        .otherwise("after")
    )
    growth_rates = _with_entity_attributes(
        full_year_growth(wide, f"{channel}_volume"), entities, "kind"
    )
    growth_rates = growth_rates.select(
        "kind", era.alias("era"), "change_pct", "entity_id"
    )
    return (
        number_rows(growth_rates, ["kind", "era"], ["change_pct", "entity_id"])
        .groupBy("kind", "era")
        .agg(
            F.count_distinct("entity_id").alias("n_entities"),
            F.count("*").alias("n_years"),
            F.count_if(F.col("change_pct") < 0).alias("n_falling"),
            *exact_quantiles(
                "change_pct", {"p25_pct": 0.25, "median_pct": 0.5, "p75_pct": 0.75}
            ),
        )
    )


def fastest_decliners(
    wide: DataFrame,
    entities: DataFrame,
    k: int = 10,
    channel: str = DEFAULT_CHANNEL_PAIR.incumbent,
) -> DataFrame:
    """Return the top ``k`` entities per province and year by percentage volume decline between consecutive full years."""
    declines = full_year_growth(wide, f"{channel}_volume").filter(
        F.col("total") < F.col("previous_total")
    )
    rank = F.row_number().over(
        Window.partitionBy("province", "yr").orderBy("change_pct", "entity_id")
    )
    ranked = _with_entity_attributes(declines, entities, "province").withColumn(
        "place", rank
    )
    return ranked.filter(F.col("place") <= k).select(
        "province",
        "yr",
        "place",
        "entity_id",
        F.col("total").alias(f"{channel}_vol"),
        F.col("previous_total").alias("previous_vol"),
        "change_pct",
    )


def crossover_diffusion(
    wide: DataFrame, entities: DataFrame, rivals: ChannelPair = DEFAULT_CHANNEL_PAIR
) -> DataFrame:
    """Count new and cumulative entity crossovers per province for every month in the table's date range."""
    month_spine = wide.agg(
        F.sequence(month_number(F.min("period")), month_number(F.max("period")))
    ).scalar()
    first_crossovers = wide.groupBy("entity_id").agg(
        month_number(first_period_ahead(rivals)).alias("month")
    )
    counts = (
        _with_entity_attributes(first_crossovers, entities, "province")
        .groupBy("province", "month")
        .count()
    )
    month_entry = F.when(F.col("month").isNotNull(), F.struct("month", "count"))
    province_counts = counts.groupBy("province").agg(
        F.sum("count").alias("n_entities"),
        F.map_from_entries(F.collect_list(month_entry)).alias("by_month"),
    )
    monthly = (
        province_counts.withColumn("calendar", month_spine)
        .withColumn("month", F.explode("calendar"))
        .select(
            "province",
            month_start("month").alias("period"),
            "n_entities",
            F.zeroifnull(F.try_element_at("by_month", F.col("month"))).alias("n_new"),
        )
    )
    cumulative = monthly.withColumn(
        "n_crossed",
        F.sum("n_new").over(Window.partitionBy("province").orderBy("period")),
    )
    return cumulative.withColumn(
        "crossed_pct", 100 * F.col("n_crossed") / F.col("n_entities")
    )
