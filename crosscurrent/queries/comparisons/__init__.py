"""Aggregate and compare payments across entities, provinces and channels."""

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import channels, rollups
from crosscurrent.operators.hierarchy import roll_up_hierarchy
from crosscurrent.operators.tickets import ticket_quantiles
from crosscurrent.sources.inputs import load


def _load_payments_and_entities(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "payments"), load(spark, folder, "entities")


def _load_figures_and_units(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "observations_long"), load(spark, folder, "metric_units")


def national_transition(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all entities into one monthly series with its volume index and first crossover."""
    return rollups.national_series(load(spark, folder, "payments"))


def national_annual_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise national annual volumes, growth and average ticket sizes for both channels."""
    return rollups.national_years(load(spark, folder, "payments"))


def province_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up annual volumes and ticket sizes by province and kind, with subtotals and a national total."""
    return rollups.province_rollup(*_load_payments_and_entities(spark, folder))


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate annual figures for each entity, including all of its descendants."""
    return roll_up_hierarchy(*_load_payments_and_entities(spark, folder))


def decline_by_era(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate of cheque decline by entity kind before, during and after 2020-21."""
    return rollups.decline_by_era(*_load_payments_and_entities(spark, folder))


def fastest_decliners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten entities with the steepest decline in cheque use per province and year."""
    return rollups.fastest_decliners(*_load_payments_and_entities(spark, folder))


def crossover_diffusion(spark: SparkSession, folder: str) -> DataFrame:
    """Track how many of each province's entities have reached the crossover by each month."""
    return rollups.crossover_diffusion(*_load_payments_and_entities(spark, folder))


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's annual share of transaction volume and value."""
    return channels.channel_mix(*_load_figures_and_units(spark, folder))


def channel_pair_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """For each channel pair, find the first period in which one channel's value exceeded the other's."""
    return channels.pair_crossovers(*_load_figures_and_units(spark, folder))


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ticket size quantiles across entities and months to show variation hidden by the national average."""
    return ticket_quantiles(load(spark, folder, "payments"))
