"""Track revisions to published figures across fetches.

Records are first deduplicated to one per figure and day or quarter, so the date range bounds every window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import percent_change
from crosscurrent.functions.months import calendar_year, month_number, quarter_end
from crosscurrent.operators.cleaning import (
    figure_keys,
    file_order_key,
    keep_first,
    keep_latest,
    latest_fetch_order_key,
    valid_records,
)
from crosscurrent.schema import ENTITY_KEYS, Keys


def build_revision_history(records: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of fetch days on which a figure had the same value.

    ``valid_to`` is exclusive, and null for the current version.
    """
    keys = figure_keys(by)
    fetch_window = Window.partitionBy(*keys).orderBy("fetched_at")
    daily_records = keep_first(valid_records(records), [*by, "fetched_at"]).withColumns(
        {
            "previous": F.lag("value").over(fetch_window),
            "day_no": F.row_number().over(fetch_window),
            "n_days": F.count("*").over(
                fetch_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    return daily_records.filter(~F.col("value").eqNullSafe(F.col("previous"))).select(
        *keys,
        F.row_number().over(fetch_window).alias("version_no"),
        "value",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(fetch_window).alias("valid_to"),
        (
            F.coalesce(F.lead("day_no").over(fetch_window), F.col("n_days") + 1)
            - F.col("day_no")
        ).alias("n_fetch_days"),
    )


def vintage_totals(records: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Return point-in-time annual totals as of the end of each quarter with at least one fetch.

    Forward-filling every figure into every later quarter would multiply the row count. Instead, each
    quarter's deltas are summed per year and accumulated, and only the annual totals are forward-filled.
    """
    year_keys = [*by, "metric", "yr"]
    quarters = (
        records.select(quarter_end("fetched_at").alias("end"))
        .distinct()
        .agg(F.collect_list("end"))
        .scalar()
    )
    valid_df = valid_records(records).withColumn("quarter", quarter_end("fetched_at"))
    latest_per_quarter = (
        keep_latest(valid_df, [*by, "quarter"])
        .withColumn("yr", calendar_year())
        .repartition(*year_keys)
    )
    previous_value = F.lag("value").over(
        Window.partitionBy(*year_keys, "period").orderBy("quarter")
    )
    changes = (
        latest_per_quarter.withColumn("previous", previous_value)
        .groupBy(*year_keys, "quarter")
        .agg(
            F.count_if(F.col("previous").isNull()).alias("n_added"),
            F.sum(F.col("value") - F.zeroifnull("previous")).alias("change"),
        )
    )
    quarter_window = Window.partitionBy(*year_keys).orderBy("quarter")
    totals = changes.withColumns(
        {
            "n_periods": F.sum("n_added").over(quarter_window),
            "total": F.sum("change").over(quarter_window),
            "superseded": F.lead("quarter").over(quarter_window),
        }
    )
    as_of = F.col("as_of")
    superseded = F.col("superseded")
    return (
        totals.withColumn("quarters", quarters)
        .withColumn("as_of", F.explode("quarters"))
        .filter(
            (as_of >= F.col("quarter")) & (superseded.isNull() | (as_of < superseded))
        )
        .select("as_of", *year_keys, "n_periods", "total")
    )


def ignored_revisions(records: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Return the years whose total after keep-first deduplication includes figures that were later revised."""
    figures = (
        valid_records(records)
        .groupBy(*figure_keys(by))
        .agg(
            F.min(file_order_key())["value"].alias("kept"),
            F.min(latest_fetch_order_key())["value"].alias("latest"),
        )
    )
    yearly_totals = figures.groupBy(*by, "metric", calendar_year()).agg(
        F.count("*").alias("n_periods"),
        F.count_if(F.col("kept") != F.col("latest")).alias("n_revised"),
        F.sum("kept").alias("kept_total"),
        F.sum("latest").alias("latest_total"),
    )
    change_pct = percent_change(F.col("latest_total"), F.col("kept_total"))
    return yearly_totals.filter(F.col("n_revised") > 0).withColumn(
        "change_pct", change_pct
    )


def revisions_by_age(records: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Count refetches and upward and downward revisions by metric and figure age in whole years."""
    previous_value = F.lag("value").over(
        Window.partitionBy(*figure_keys(by)).orderBy("fetched_at")
    )
    refetches = (
        keep_first(valid_records(records), [*by, "fetched_at"])
        .withColumn("change", F.col("value") - previous_value)
        .dropna(subset="change")
    )
    age_years = F.floor((month_number("fetched_at") - month_number("period")) / 12)
    return refetches.groupBy("metric", age_years.alias("age_years")).agg(
        F.count("*").alias("n_refetches"),
        F.count_if(F.col("change") > 0).alias("n_raised"),
        F.count_if(F.col("change") < 0).alias("n_lowered"),
        (100 * F.count_if(F.col("change") != 0) / F.count("*")).alias("revised_pct"),
    )
