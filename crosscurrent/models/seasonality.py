"""Fixed month-of-year seasonal factors, computed with window functions over a single shuffle by series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import array_median, quotient
from crosscurrent.operators.reshape import monthly_totals
from crosscurrent.schema import ENTITY_KEYS, Keys


def seasonal_factors(long: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Return twelve factors per series: each month's median ratio to a centred 12-month moving average, scaled to mean 1."""
    series_keys = [*by, "metric"]
    ordered_window = Window.partitionBy(*series_keys).orderBy("month")

    def cumsum_at(offset: int) -> Column:
        return F.lead("running", offset, 0).over(ordered_window)

    # The 13-month sum plus the inner 11-month sum equals 24 times the centred moving average.
    is_contiguous = (
        F.lead("month", 6).over(ordered_window) - F.lag("month", 6).over(ordered_window)
        == 12
    )
    ratios = (
        monthly_totals(long, ["value"], series_keys)
        .withColumn("running", F.sum("value").over(ordered_window))
        .withColumn(
            "weighted",
            F.when(
                is_contiguous,
                cumsum_at(6) - cumsum_at(-7) + cumsum_at(5) - cumsum_at(-6),
            ),
        )
        .filter(F.col("weighted") > 0)
        .withColumn("ratio", 24 * quotient(F.col("value"), F.col("weighted")))
    )
    medians = ratios.groupBy(
        *series_keys, (F.pmod("month", F.lit(12)) + 1).alias("month_no")
    ).agg(
        F.count("*").alias("n_ratios"),
        array_median(F.collect_list("ratio")).alias("median"),
    )
    series_window = Window.partitionBy(*series_keys)
    return (
        medians.withColumns(
            {
                "n_months": F.count("*").over(series_window),
                "mean": F.avg("median").over(series_window),
            }
        )
        .filter((F.col("n_months") == 12) & (F.col("mean") > 0))
        .select(
            *series_keys,
            "month_no",
            "n_ratios",
            (F.col("median") / F.col("mean")).alias("factor")
        )
    )
