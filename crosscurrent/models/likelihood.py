"""Estimate the probability that an entity has its first crossover in the next year.

The log gap between the channels is extrapolated one year ahead at its recent rate of change.
A logistic regression trained on earlier years maps that projection to a probability. Gap and rate
form a single feature, because one common shock in the training years would distort separate coefficients.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import array_median, quotient
from crosscurrent.functions.months import calendar_year
from crosscurrent.operators.crossovers import is_ahead
from crosscurrent.operators.reshape import repartition_by_series
from crosscurrent.schema import ENTITY_KEYS, DEFAULT_CHANNEL_PAIR, Keys, ChannelPair

# Log value ratio beyond which a channel is treated as far behind and the feature saturates.
_MAX_GAP = 5.0


def yearly_cases(
    wide: DataFrame,
    channel_pair: ChannelPair = DEFAULT_CHANNEL_PAIR,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Return one row per entity and year with both values, as long as the challenger has never been ahead.

    ``projected_gap`` uses only the entity's rows through that year. The label ``crossed`` indicates whether
    the challenger was ahead in the next year, and is null if that year has no row with both values.
    """
    incumbent, challenger = (F.col(name) for name in channel_pair.values)
    log_ratio = F.when(
        (incumbent > 0) & (challenger > 0), F.log(quotient(challenger, incumbent))
    )
    periods = wide.select(
        *by, "period", is_ahead(channel_pair).alias("ahead"), log_ratio.alias("ratio")
    )

    def median_gap(first_month: int, last_month: int) -> Column:
        return array_median(
            F.collect_list(
                F.when(
                    F.month("period").between(first_month, last_month), F.col("ratio")
                )
            )
        )

    yearly_gaps = (
        repartition_by_series(periods.dropna(subset="ahead"), by)
        .groupBy(*by, calendar_year())
        .agg(
            F.bool_or("ahead").alias("ahead"),
            median_gap(1, 12).alias("gap"),
            median_gap(1, 4).alias("opening_gap"),
            median_gap(9, 12).alias("closing_gap"),
        )
    )
    entity_window = Window.partitionBy(*by).orderBy("yr")
    yr = F.col("yr")
    gap = F.col("gap")
    closing_gap = F.col("closing_gap")
    inter_year_rate = (gap - F.lag(gap).over(entity_window)) / (
        yr - F.lag(yr).over(entity_window)
    )
    intra_year_rate = 1.5 * (closing_gap - F.col("opening_gap"))
    cases = yearly_gaps.withColumns(
        {
            "has_crossed": F.max("ahead").over(entity_window),
            "crossed": F.when(
                F.lead(yr).over(entity_window) == yr + 1,
                F.lead("ahead").over(entity_window),
            ),
            "speed": F.coalesce(
                (inter_year_rate + intra_year_rate) / 2,
                inter_year_rate,
                intra_year_rate,
                F.lit(0.0),
            ),
        }
    )
    projected_gap = F.tanh(
        (F.coalesce(closing_gap, gap, F.lit(-_MAX_GAP)) + F.col("speed")) / _MAX_GAP
    )
    return cases.filter(~F.col("has_crossed")).select(
        *by, yr, projected_gap.alias("projected_gap"), "crossed"
    )


def _add_feature_vector(cases: DataFrame) -> DataFrame:
    return cases.withColumn("features", array_to_vector(F.array("projected_gap")))


def train(cases: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the labelled cases."""
    labelled = cases.dropna(subset="crossed").select(
        "projected_gap", F.col("crossed").cast("double").alias("label")
    )
    # A weak prior of one neutral case per class keeps the fit defined when a class is missing.
    prior = cases.sparkSession.range(2, numPartitions=1).select(
        F.lit(0.0).alias("projected_gap"), F.col("id").cast("double").alias("label")
    )
    training_data = labelled.withColumn("weight", F.lit(1.0)).unionByName(
        prior.withColumn("weight", F.lit(0.1))
    )
    return LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4).fit(
        _add_feature_vector(training_data)
    )


def score(
    model: LogisticRegressionModel, cases: DataFrame, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Return each case's next-year crossover ``probability``, rounded to six decimal places, and its label."""
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(_add_feature_vector(cases)).select(
        *by, "yr", probability.alias("probability"), "crossed"
    )
