"""Analysis and chart jobs: build the standard reports from the stored wide table."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.operators import crossovers, growth, tickets
from crosscurrent.operators.previews import head_and_tail
from crosscurrent.operators.reshape import repartition_by_series
from crosscurrent.plans.parallel import run_in_parallel
from crosscurrent.schema import ENTITY_KEYS, DEFAULT_CHANNEL_PAIR, Keys, require_columns
from crosscurrent.sources.tables import publish


class Report(NamedTuple):
    """A transformation of the wide table and the time column used to sort its output."""

    compute: Callable[..., DataFrame]
    time: str


ANALYSES = {
    "annual_growth": Report(growth.annual_growth, "yr"),
    "average_ticket": Report(tickets.average_ticket, "yr"),
    "volume_index": Report(growth.volume_index, "period"),
    "crossover_months": Report(crossovers.first_months_ahead, "crossover_month"),
}
CHARTS = {
    "chart_value_crossover": Report(crossovers.marked_values, "period"),
    "chart_average_ticket": Report(tickets.complete_year_tickets, "yr"),
}


def publish_report(
    wide: DataFrame, output: str, name: str, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Overwrite and return the table for one analysis or chart, sorted by time within each entity."""
    require_columns(
        wide, [*by, "period", *DEFAULT_CHANNEL_PAIR.metrics], "the wide table"
    )
    report = (ANALYSES | CHARTS)[name]
    result = report.compute(wide, by=by)
    sorted_df = (
        repartition_by_series(result, by).sortWithinPartitions(*by, report.time)
        if by
        else result.orderBy(report.time)
    )
    return publish(sorted_df, f"{output}/{name}")


def run_analyses(
    wide: DataFrame, output: str, by: Keys = ENTITY_KEYS
) -> dict[str, DataFrame]:
    """Publish every analysis, each with a head-and-tail ``NAME_preview``, and return the results by name."""

    def publish_with_preview(name: str) -> DataFrame:
        result = publish_report(wide, output, name, by)
        publish(
            head_and_tail(result, ANALYSES[name].time, by=by),
            f"{output}/{name}_preview",
        )
        return result

    return dict(
        zip(
            ANALYSES,
            run_in_parallel(
                wide.sparkSession,
                *[partial(publish_with_preview, name) for name in ANALYSES],
            ),
        )
    )


def prepare_charts(
    wide: DataFrame, output: str, by: Keys = ENTITY_KEYS
) -> dict[str, DataFrame]:
    """Publish the data for every chart and return the results by name."""
    tasks = [partial(publish_report, wide, output, name, by) for name in CHARTS]
    return dict(zip(CHARTS, run_in_parallel(wide.sparkSession, *tasks)))


def stack_results(results: dict[str, DataFrame], by: Keys = ENTITY_KEYS) -> DataFrame:
    """Unpivot and union all analyses into ``analysis``, ``period``, ``figure`` and ``amount``. Years map to January 1."""

    def unpivot_result(name: str, result: DataFrame) -> DataFrame:
        time_col = ANALYSES[name].time
        period = (
            F.make_date("yr", F.lit(1), F.lit(1))
            if time_col == "yr"
            else F.col(time_col)
        )
        amount_cols = [
            F.col(column).cast("double")
            for column in result.drop(*by, time_col).columns
        ]
        labelled = result.select(
            *by, F.lit(name).alias("analysis"), period.alias("period"), *amount_cols
        )
        return labelled.unpivot([*by, "analysis", "period"], None, "figure", "amount")

    return reduce(
        DataFrame.unionByName,
        [unpivot_result(name, result) for name, result in results.items()],
    )


def build_yearly_report(results: dict[str, DataFrame]) -> DataFrame:
    """Join each entity's annual volumes, growth and ticket sizes with its first crossover date."""
    first_crossovers = (
        results["crossover_months"]
        .groupBy("entity_id")
        .agg(F.min("crossover_month").alias("first_crossover"))
    )
    yearly = results["annual_growth"].join(
        results["average_ticket"], ["entity_id", "yr"]
    )
    return yearly.join(first_crossovers, "entity_id", "left")
