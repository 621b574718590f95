"""Compaction job: compact small envelope files into one typed table, partitioned by fetch day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.operators.envelopes import parse_envelopes
from crosscurrent.plans.parallel import run_in_parallel
from crosscurrent.sources.scratch import staged
from crosscurrent.sources.tables import BY_FETCH_DAY, Table, publish


def compact(files: DataFrame, output: str) -> Table:
    """Load files into the ``responses`` table, overwriting only the partitions for their fetch days.

    Misnamed and unreadable files are listed with their reason in ``quarantined_files``.
    """
    spark = files.sparkSession
    responses = Table(spark, f"{output}/responses", BY_FETCH_DAY)
    with staged(parse_envelopes(files)) as parsed:
        run_in_parallel(
            spark,
            lambda: responses.replace_partitions(
                parsed.filter(F.isnull("reason")).drop("reason")
            ),
            lambda: publish(
                parsed.select("file_name", "reason").dropna(),
                f"{output}/quarantined_files",
            ),
        )
    return responses
