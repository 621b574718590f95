"""Daily refresh pipeline: ingest, clean, analyse and prepare chart data. Restartable between stages."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from crosscurrent.plans import analysis, clean, ingest
from crosscurrent.plans.parallel import run_in_parallel
from crosscurrent.sources import files
from crosscurrent.sources.api import ReplySource
from crosscurrent.sources.archive import Archive
from crosscurrent.sources.tables import Table


def refresh(
    requests: DataFrame,
    source: ReplySource,
    archive: Archive,
    registry: DataFrame,
    run_day: date,
    output: str,
    wave_size: int | None = None,
) -> DataFrame:
    """Run the day's unfinished stages in order and return the yearly report.

    Stages share data only through the archive and the published tables, and each writes a
    completion marker to ``output/runs/DAY``. A rerun after an interruption therefore resumes at
    the first unfinished stage, and the day's request log prevents duplicate requests.
    """
    spark = requests.sparkSession
    run_dir = f"{output}/runs/{run_day.isoformat()}"

    def read_table(name: str) -> DataFrame:
        return Table(spark, f"{output}/{name}").read()

    def run_ingest() -> None:
        log = Table(spark, f"{run_dir}/requests")
        ingest.publish_failures(
            ingest.fetch_into_archive(
                requests, source, archive, run_day, wave_size, log
            ),
            output,
        )

    def run_stage_once(stage: str, stage_fn: Callable[[], object]) -> None:
        if not files.exists(spark, f"{run_dir}/{stage}.done"):
            stage_fn()
            files.create_text_atomically(spark, f"{run_dir}/{stage}.done", "")

    run_stage_once("ingest", run_ingest)
    run_stage_once("clean", lambda: clean.rebuild(archive.files(), registry, output))
    wide_df = read_table("payments")
    run_in_parallel(
        spark,
        partial(
            run_stage_once, "analyse", lambda: analysis.run_analyses(wide_df, output)
        ),
        partial(
            run_stage_once, "charts", lambda: analysis.prepare_charts(wide_df, output)
        ),
    )
    return analysis.build_yearly_report(
        {name: read_table(name) for name in analysis.ANALYSES}
    )
