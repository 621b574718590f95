"""Parse, deduplicate and audit fetched records, and track the publisher's revisions."""

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import auditing, cleaning, revisions
from crosscurrent.sources.inputs import load
from crosscurrent.sources.scratch import new_scratch_path
from crosscurrent.sources.tables import publish


def _load_records(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "raw_records")


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by series and period, keeping the first valid record and each key's record count."""
    return cleaning.keep_first_with_duplicate_counts(
        cleaning.valid_records(_load_records(spark, folder))
    )


def dedupe_keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by series and period, keeping the most recently fetched valid record."""
    return cleaning.keep_latest(cleaning.valid_records(_load_records(spark, folder)))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the load outcomes of all records per series."""
    return auditing.load_audit(_load_records(spark, folder))


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every version of each figure with its effective date range, and read the table back."""
    return publish(
        revisions.build_revision_history(_load_records(spark, folder)),
        f"{new_scratch_path(spark, 'history')}/revision_history",
    )


def vintage_annual_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual totals as of each past quarter end, for reconciling historical reports."""
    return revisions.vintage_totals(_load_records(spark, folder))


def ignored_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare annual totals under keep-first deduplication with totals from the latest revisions."""
    return revisions.ignored_revisions(_load_records(spark, folder))


def revisions_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise revisions by figure age to determine the lookback window for routine fetches."""
    return revisions.revisions_by_age(_load_records(spark, folder))


def approx_refetch_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate redundant fetching by comparing rows fetched with distinct figures added per month."""
    return auditing.refetch_overlap(_load_records(spark, folder))


def frequent_rejected_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the most frequently rejected placeholder values to help prioritise new cleaning rules."""
    return auditing.frequent_rejected_values(_load_records(spark, folder))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of accepted and rejected records per metric for manual review."""
    return auditing.stratified_sample(_load_records(spark, folder))
