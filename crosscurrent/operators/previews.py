"""Truncated previews of large results for reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.schema import ENTITY_KEYS, Keys


def head_and_tail(
    df: DataFrame,
    time_col: str,
    max_rows: int = 30,
    edge_rows: int = 5,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Return each entity's first and last ``edge_rows`` rows by ``time_col``, or all if it has at most ``max_rows``.

    ``section`` is ``all``, ``head`` or ``tail``; ``row_no`` and ``n_rows`` refer to the untruncated result.
    """
    time_window = Window.partitionBy(*by).orderBy(time_col)
    numbered = df.withColumns(
        {
            "row_no": F.row_number().over(time_window).cast("long"),
            "n_rows": F.count("*").over(
                time_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    row_no, n_rows = F.col("row_no"), F.col("n_rows")
    section = (
        F.when(n_rows <= max_rows, "all")
        .when(row_no <= edge_rows, "head")
        .when(row_no > n_rows - edge_rows, "tail")
    )
    metric_cols = df.drop(*by, time_col).columns
    return numbered.filter(section.isNotNull()).select(
        *by, time_col, row_no, n_rows, section.alias("section"), *metric_cols
    )
