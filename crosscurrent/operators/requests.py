"""Build API requests and resolve their outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscurrent.functions.json_text import is_json
from crosscurrent.functions.months import month_number
from crosscurrent.sources import api

EXCERPT_LENGTH = 500


def _invalid_reason() -> Column:
    start = F.col("start_period")
    end = F.col("end_period")
    return (
        F.when(F.col("series_code").isNull(), "no_series_code")
        .when(start.isNull() | end.isNull(), "no_date")
        .when(start > end, "reversed_range")
    )


def invalid_series(series_list: DataFrame) -> DataFrame:
    """Return the series that cannot be split into request windows, each with a ``reason``."""
    return series_list.withColumn("reason", _invalid_reason()).dropna(subset="reason")


def valid_series(series_list: DataFrame) -> DataFrame:
    """Return the series that have a series code and a valid date range."""
    return series_list.filter(_invalid_reason().isNull())


def request_windows(
    series_list: DataFrame, max_months: int = api.RECORD_CAP
) -> DataFrame:
    """Split each valid series' date range into consecutive windows of at most ``max_months``.

    The API silently drops records beyond its limit. ``request_name`` includes the zero-padded
    window number so that archived files sort chronologically.
    """
    month_span = month_number("end_period") - month_number("start_period")
    windows = (
        valid_series(series_list)
        .select(
            "*",
            F.posexplode(F.sequence(F.lit(0), month_span, F.lit(max_months))).alias(
                "index", "offset"
            ),
        )
        .withColumn("window_no", F.col("index") + 1)
        .withColumn("window_start", F.add_months("start_period", "offset"))
    )
    return windows.filter(F.col("window_start") <= F.col("end_period")).select(
        "dataset",
        "window_no",
        F.format_string("%s_w%04d", "dataset", "window_no").alias("request_name"),
        "series_code",
        "window_start",
        F.least(
            F.date_sub(F.add_months("start_period", F.col("offset") + max_months), 1),
            "end_period",
        ).alias("window_end"),
    )


def _build_requests(rows: DataFrame, path: str, **params: Column) -> DataFrame:
    entries = [
        part
        for name, value in params.items()
        for part in (F.lit(name), value.cast("string"))
    ]
    return rows.select(
        "dataset",
        F.lit(path).alias("path"),
        F.create_map(*entries).cast("map<string,string>").alias("params"),
    )


def observation_requests(series_list: DataFrame) -> DataFrame:
    """Build one request per listed date range, without validating or splitting it."""
    params = {
        name: F.col(name) for name in ("series_code", "start_period", "end_period")
    }
    return _build_requests(
        series_list, api.OBSERVATIONS_PATH, **params, sort_by=F.lit("asc")
    )


def search_requests(keywords: DataFrame) -> DataFrame:
    """Build one search request per keyword; matching happens server-side."""
    return _build_requests(keywords, api.SEARCH_PATH, keyword=F.col("keyword"))


def all_requests(series_list: DataFrame, keywords: DataFrame) -> DataFrame:
    """Build all requests, deduplicated by ``dataset`` with precedence search > observation > catalog."""
    catalog = series_list.sparkSession.range(1, numPartitions=1).select(
        F.lit("series_catalog").alias("dataset")
    )
    requests = (
        _build_requests(catalog, api.CATALOG_PATH)
        .withColumn("precedence", F.lit(1))
        .unionByName(
            observation_requests(series_list).withColumn("precedence", F.lit(2))
        )
        .unionByName(search_requests(keywords).withColumn("precedence", F.lit(3)))
    )
    return requests.groupBy("dataset").agg(
        *[F.max_by(name, "precedence").alias(name) for name in ("path", "params")]
    )


def resolve_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Apply the retry policy to a response log and add each request's outcome.

    ``outcome`` is ``ok``, ``not_json`` or, if no attempt got a non-error response, ``exhausted``.
    ``attempts`` and ``status`` come from the attempt that ended the request. A successful response
    includes its ``body``, and a non-JSON response includes an ``excerpt`` of it.
    """
    attempt = F.col("attempt")
    status = F.col("status")
    body = F.col("body")
    is_terminal = ~is_error(status)
    outcome = F.when(
        is_terminal, F.when(is_json(body), "ok").otherwise("not_json")
    ).otherwise("exhausted")
    terminal_attempts = responses.filter(
        attempt.between(1, api.MAX_ATTEMPTS)
        & (is_terminal | (attempt == api.MAX_ATTEMPTS))
    )
    classified = terminal_attempts.withColumn("outcome", outcome).withColumns(
        {
            "excerpt": F.when(
                F.col("outcome") == "not_json", F.substring(body, 1, EXCERPT_LENGTH)
            ),
            "body": F.when(F.col("outcome") == "ok", body),
        }
    )
    # Use one aggregate per column so column pruning keeps bodies out of the shuffle unless the caller reads them.
    outcomes = classified.groupBy("dataset").agg(
        F.min(attempt).alias("attempts"),
        *[
            F.min_by(name, attempt).alias(name)
            for name in ("outcome", "status", "excerpt", "body")
        ],
    )
    return requests.join(outcomes, "dataset", "left").fillna(
        {"outcome": "exhausted", "attempts": api.MAX_ATTEMPTS}
    )


def is_error(status: Column) -> Column:
    """Return whether an HTTP status is an error, or null if the request timed out."""
    return status.between(api.ERROR_STATUSES[0], api.ERROR_STATUSES[-1])
