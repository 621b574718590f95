"""Profile archived API responses: structure, units, completeness and duplicates."""

import decimal
import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.cells import parse_period, parse_value
from crosscurrent.functions.json_text import JsonNumber
from crosscurrent.functions.payloads import (
    PERIOD_KEYWORD,
    RECORD_LIST_KEY,
    at,
    extract_cells,
    find_key,
    locate_records,
)
from crosscurrent.operators.envelopes import read_envelopes, filter_valid_file_names
from crosscurrent.operators.ownership import is_candidate_file, match_files_to_series
from crosscurrent.schema import ENTITY_KEYS, Keys
from crosscurrent.sources import api

# Default JSON paths to the series in an observation response and the matches in a search response.
_SERIES_JSON_PATH = ("data", "result", "series")
_MATCHES_JSON_PATH = ("data", "result", "matches")

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
}


def _filter_json_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("file_name").endswith(".json"))


def flatten_known_path(files: DataFrame) -> DataFrame:
    """Flatten all series at the default JSON path to one row per observation, without filtering or deduplicating."""

    def extract_series(envelope: dict, text: str) -> Iterator[dict]:
        for index, series in enumerate(
            at(envelope, *_SERIES_JSON_PATH, kind=list) or []
        ):
            records = at(series, RECORD_LIST_KEY, kind=list) or []
            header = {
                "series_no": index,
                "series_code": at(series, "series_code"),
                "unit": at(series, "unit"),
            }
            yield {
                **header,
                "periods": extract_cells(records, "period_start"),
                "values": extract_cells(records, "value"),
            }

    schema = "series_no int, series_code string, unit string, periods array<string>, values array<string>"
    series = read_envelopes(_filter_json_files(files), extract_series, schema)
    return series.select(
        "*", F.posexplode(F.arrays_zip("periods", "values")).alias("pos", "record")
    ).select(
        "file_name",
        "series_no",
        "pos",
        "series_code",
        "unit",
        parse_period(F.col("record.periods")).alias("period"),
        parse_value(F.col("record.values")).alias("value"),
    )


def response_spans(files: DataFrame, min_records: int = 0) -> DataFrame:
    """Return the requested and received period ranges of each response with at least ``min_records`` records."""

    def extract_span(envelope: dict, text: str) -> Iterator[dict]:
        _, records = locate_records(envelope["data"])
        if len(records) >= min_records:
            params = {
                name: at(envelope, "params", name)
                for name in ("series_code", "start_period", "end_period")
            }
            yield {
                **params,
                "periods": extract_cells(
                    records, find_key(at(records, 0, kind=dict), PERIOD_KEYWORD)
                ),
            }

    schema = "series_code string, start_period string, end_period string, periods array<string>"
    responses = read_envelopes(_filter_json_files(files), extract_span, schema)
    return responses.withColumn("periods", F.transform("periods", parse_period)).select(
        "file_name",
        "series_code",
        F.size("periods").cast("long").alias("n_records"),
        F.array_min("periods").alias("first_period"),
        F.array_max("periods").alias("last_period"),
        parse_period(F.col("start_period")).alias("start_period"),
        parse_period(F.col("end_period")).alias("end_period"),
    )


def find_truncated_responses(files: DataFrame, cap: int = api.RECORD_CAP) -> DataFrame:
    """Return responses that hit the API's record cap before the end of their range, with the date to resume from."""
    capped = response_spans(files, cap).withColumn(
        "next_start", F.date_add("last_period", 1)
    )
    return capped.filter(F.col("next_start") <= F.col("end_period")).select(
        "file_name",
        "series_code",
        "n_records",
        "last_period",
        "next_start",
        "end_period",
    )


def _normalize_unit(column: str) -> Column:
    return F.lower(F.trim(column))


def check_units(
    files: DataFrame,
    registry: DataFrame,
    metric_units: DataFrame,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Compare each series' declared units with the expected unit, and summarize the files that declare each one."""

    def extract_first_unit(envelope: dict, text: str) -> Iterator[dict]:
        yield {"unit": at(envelope, *_SERIES_JSON_PATH, 0, "unit")}

    units = read_envelopes(
        files.filter(is_candidate_file()), extract_first_unit, "unit string"
    )
    declared = (
        match_files_to_series(files, registry, by)
        .join(
            units.withColumn(
                "declared_unit", F.nullif(_normalize_unit("unit"), F.lit(""))
            ),
            "file_name",
        )
        .groupBy(*by, "metric", "declared_unit")
        .agg(
            F.count("*").alias("n_files"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )
    expected = metric_units.select(
        "metric", _normalize_unit("unit").alias("expected_unit")
    )
    units_match = F.col("declared_unit") == F.col("expected_unit")
    verdict = (
        F.when(units_match, "match").when(~units_match, "mismatch").otherwise("unknown")
    )
    return declared.join(expected, "metric", "left").select(
        *by,
        "metric",
        "declared_unit",
        "expected_unit",
        verdict.alias("verdict"),
        "n_files",
        "first_file",
        "last_file",
    )


def search_candidates(
    files: DataFrame, series_list: DataFrame, cap: int = api.SEARCH_CAP
) -> DataFrame:
    """Return the series codes in each search's latest readable response, flagging those in ``series_list``.

    ``capped`` is true if every search that returned the code reached the API's result limit.
    """

    def extract_matches(envelope: dict, text: str) -> Iterator[dict]:
        hits = at(envelope, *_MATCHES_JSON_PATH, kind=list) or []
        yield {
            "hits": [(at(hit, "series_code"), at(hit, "series_name")) for hit in hits]
        }

    search_files = filter_valid_file_names(
        files.filter(F.col("file_name").startswith("search_"))
    )
    responses = read_envelopes(
        search_files,
        extract_matches,
        "hits array<struct<series_code:string,series_name:string>>",
    )
    hits = (
        filter_valid_file_names(responses)
        .filter(F.col("dataset").startswith("search_"))
        .groupBy("dataset")
        .agg(F.max_by("hits", "fetched_at").alias("hits"))
        .select(
            "dataset",
            (F.size("hits") >= cap).alias("capped"),
            F.posexplode("hits").alias("index", "hit"),
        )
        .select("dataset", "capped", (F.col("index") + 1).alias("rank"), "hit.*")
        .dropna(subset="series_code")
    )
    candidates = hits.groupBy("series_code").agg(
        F.count_distinct("dataset").alias("n_searches"),
        F.min(F.struct("rank", "dataset", "series_name")).alias("best"),
        F.bool_and("capped").alias("capped"),
    )
    listed_codes = (
        series_list.select("series_code").distinct().withColumn("listed", F.lit(True))
    )
    return candidates.join(listed_codes, "series_code", "left").select(
        "series_code",
        "best.series_name",
        "n_searches",
        F.col("best.rank").alias("best_rank"),
        F.col("best.dataset").alias("best_search"),
        "capped",
        F.col("listed").isNotNull().alias("listed"),
    )


def profile_json_paths(files: DataFrame) -> DataFrame:
    """Return each JSON path and type in the responses, with value and file counts and an example file."""

    def count_paths(envelope: dict, text: str) -> list[dict]:
        counts = Counter()
        level = {"$": [envelope["data"]]}
        while level:
            next_level = defaultdict(list)
            for path, nodes in level.items():
                for node in nodes:
                    counts[path, type(node)] += 1
                    if type(node) is list:
                        next_level[f"{path}[]"] += node
                    elif type(node) is dict:
                        for key, child in node.items():
                            next_level[f"{path}.{key}"].append(child)
            level = next_level
        return [
            {"json_path": path, "json_type": _JSON_TYPES[node_type], "n": n}
            for (path, node_type), n in counts.items()
        ]

    per_file_counts = read_envelopes(
        files, count_paths, "json_path string, json_type string, n bigint"
    )
    return per_file_counts.groupBy("json_path", "json_type").agg(
        F.sum("n").alias("n_values"),
        F.count("*").alias("n_files"),
        F.min("file_name").alias("first_file"),
    )


def flag_unchanged_fetches(files: DataFrame) -> DataFrame:
    """Flag responses that are unchanged since the dataset's previous fetch, and add the start date of each run.

    Responses are compared by a SHA-256 digest of their parsed values, ignoring whitespace, escaping and
    number formatting. A dataset has at most one file per day, which bounds the window partition size.
    """
    exact_context = decimal.Context(
        prec=decimal.MAX_PREC, Emin=decimal.MIN_EMIN, Emax=decimal.MAX_EMAX, traps=[]
    )

    def normalize_number(number: str) -> decimal.Decimal:
        return exact_context.normalize(
            exact_context.plus(exact_context.create_decimal(number))
        )

    def hash_payload(envelope: dict, text: str) -> Iterator[dict]:
        # Traverse breadth-first to avoid the recursion limit. Objects are replaced by their keys, arrays by their length.
        nodes = [envelope["data"]]
        for index, node in enumerate(nodes):
            if type(node) is dict:
                nodes[index] = tuple(node)
                nodes += node.values()
            elif type(node) is list:
                nodes[index] = [len(node)]
                nodes += node
        yield {"digest": hashlib.sha256(repr(nodes).encode()).digest()}

    fetch_window = Window.partitionBy("dataset").orderBy("fetched_at")
    return (
        filter_valid_file_names(
            read_envelopes(
                filter_valid_file_names(files),
                hash_payload,
                "digest binary",
                number=normalize_number,
            )
        )
        .withColumn(
            "unchanged", F.col("digest").eqNullSafe(F.lag("digest").over(fetch_window))
        )
        .withColumn(
            "same_since",
            F.max(F.when(~F.col("unchanged"), F.col("fetched_at"))).over(fetch_window),
        )
        .drop("digest")
    )
