"""Flatten the publisher's category trees, detect changes in them and match keywords against their titles.

A response is *usable* if it is valid JSON with a list at ``result.categories``. Its *categories* are the
objects in that list and in any category's list of ``children``, to any depth.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosscurrent.functions.json_text import decode
from crosscurrent.functions.payloads import at
from crosscurrent.operators.hot_keys import join_skewed
from crosscurrent.sources.scratch import checkpoint

_RESPONSE_KEY = ["entity_id", "fetched_at"]
_CATEGORY_SCHEMA = (
    "entity_id bigint, fetched_at date, position string, category string, title string, parent_category string, "
    "depth int, path string, n_children bigint"
)

# Maximum length of the character n-grams used as the join key between titles and keywords.
_FRAGMENT_LENGTH = 6


def _parse_root_categories(body: str | None) -> list | None:
    return at(decode(body), 0, "result", "categories", kind=list)


def _walk_categories(roots: list) -> Iterator[dict]:
    """Yield every category of a tree in depth-first pre-order."""

    def make_stack_entries(nodes: list | None, parent: dict | None) -> list[tuple]:
        return [
            (node, ordinal, parent)
            for ordinal, node in enumerate(nodes or [], 1)
            if type(node) is dict
        ][::-1]

    stack = make_stack_entries(roots, None)
    while stack:
        node, ordinal, parent = stack.pop()
        title = at(node, "title")
        row = {
            "position": f"{parent['position']}.{ordinal}" if parent else str(ordinal),
            "category": at(node, "category"),
            "title": title,
            "parent_category": parent and parent["category"],
            "depth": parent["depth"] + 1 if parent else 1,
            "path": (f"{parent['path']} > " if parent else "") + (title or ""),
        }
        children = make_stack_entries(at(node, "children", kind=list), row)
        stack += children
        yield row | {"n_children": len(children)}


def current_categories(responses: DataFrame) -> DataFrame:
    """Flatten each entity's latest usable response into one row per category, with its position, depth and path."""
    schema = StructType.fromDDL(_CATEGORY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf("boolean")
    def is_usable(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_root_categories(body.as_py()) is not None for body in bodies],
            pa.bool_(),
        )

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for response in (
            response for batch in batches for response in batch.to_pylist()
        ):
            rows = [
                response | category
                for category in _walk_categories(
                    _parse_root_categories(response.pop("body"))
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    by_entity = responses.filter(is_usable("body")).groupBy("entity_id")
    latest = by_entity.agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("body", "fetched_at").alias("body"),
    )
    return latest.mapInArrow(flatten, schema)


def _parse_category_listing(body: str | None) -> list[tuple] | None:
    """Return ``(code, title, parent)`` for each code's first occurrence, sorted by code, or ``None`` if unusable."""
    if (roots := _parse_root_categories(body)) is None:
        return None
    first_by_code = {}
    for row in _walk_categories(roots):
        first_by_code.setdefault(
            row["category"], (row["title"], row["parent_category"])
        )
    return [
        (code, *first_by_code[code]) for code in sorted(first_by_code.keys() - {None})
    ]


def detect_category_changes(responses: DataFrame) -> DataFrame:
    """Return the codes added, removed, renamed or moved between an entity's consecutive usable responses.

    Most refetches are unchanged, so digests are compared first and only changed listings are exploded and shuffled.
    """
    entry_type = pa.struct(dict.fromkeys(("category", "title", "parent"), pa.string()))

    @F.arrow_udf("array<struct<category:string,title:string,parent:string>>")
    def parse_listings(bodies: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([_parse_category_listing(body.as_py())], pa.list_(entry_type))
                for body in bodies
            ]
        )

    snapshots = checkpoint(
        responses.select(*_RESPONSE_KEY, parse_listings("body").alias("listing"))
    ).dropna(subset="listing")
    # Window partitions stay small: an entity's distinct responses are bounded by the number of fetch dates.
    history_window = Window.partitionBy("entity_id").orderBy("fetched_at")
    comparisons = (
        snapshots.select(
            *_RESPONSE_KEY, F.sha2(F.to_json("listing"), 256).alias("digest")
        )
        .distinct()
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(history_window)
                for name in ("fetched_at", "digest")
            }
        )
        .filter(F.col("digest") != F.col("previous_digest"))
        .select(
            *_RESPONSE_KEY,
            "previous_fetched_at",
            F.explode(F.array("fetched_at", "previous_fetched_at")).alias("day"),
        )
    )
    is_new = F.col("day") == F.col("fetched_at")
    attributes = F.struct("title", "parent")
    version_pairs = (
        comparisons.join(
            snapshots.withColumnRenamed("fetched_at", "day"), ["entity_id", "day"]
        )
        .select(*_RESPONSE_KEY, "previous_fetched_at", "day", F.inline("listing"))
        .groupBy(*_RESPONSE_KEY, "category", "previous_fetched_at")
        .agg(
            F.max(F.when(~is_new, attributes)).alias("old"),
            F.max(F.when(is_new, attributes)).alias("new"),
        )
    )
    is_renamed, is_moved = (
        ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
        for name in ("title", "parent")
    )
    change_type = F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed")
    change_type = (
        change_type.when(is_renamed & is_moved, "renamed_and_moved")
        .when(is_renamed, "renamed")
        .when(is_moved, "moved")
    )
    diff_cols = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in ("title", "parent")
        for side in ("old", "new")
    ]
    changes = version_pairs.select(
        *_RESPONSE_KEY,
        "category",
        "previous_fetched_at",
        change_type.alias("change"),
        *diff_cols,
    )
    return changes.dropna(subset="change")


def _join_on_substring(search_terms: DataFrame, titles: DataFrame) -> DataFrame:
    """Pair each lower-case search term (``needle``) with every ``title`` that contains it.

    Both inputs can grow large, so candidates come from joining term prefixes to title n-grams instead of a cross join.
    """
    prefixes = search_terms.withColumn(
        "fragment", F.substring("needle", 1, _FRAGMENT_LENGTH)
    )
    prefix_lengths = prefixes.agg(F.collect_set(F.length("fragment"))).scalar()
    longest_ngrams = F.regexp_extract_all(
        F.lower("title"), F.lit(f"(?s)(?=(.{{1,{_FRAGMENT_LENGTH}}}))."), 1
    )
    ngrams = F.array_distinct(
        F.transform("longest", lambda ngram: F.left(ngram, F.col("length")))
    )
    ngram_index = (
        titles.select(
            "title", longest_ngrams.alias("longest"), prefix_lengths.alias("lengths")
        )
        .withColumn("length", F.explode("lengths"))
        .select("title", "length", F.explode(ngrams).alias("fragment"))
        .filter(F.length("fragment") == F.col("length"))
    )
    candidates = join_skewed(ngram_index, prefixes, ["fragment"])
    return candidates.filter(F.lower("title").contains(F.col("needle"))).select(
        "needle", "title"
    )


def keyword_matches(keywords: DataFrame, categories: DataFrame) -> DataFrame:
    """Count categories and entities whose titles contain each keyword, ignoring case, and return the shallowest match."""
    normalised_keywords = keywords.select(
        "dataset", "keyword", F.lower(F.trim("keyword")).alias("needle")
    )
    title_stats = categories.dropna(subset="title").groupBy("title", "entity_id")
    title_stats = checkpoint(
        title_stats.agg(F.count("*").alias("n"), F.min("depth").alias("depth"))
    )
    search_terms = (
        normalised_keywords.filter(F.col("needle") != "").select("needle").distinct()
    )
    matches = join_skewed(
        title_stats,
        _join_on_substring(search_terms, title_stats.select("title").distinct()),
        ["title"],
    )
    match_stats = matches.groupBy("needle").agg(
        F.sum("n").alias("n_categories"),
        F.count_distinct("entity_id").alias("n_entities"),
        F.min(
            F.struct(
                F.col("depth").alias("top_depth"), F.col("title").alias("top_title")
            )
        ).alias("top"),
    )
    count_cols = [
        F.zeroifnull(name).alias(name) for name in ("n_categories", "n_entities")
    ]
    return normalised_keywords.join(match_stats, "needle", "left").select(
        "dataset", "keyword", *count_cols, "top.*"
    )
