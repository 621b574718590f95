"""Allow or block URLs by host and path rules, using only DataFrame functions.

Each URL is expanded into candidate expressions: every combination of a host suffix and a path prefix.
These are equi-joined to the rules on the first four bytes of their SHA-256 digests. Matches are then
verified against the full digests, and the longest matching rule determines the verdict.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscurrent.operators.hot_keys import join_skewed

_PREFIX_BYTES = 4
_BROADCAST_BYTES = 64 << 20
_RULE_OVERHEAD_BYTES = 128
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(
            rule_array.cast("array<struct<verdict:string,host:string,path:string>>")
        )
    )


def _lower_case(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _add_hash_columns(expressions: DataFrame, host: str, path: str) -> DataFrame:
    """Add each expression's ``digest`` and its ``prefix``. '#' is a safe delimiter, as no URL host or path contains it."""
    digest = F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))
    return expressions.withColumn("digest", digest).withColumn(
        "prefix", F.substring("digest", 1, _PREFIX_BYTES)
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path, setting ``blocks`` if any rule in the group blocks."""
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin("allow", "block")
    )
    group_keys = [
        _lower_case(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ]
    return valid_rules.groupBy(*group_keys).agg(
        F.bool_or(F.col("verdict") == "block").alias("blocks")
    )


def _expand_url_expressions(
    urls: DataFrame, host_label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode URLs into hashed expressions, using only the rules' label counts and path lengths to bound fan-out."""
    n_labels = F.size(F.split("host", r"\."))
    label_counts = F.filter(
        F.lit(host_label_counts).cast("array<int>"), lambda n: n <= n_labels
    )
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda n: n <= F.length("path")
    )
    exploded = urls.withColumn("labels", F.explode_outer(label_counts)).withColumn(
        "length", F.explode_outer(lengths)
    )
    expressions = exploded.select(
        *urls.columns,
        F.expr("substring_index(host, '.', -labels)").alias("host_suffix"),
        F.left("path", "length").alias("path_prefix"),
    )
    return _add_hash_columns(expressions, "host_suffix", "path_prefix").drop(
        "host_suffix", "path_prefix"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return one row per page with ``page_id``, ``host``, ``path``, the matched ``rule`` or null, and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns and may be of any size. A rule
    matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence; ties go to a blocking rule, then to the last in code point order. Unmatched pages get
    ``default``. Rules with a null host or an unknown verdict are ignored, and a null path is treated as empty.

    The host is parsed from the first ``://`` up to a ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    from there up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows
    and null ids are preserved.
    """
    compiled = _compile_rules(rules)
    estimated_bytes, host_label_counts, path_lengths = compiled.agg(
        F.zeroifnull(
            F.sum(
                F.octet_length("host") + F.octet_length("path") + _RULE_OVERHEAD_BYTES
            )
        ),
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()
    rule_index = _add_hash_columns(compiled, "host", "path").select(
        "prefix",
        F.col("digest").alias("rule_digest"),
        "blocks",
        F.concat("host", "path").alias("rule"),
    )

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _lower_case(host).alias("host"), path.alias("path"))
    urls = urls.groupBy(*urls.columns).agg(F.count("*").alias("n_rows"))
    expressions = _expand_url_expressions(
        urls, sorted(host_label_counts), sorted(path_lengths)
    )
    if estimated_bytes <= _BROADCAST_BYTES:
        candidates = expressions.join(F.broadcast(rule_index), "prefix", "left")
    else:
        candidates = join_skewed(expressions, rule_index, ["prefix"], "left")

    verified_match = F.when(
        F.col("digest") == F.col("rule_digest"),
        F.struct(F.length("rule"), "blocks", "rule"),
    )
    best_matches = candidates.groupBy(*urls.columns).agg(
        F.max(verified_match).alias("best")
    )
    verdict = (
        F.when(F.col("best.blocks"), "block")
        .when(~F.col("best.blocks"), "allow")
        .otherwise(default)
    )
    with_duplicates = best_matches.withColumn(
        "n_rows", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return with_duplicates.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )
