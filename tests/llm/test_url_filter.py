import itertools
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from crosscurrent.llm import queries, url_filter
from crosscurrent.llm.url_filter import apply_url_rules, create_rule_table
from tests.expectations import assert_same_rows
from tests.support import get_executed_plan, rows

PAGE_SCHEMA = "page_id long, url string"
HOSTS = [
    "net",
    ".net",
    "Example.NET",
    "a.b.example.com",
    "badexample.com",
    "x.org",
    "É.org",
    "x.net:80",
    "net.",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/a",
    "/de/a/b?x=/en/",
    "/fr/#top",
    "?q=/de/",
    "/a\n://b.org/fr/",
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://net/",
    "x?to=http://a.net/",
    f"h://{'a.' * 9000}net/{'b/' * 9000}",
]


def test_query_matches_reference_sql(spark, sample_folder, tmp_path):
    urls = [
        *(f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)),
        *EDGE_CASE_URLS,
    ]
    pages = spark.createDataFrame(
        [*enumerate(urls), (1, urls[1]), (1, urls[30]), (None, urls[1])], PAGE_SCHEMA
    )
    pages.withColumns({"host": F.lit(1), "rule": F.lit(2)}).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    reference_sql = Path(queries.__file__).with_name("url_verdicts.sql").read_text()
    for data_dir in (str(tmp_path), sample_folder):
        result = queries.url_verdicts(spark, data_dir)
        with duckdb.connect() as conn:
            conn.register("pages", queries.read(spark, data_dir, "pages").toArrow())
            assert_same_rows(result.collect(), conn.sql(reference_sql).fetchall())
        assert "Python" not in get_executed_plan(
            result
        ) and "html" not in get_executed_plan(result)


@pytest.mark.parametrize(
    "changed", [{}, {"_BROADCAST_BYTES": 0}, {"_PREFIX_BYTES": 0}], ids=str
)
def test_rule_precedence(spark, monkeypatch, changed):
    for name, value in changed.items():
        monkeypatch.setattr(url_filter, name, value)
    rules = [
        ("allow", "B.c", None),
        ("allow", "a.b.c", "/x"),
        ("block", "b.c", "/xyz"),
        ("allow", "d", "/"),
        ("block", "d", "/"),
        ("block", None, "/"),
        ("maybe", "e", "/"),
    ]
    expected = {
        "b.c": ("b.c", "allow"),
        "z.a.b.c/xy": ("a.b.c/x", "allow"),
        "a.b.c/xyz": ("b.c/xyz", "block"),
        "d/": ("d/", "block"),
        "e/": (None, "unknown"),
    }
    pages = spark.createDataFrame(
        [(page_id, f"http://{url}") for page_id, url in enumerate(expected)],
        PAGE_SCHEMA,
    )
    result = apply_url_rules(pages, create_rule_table(spark, rules), default="unknown")
    assert [row[1:] for row in rows(result, "page_id", "rule", "verdict")] == list(
        expected.values()
    )


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], PAGE_SCHEMA)
    assert rows(apply_url_rules(pages, create_rule_table(spark, []))) == [
        (1, "a.net", "/", None, "allow")
    ]
    assert (
        apply_url_rules(
            pages.limit(0), create_rule_table(spark, queries.URL_RULES)
        ).count()
        == 0
    )
