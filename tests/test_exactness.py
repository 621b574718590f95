"""Tests for exact comparison of values that are too large or too close for double precision."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import compare_ratios
from crosscurrent.operators.channels import pair_crossovers
from crosscurrent.operators.tickets import divergence
from tests.support import rows, table


def test_compare_ratios_matches_exact_cross_multiplication(spark):
    rng, cases = random.Random(1), []
    for _ in range(500):
        a, b, m, n = (rng.randrange(1, 10 ** rng.randint(1, 15)) for _ in range(4))
        cases += [
            (a * m, b * m, a * n + rng.randint(-1, 1), b * n),
            (a * m, b * n, -m * n, a),
            (a * b, m, n * a, b),
        ]
    decimal_rows = [[Decimal(f"{number}e-6") for number in case] for case in cases]
    df = spark.createDataFrame(
        decimal_rows, ", ".join(f"{name} decimal(38,6)" for name in "abcd")
    )
    signs = df.select(
        compare_ratios((F.col("a"), F.col("b")), (F.col("c"), F.col("d")))
    ).collect()
    assert [sign for (sign,) in signs] == [
        (a * d > c * b) - (a * d < c * b) for a, b, c, d in cases
    ]


def test_equal_average_tickets_from_large_values_count_as_unchanged(spark):
    rng, monthly_rows = random.Random(2), []
    for entity_id in range(20):
        base_values = [Decimal(rng.randrange(10**17, 10**18)) / 10**6 for _ in range(4)]
        for year, scale in ((2020, 3), (2021, 7)):
            monthly_rows += [
                (
                    entity_id,
                    f"{year}-{month:02}-01",
                    *[scale * value for value in base_values],
                )
                for month in range(1, 13)
            ]
    assert (
        rows(
            divergence(table(spark, "payments", monthly_rows)),
            "n_cheque_rises",
            "n_mobile_falls",
        )
        == [(0, 0)] * 20
    )


def test_pair_crossovers_detects_lead_below_double_precision(spark):
    units = table(
        spark,
        "metric_units",
        [("a", "a", "value", "", 10**9), ("b", "b", "value", "", 10**6)],
    )
    amounts = {
        1: (2 * 10**18 + 1, 2 * 10**21),
        2: (2 * 10**18 + 1, 2 * 10**21 + 1000),
        3: (9 * 10**21, -1),
    }
    observations = [
        (entity_id, "2020-01-01", *metric_value)
        for entity_id, pair in amounts.items()
        for metric_value in zip("ab", pair)
    ]
    leading_df = pair_crossovers(
        table(spark, "observations_long", observations), units
    ).filter("ahead_now")
    assert rows(leading_df, "entity_id", "challenger") == [(1, "a"), (3, "a")]
