import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import quotient, rounded_quotient
from crosscurrent.functions.bitsets import bit_mask, block, count_set_bits
from tests import brute_force


def evaluate_expression(spark, pairs, expression):
    df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "n decimal(38,6), d decimal(38,6)",
    )
    return [
        result for (result,) in df.select(expression(F.col("n"), F.col("d"))).collect()
    ]


@pytest.mark.parametrize(("factor", "places"), [(100, 2), (100, 1), (1_000_000, 0)])
def test_rounding_is_exact_at_and_near_midpoints(spark, factor, places):
    rng, pairs = random.Random(1), []
    for _ in range(300):
        divisor = rng.choice([-2, 2]) * rng.randrange(1, 10 ** rng.randrange(1, 12))
        midpoint = (
            divisor
            * (rng.randrange(-99999, 99999) + Decimal("0.5"))
            / (factor * 10**places)
        )
        pairs += [
            (midpoint + offset * Decimal("0.000001"), divisor) for offset in (-1, 0, 1)
        ]
    results = evaluate_expression(
        spark, pairs, lambda n, d: rounded_quotient(n, d, factor, places)
    )
    assert results == [
        brute_force.rounded_ratio(n, d, factor, places) for n, d in pairs
    ]


def test_division_by_zero_returns_null_and_extremes_do_not_overflow(spark):
    pairs = [
        (1, 0),
        (0, 0),
        ("-0.000001", 10**9),
        (10**30, "0.000001"),
        (10**27, 16 * 10**31 // 10),
    ]
    results = evaluate_expression(
        spark, pairs, lambda n, d: rounded_quotient(n, d, 1_000_000, 0)
    )
    assert [str(result) for result in results[:3]] == ["None", "None", "0.0"]
    assert results[3:] == [pytest.approx(1e42), 63]


def test_equal_ratios_produce_identical_doubles(spark):
    assert (
        len(
            set(
                evaluate_expression(
                    spark,
                    [("0.1", "0.3"), (1, 3), ("0.7", "2.1"), ("1.000001", "3.000003")],
                    quotient,
                )
            )
        )
        == 1
    )


def test_bitsets_count_distinct_numbers(spark):
    numbers = [0, 0, 1, 63, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    blocks = spark.createDataFrame([(n,) for n in numbers], "n bigint").groupBy(
        block("n")
    )
    assert blocks.agg(F.bit_or(bit_mask("n")).alias("bits")).agg(
        count_set_bits("bits")
    ).first()[0] == len(set(numbers))
