"""Parse raw text cells from published statistics. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosscurrent.schema import FIGURE_TYPE

# Accepted formats. Spark's casts alone would also accept "2020-1", trailing text and Thai digits.
_PERIOD = r"((?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])(?:-[0-9]{2})?)"
_PLAIN_NUMBER = r"-?[0-9]++\.?[0-9]*+"
_NUMBER = r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))(?:[eE]([+-]?[0-9]++))?"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


def _anchor_with_whitespace(pattern: str) -> str:
    return _anchor_pattern(rf"\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+")


def parse_period(cell: Column) -> Column:
    """Parse ``YYYY-MM`` (as day 1) or ``YYYY-MM-DD`` into a date, ignoring surrounding whitespace."""
    padded_pattern = _anchor_with_whitespace(_PERIOD)
    text = F.when(cell.rlike(_anchor_pattern(_PERIOD)), cell).when(
        cell.rlike(padded_pattern), F.regexp_extract(cell, padded_pattern, 1)
    )
    return text.try_cast("date")


def parse_value(cell: Column) -> Column:
    """Parse a decimal with an optional sign and exponent, ignoring commas and surrounding whitespace.

    Rounds to six decimal places, with ties away from zero. Returns null on overflow.
    """
    cleaned = F.replace(cell, F.lit(","), F.lit(""))
    text = F.when(cleaned.rlike(_anchor_pattern(_PLAIN_NUMBER)), cleaned).when(
        cleaned.rlike(_anchor_with_whitespace(_NUMBER)),
        _normalise_for_decimal_cast(cleaned),
    )
    return text.try_cast(FIGURE_TYPE)


def passes_fast_validation(period_cell: Column, value_cell: Column) -> Column:
    """Check whether both cells match a common format that always parses. Cheaper than parsing, and never null."""
    period_matches = period_cell.rlike(
        _anchor_pattern(r"[12][0-9]{3}-(?:0[1-9]|1[0-2])(?:-01)?")
    )
    return (
        period_matches
        & value_cell.rlike(_anchor_pattern(r"[0-9][0-9,]{0,20}+(?:\.[0-9]*+)?"))
    ).eqNullSafe(True)


def _normalise_for_decimal_cast(number: Column) -> Column:
    """Rewrite a number for the decimal cast, which rejects 0e99 and fails the job on 1e-999999999.

    Beyond ``reach`` an exponent gives zero or an overflow whatever its size, so it is clamped there.
    """
    mantissa = F.regexp_extract(number, _anchor_with_whitespace(_NUMBER), 1)
    exponent = F.regexp_extract(number, _anchor_with_whitespace(_NUMBER), 2)
    exponent_limit = F.length(number) + 30
    clamped = F.greatest(
        -exponent_limit, F.least(exponent_limit, exponent.try_cast("double"))
    ).cast("int")
    needs_exponent = (exponent != "") & mantissa.rlike("[1-9]")
    return F.when(needs_exponent, F.concat_ws("e", mantissa, clamped)).otherwise(
        mantissa
    )
