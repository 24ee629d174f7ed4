"""Scalar column expressions.

All but ``casefold`` are built-in Spark expressions, so they stay inside
whole-stage code generation. ``casefold`` needs full Unicode case folding
(``ß`` folds to ``ss``), which Spark's ``lower`` does not do, so it is an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Probabilities are clipped to [eps, 1 - eps] before taking logarithms; eps is
# the double-precision machine epsilon, 2 ** -52.
LOG_LOSS_EPSILON = 2.0**-52

# Unicode white space at either end of a string ((?U) makes \s Unicode-aware).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def first_digit_run(code: Column) -> Column:
    """Integer value of the first run of ASCII digits in ``code``; null when none."""
    digits = F.regexp_extract(code, r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast(T.IntegerType()))


def loser_location(winner_location: Column) -> Column:
    """The loser's venue code: H and A swap, N stays, anything else is null."""
    return (
        F.when(winner_location == "H", F.lit("A"))
        .when(winner_location == "A", F.lit("H"))
        .when(winner_location == "N", F.lit("N"))
    )


def clipped_log_loss(probability: Column, label: Column) -> Column:
    """Per-row binary log loss with the probability clipped to [eps, 1 - eps]."""
    q = F.least(F.greatest(probability, F.lit(LOG_LOSS_EPSILON)), F.lit(1.0 - LOG_LOSS_EPSILON))
    y = label.cast(T.DoubleType())
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, tabs included."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def ascii_digits(text: Column) -> Column:
    """True when ``text`` is non-empty and made only of ASCII digits."""
    return text.rlike(r"^[0-9]+$")


@F.pandas_udf(T.StringType())
def casefold(text: pd.Series) -> pd.Series:
    """Full Unicode case folding, as used for case-insensitive name matching."""
    return text.str.casefold()
