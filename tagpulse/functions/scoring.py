"""Engagement scores: weighted sums of the seven counters."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.records import COUNTERS

# Weight vectors of the two leaderboards, in counter order
# (view, barrage, like, coin, collect, share, comment).
VIEW_WEIGHTS = ("1", "0", "0", "0", "0", "0", "0")
HOT_WEIGHTS = ("0", "0.8", "0.1", "0.2", "0.2", "1", "2")

# Hotness weights in tenths, so hotness can be summed exactly as integers.
HOT_TENTHS = (0, 8, 1, 2, 2, 10, 20)

WEIGHT_COLUMNS = tuple("w_" + c for c in COUNTERS)

# Decimal type of a summed score: 35 integer digits, 3 fraction digits.
SCORE_SUM_TYPE = "decimal(38,3)"


def engagement_score(weights) -> Column:
    """Exact dot product of the counters with seven literal weights.

    Weights are decimal literals; zero weights are left out of the
    expression, so no work is spent multiplying by zero.
    """
    terms = []
    for c, w in zip(COUNTERS, weights):
        d = Decimal(str(w))
        if d == 0:
            continue
        lit = F.lit(d)
        terms.append(F.col(c).cast("decimal(20,0)") * lit)
    if not terms:
        return F.lit(Decimal("0")).cast("decimal(30,3)")
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def hot_tenths() -> Column:
    """Hotness of a row in whole tenths, which may exceed a bigint: 8*barrage + like + 2*coin + 2*collect
    + 10*share + 20*comment."""
    total = None
    for c, w in zip(COUNTERS, HOT_TENTHS):
        if w == 0:
            continue
        term = F.col(c).cast("decimal(20,0)") * F.lit(w)
        total = term if total is None else total + term
    return total.cast("decimal(24,0)")


def tenths_to_double(col: Column) -> Column:
    """An exact sum of tenths as a double, divided once."""
    return col.cast("double") / F.lit(10.0)
