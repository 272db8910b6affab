"""Months in which a language's share changes course."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.operators.share import month_index

SHORTEST = 3
PENALTY = 3
EQUAL = 1e-6


def _line(y: np.ndarray) -> tuple[float, float]:
    """Squared distances from the least-squares line, and its slope."""
    x = np.arange(len(y)) - (len(y) - 1) / 2
    spread = (x**2).sum()
    slope = (x * y).sum() / spread if spread else 0.0
    return float(((y - y.mean() - slope * x) ** 2).sum()), float(slope)


def best_split(shares: np.ndarray) -> list[tuple[int, int]]:
    """Segments ``(first, after)`` of the split with the lowest cost.

    The cost is the squared distances from each segment's own line, and for every segment
    a price that grows with the noise from month to month.  Of equal splits the one with
    fewest segments wins.
    """
    n = len(shares)
    bends = shares[:-2] - 2 * shares[1:-1] + shares[2:]
    price = PENALTY * np.log(n) * (bends**2).mean() / 6 if n > 2 else 0.0
    if n < 2 * SHORTEST:
        return [(0, n)]
    # costs[i, j]: the segment from month i to month j - 1.
    costs = np.full((n + 1, n + 1), np.inf)
    for first in range(n - SHORTEST + 1):
        for after in range(first + SHORTEST, n + 1):
            costs[first, after] = _line(shares[first:after])[0]
    reached, cuts = [costs[0]], []
    while len(reached) < n // SHORTEST:
        through = reached[-1][:, None] + costs
        cuts.append(through.argmin(axis=0))
        reached.append(through.min(axis=0))
    totals = np.array([row[n] + (k + 1) * price for k, row in enumerate(reached)])
    segments, after = [], n
    for k in range(int(np.argmax(totals - totals.min() < EQUAL)), 0, -1):
        first = int(cuts[k - 1][after])
        segments.append((first, after))
        after = first
    return [(0, after), *reversed(segments)]


def share_breaks(report: DataFrame) -> DataFrame:
    """``lang, start_date, end_date, months, slope``: each language's share as a series of straight lines.

    ``report`` has ``date, lang, percents`` of consecutive months; a month without a
    language's row is a share of 0.  Each group is one language's months.
    """

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        start, end = int(rows["first_month"].iat[0]), int(rows["last_month"].iat[0])
        shares = np.zeros(end - start + 1)
        shares[rows["month"].to_numpy() - start] = rows["percents"]
        found = best_split(shares)
        slopes = [_line(shares[first:after])[1] if after - first > 1 else None for first, after in found]
        return pd.DataFrame({
            "lang": rows["lang"].iat[0], "first": [start + first for first, _ in found],
            "months": [after - first for first, after in found], "slope": slopes,
        })

    month, whole = month_index(F.col("date")), Window.partitionBy()
    rows = report.select("lang", "percents", month.alias("month"), F.min(month).over(whole).alias("first_month"), F.max(month).over(whole).alias("last_month"))
    lines = rows.groupBy("lang").applyInPandas(split, "lang string, first int, months bigint, slope double")
    # month_index counts December as month 12 of its year.
    start = lambda index: F.make_date(F.floor((index - 1) / 12).cast("int"), (F.pmod(index - 1, F.lit(12)) + 1).cast("int"), F.lit(1))
    last = (F.col("first") + F.col("months") - 1).cast("int")
    return lines.select("lang", start(F.col("first")).alias("start_date"), start(last).alias("end_date"), "months", "slope")
