"""Monthly shares and the analyses on top of them, checked against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from commitscope.operators import share as S

D = dt.date
REPORT = "date date, lang string, per_lang bigint, percents double"


def activity(spark, rows):
    return spark.createDataFrame(rows, "date date, lang string, bytes bigint, per_lang bigint")


def test_shares_sum_to_hundred(spark):
    rows = [(D(2016, 1, 1), "C", 10, 1), (D(2016, 1, 1), "Java", 20, 2), (D(2016, 2, 1), "C", None, 3)]
    got = S.monthly_share(activity(spark, rows)).collect()
    by_month = {}
    for r in got:
        by_month.setdefault(r.date, 0.0)
        by_month[r.date] += r.percents
    assert all(abs(v - 100.0) < 1e-9 for v in by_month.values())
    java = [r for r in got if r.lang == "Java"][0]
    assert java.total == 3 and java.percents == (2 / 3) * 100


def test_rebase_share(spark):
    report = S.monthly_share(activity(spark, [(D(2016, 1, 1), "C", 1, 1), (D(2016, 1, 1), "Go", 1, 1),
                                              (D(2016, 1, 1), "Rust", 1, 2)]))
    got = {r.lang: (r.total, r.percent) for r in S.rebase_share(report, ("C", "Go")).collect()}
    assert got == {"C": (2, 50.0), "Go": (2, 50.0)}


def test_rank_ties(spark):
    rows = [(D(2016, 1, 1), "a", 0, 5), (D(2016, 1, 1), "b", 0, 5), (D(2016, 1, 1), "c", 0, 3)]
    got = {r.lang: r.rank for r in S.rank_in_month(activity(spark, rows)).collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


def monthly(spark, rows):
    return spark.createDataFrame(rows, REPORT).withColumn("total", F.col("per_lang"))


def test_change_needs_the_previous_calendar_month(spark):
    rows = [(D(2016, 1, 1), "C", 1, 10.0), (D(2016, 2, 1), "C", 1, 30.0), (D(2016, 4, 1), "C", 1, 20.0)]
    got = {r.date: (r.prev_percents, r.change) for r in S.share_change(monthly(spark, rows)).collect()}
    assert got == {D(2016, 1, 1): (None, None), D(2016, 2, 1): (10.0, 20.0), D(2016, 4, 1): (None, None)}


def test_trend_slope_matches_least_squares(spark):
    rows = [(D(2016, m, 1), "C", 1, float(v)) for m, v in [(1, 10), (2, 14), (4, 13), (7, 30)]]
    rows.append((D(2016, 1, 1), "Go", 1, 50.0))
    got = {r.lang: r for r in S.share_trend(monthly(spark, rows)).collect()}
    x = np.array([2016 * 12 + m for m in (1, 2, 4, 7)], dtype=float)
    y = np.array([10, 14, 13, 30], dtype=float)
    assert abs(got["C"].slope - np.polyfit(x, y, 1)[0]) < 1e-9
    assert got["C"].months == 4 and got["Go"].slope is None


def test_peaks_brute_force(spark):
    series = {1: 10.0, 2: 30.0, 3: 20.0, 5: 25.0, 6: 25.0, 7: 5.0}
    rows = [(D(2016, m, 1), "C", 1, v) for m, v in series.items()]
    got = sorted(r.date.month for r in S.share_peaks(monthly(spark, rows)).collect())
    expected = []
    for m, v in series.items():
        before, after = series.get(m - 1, 0.0), series.get(m + 1, 0.0)
        if v > before and v >= after:
            expected.append(m)
    assert got == expected == [2, 5]


def test_trend_runs(spark):
    series = [(1, 10.0), (2, 20.0), (3, 30.0), (4, 25.0), (5, 25.0), (6, 26.0), (8, 27.0)]
    rows = [(D(2016, m, 1), "C", 1, v) for m, v in series]
    got = sorted((r.direction, r.start_date.month, r.end_date.month, r.months, r.change)
                 for r in S.trend_runs(monthly(spark, rows)).collect())
    assert got == [("fall", 3, 4, 1, -5.0), ("rise", 1, 3, 2, 20.0), ("rise", 5, 6, 1, 1.0)]


def test_forecast_extends_the_line(spark):
    rows = [(D(2016, m, 1), "C", 1, 10.0 + m) for m in (1, 2, 3)] + [(D(2016, 1, 1), "Go", 1, 40.0)]
    got = {(r.lang, r.months_ahead): r.forecast_percents for r in S.share_forecast(monthly(spark, rows), 2).collect()}
    assert abs(got[("C", 1)] - 14.0) < 1e-9 and abs(got[("C", 2)] - 15.0) < 1e-9
    assert got[("Go", 1)] == 40.0


def test_rebase_with_row_count_denominator(spark):
    report = S.monthly_share(activity(spark, [(D(2016, 1, 1), "C", 1, 3), (D(2016, 1, 1), "Go", 1, 1)]))
    got = {r.lang: (r.total, r.percent) for r in S.rebase_share(report, ("C", "Go"), denominator="rows").collect()}
    assert got == {"C": (2, 150.0), "Go": (2, 50.0)}


def test_main_period_leaves_out_months_of_wrong_clocks(spark):
    rows = [(D(1970, 1, 1), "C", 3, 100.0), (D(2037, 9, 1), "C", 1, 100.0)]
    rows += [(D(2016, m, 1), "C", 5, 10.0 * m) for m in (1, 2, 3)] + [(D(2016, 2, 1), "Go", 5, 40.0)]
    main = S.main_period(monthly(spark, rows))
    assert sorted({r.date for r in main.collect()}) == [D(2016, m, 1) for m in (1, 2, 3)]
    assert {r.date for r in S.share_forecast(main, 1).collect()} == {D(2016, 4, 1)}
    assert S.main_period(monthly(spark, rows[:2])).collect()[0].date == D(1970, 1, 1)
    assert S.main_period(monthly(spark, [])).count() == 0
