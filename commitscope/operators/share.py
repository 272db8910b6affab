"""Shares of a month and the analyses built on monthly shares.

All inputs here are already aggregated to one row per month and language, so a
window partitioned by month (or by language) holds at most a few hundred rows:
the number of languages, or the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def percent(part, whole):
    """``(part / whole) * 100`` as a double; null when ``whole`` is zero or null."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def share_of_month(activity: DataFrame, period: str = "date", name: str = "percents") -> DataFrame:
    """Add ``total`` (per_lang summed over the period) and the percentage of each row."""
    total = F.sum("per_lang").over(Window.partitionBy(period))
    with_total = activity.withColumn("total", total)
    return with_total.withColumn(name, percent(F.col("per_lang"), F.col("total")))


def monthly_share(activity: DataFrame) -> DataFrame:
    """``date, lang, bytes, per_lang, total, percents`` from monthly language activity."""
    return share_of_month(activity).select("date", "lang", "bytes", "per_lang", "total", "percents")


def rebase_share(report: DataFrame, keep, denominator: str = "commits") -> DataFrame:
    """Keep some languages of a share report and recompute totals over the kept rows.

    ``date, lang, bytes, per_lang, total, percent``: with the default
    ``denominator='commits'``, ``total`` is the kept rows' per_lang sum of the
    month, so the kept shares of a month add up to 100.  ``'rows'`` uses the
    number of kept rows of the month instead, as a literal row count would.
    """
    kept = report.where(F.col("lang").isin(list(keep))).select("date", "lang", "bytes", "per_lang")
    if denominator == "rows":
        total = F.count(F.lit(1)).over(Window.partitionBy("date"))
        rebased = kept.withColumn("total", total).withColumn(
            "percent", percent(F.col("per_lang"), F.col("total"))
        )
    elif denominator == "commits":
        rebased = share_of_month(kept, name="percent")
    else:
        raise ValueError(f"denominator must be 'commits' or 'rows', not {denominator!r}")
    return rebased.select("date", "lang", "bytes", "per_lang", "total", "percent")


def rank_in_month(report: DataFrame) -> DataFrame:
    """``date, lang, per_lang, rank``: 1 + languages of the month with more commits."""
    order = Window.partitionBy("date").orderBy(F.col("per_lang").desc())
    return report.select("date", "lang", "per_lang", F.rank().over(order).cast("int").alias("rank"))


def _previous_month_share(report: DataFrame) -> DataFrame:
    """Each row with the same language's share of the calendar month just before."""
    by_lang = Window.partitionBy("lang").orderBy("date")
    prev_date = F.lag("date").over(by_lang)
    prev = F.lag("percents").over(by_lang)
    return report.select(
        "date",
        "lang",
        "percents",
        F.when(prev_date == F.add_months(F.col("date"), -1), prev).alias("prev_percents"),
    )


def share_change(report: DataFrame) -> DataFrame:
    """``date, lang, percents, prev_percents, change`` against the previous calendar month."""
    with_prev = _previous_month_share(report)
    return with_prev.withColumn("change", F.col("percents") - F.col("prev_percents"))


def month_index(date):
    """``12 * year + month``: consecutive integers for consecutive months."""
    return F.year(date) * 12 + F.month(date)


def share_trend(report: DataFrame) -> DataFrame:
    """``lang, months, first_date, last_date, slope``: least-squares slope of the share.

    The slope is in percentage points per month, over the months where the
    language has a row; null with fewer than two months.
    """
    return report.groupBy("lang").agg(
        F.count(F.lit(1)).alias("months"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.regr_slope(F.col("percents"), month_index(F.col("date")).cast("double")).alias("slope"),
    )


def main_period(report: DataFrame) -> DataFrame:
    """The rows of the run of consecutive months that holds most commits (the earliest on ties).

    Wrong clocks put a few commits decades away; a share of such a month says
    nothing about a language.  The windows span one row per month and language.
    """
    month = F.dense_rank().over(Window.orderBy("date"))
    runs = report.withColumn("_run", month_index(F.col("date")) - month)
    runs = runs.withColumn("_commits", F.sum("per_lang").over(Window.partitionBy("_run")))
    place = F.rank().over(Window.orderBy(F.desc("_commits"), "_run"))
    return runs.withColumn("_place", place).where("_place = 1").drop("_run", "_commits", "_place")


def share_peaks(report: DataFrame) -> DataFrame:
    """Months where a language's share is a local peak.

    A month is a peak when the language's share is higher than in the calendar
    month before and not lower than in the month after; a month in which the
    language had no commits counts as a share of 0.  ``is_highest`` marks the
    language's highest share over the whole period (all tied months).

    ``date, lang, per_lang, total, percents, prev_percents, next_percents,
    is_highest``: the counts tell how much a peak rests on.
    """
    by_lang = Window.partitionBy("lang").orderBy("date")
    whole = Window.partitionBy("lang")
    prev_date, prev = F.lag("date").over(by_lang), F.lag("percents").over(by_lang)
    next_date, nxt = F.lead("date").over(by_lang), F.lead("percents").over(by_lang)
    neighbours = report.select(
        "date",
        "lang",
        "per_lang",
        "total",
        "percents",
        F.when(prev_date == F.add_months(F.col("date"), -1), prev).otherwise(0.0).alias("prev_percents"),
        F.when(next_date == F.add_months(F.col("date"), 1), nxt).otherwise(0.0).alias("next_percents"),
        (F.col("percents") == F.max("percents").over(whole)).alias("is_highest"),
    )
    return neighbours.where(
        (F.col("percents") > F.col("prev_percents")) & (F.col("percents") >= F.col("next_percents"))
    )


def trend_runs(report: DataFrame) -> DataFrame:
    """How long each rise or fall of a language's monthly share lasts.

    Consecutive calendar months with a share change of the same sign form a
    run; a flat month, a missing month or a change of sign ends it.  One row
    per run: ``lang, direction ('rise' or 'fall'), start_date, end_date,
    months, change`` where ``start_date`` is the last month before the move,
    ``months`` the number of monthly steps and ``change`` the total change.
    """
    changes = share_change(report).where(F.col("change").isNotNull() & (F.col("change") != 0))
    direction = F.when(F.col("change") > 0, F.lit("rise")).otherwise(F.lit("fall"))
    by_lang = Window.partitionBy("lang").orderBy("date")
    steps = changes.select("lang", "date", "change", direction.alias("direction"))
    prev_date = F.lag("date").over(by_lang)
    prev_dir = F.lag("direction").over(by_lang)
    starts = steps.withColumn(
        "starts_run",
        (prev_date.isNull()
         | (prev_date != F.add_months(F.col("date"), -1))
         | (prev_dir != F.col("direction"))).cast("int"),
    )
    runs = starts.withColumn("run", F.sum("starts_run").over(by_lang))
    return runs.groupBy("lang", "run").agg(
        F.first("direction").alias("direction"),
        F.add_months(F.min("date"), -1).alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("months"),
        F.sum("change").alias("change"),
    ).select("lang", "direction", "start_date", "end_date", "months", "change")


def share_forecast(report: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast each language's share for the ``horizon`` months after the report's last month.

    A least-squares line through the language's monthly shares (share against
    month index) is extended forward and clipped to 0-100.  Languages with one
    month of history repeat their share.  ``lang, date, forecast_percents,
    months_ahead, history_months``
    """
    x = month_index(F.col("date")).cast("double")
    last = F.max("date").over(Window.partitionBy())
    fit = report.withColumn("last_date", last).groupBy("lang").agg(
        F.regr_slope(F.col("percents"), x).alias("slope"),
        F.regr_intercept(F.col("percents"), x).alias("intercept"),
        F.avg("percents").alias("mean"),
        F.max("last_date").alias("last_date"),
        F.count(F.lit(1)).alias("history_months"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    date = F.add_months(F.col("last_date"), F.col("months_ahead"))
    line = F.col("intercept") + F.col("slope") * month_index(date).cast("double")
    value = F.coalesce(line, F.col("mean"))
    clipped = F.least(F.greatest(value, F.lit(0.0)), F.lit(100.0))
    return ahead.select(
        "lang",
        date.alias("date"),
        clipped.alias("forecast_percents"),
        F.col("months_ahead").cast("int").alias("months_ahead"),
        "history_months",
    )
