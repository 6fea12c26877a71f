"""The tariff judged on weeks that it has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.config import DEFAULT_TARIFF, TariffParams
from kilowatt.functions.expressions import round_half_even, tariff_multiplier, utc_hour, utc_week_start, utc_weekday
from kilowatt.operators.sessions import CLEAN_SESSIONS_SQL


def tariff_backtest(clean: DataFrame, params: TariffParams = DEFAULT_TARIFF) -> DataFrame:
    """Revenue of every week under flat prices and under the tariff that earlier weeks would have set.

    Each hour-of-week cell is priced from the mean utilization of all its sessions before
    the week; a cell without any keeps the flat price.  Sessions become sums by week and
    cell first, so the running totals are over at most 168 rows a week.
    """
    cells = clean.groupBy(utc_week_start("connect_ts").alias("window_start"), utc_hour("connect_ts").alias("hour"), utc_weekday("connect_ts").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("kwh").alias("kwh"), F.sum("utilization").alias("_used")
    )
    before = Window.partitionBy("hour", "day_of_week").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    known = cells.withColumn("_util", F.sum("_used").over(before) / F.sum("sessions").over(before))
    flat = F.lit(params.flat_price)
    priced = known.withColumn("_m", tariff_multiplier("_util", params)).select(
        "window_start",
        "sessions",
        "kwh",
        (flat * F.col("kwh")).alias("_old"),
        (flat * F.col("_m") * F.col("kwh") * (F.lit(1.0) - F.lit(params.elasticity) * (F.col("_m") - 1.0))).alias("_new"),
    )
    weeks = priced.groupBy("window_start").agg(F.sum("sessions").alias("sessions"), F.sum("kwh").alias("kwh"), F.sum("_old").alias("revenue_old"), F.sum("_new").alias("revenue_new"))
    gain = F.coalesce(F.try_divide(F.col("revenue_new") - F.col("revenue_old"), F.col("revenue_old")) * 100.0, F.lit(0.0))
    return weeks.withColumn("revenue_gain_pct", round_half_even(gain, 2))


TARIFF_BACKTEST_SQL = CLEAN_SESSIONS_SQL + """
, weeks AS (SELECT DISTINCT date_trunc('week', connect_ts) AS window_start FROM clean_sessions),
cells AS (SELECT date_trunc('week', connect_ts) AS window_start, hour, day_of_week, count(*) AS sessions, sum(kwh) AS kwh FROM clean_sessions GROUP BY ALL),
known AS (
  SELECT any_value(c.sessions) AS sessions, any_value(c.kwh) AS kwh, c.window_start, avg(s.utilization) AS u
  FROM cells c LEFT JOIN clean_sessions s ON s.hour = c.hour AND s.day_of_week = c.day_of_week AND s.connect_ts < c.window_start
  GROUP BY c.window_start, c.hour, c.day_of_week
),
priced AS (
  SELECT *, CASE WHEN u >= 0.8 THEN 1.3 + 0.5 * least((u - 0.8) / 0.2, 1.0) WHEN u <= 0.3 THEN 0.85 - 0.25 * least((0.3 - u) / 0.3, 1.0) ELSE 1.0 END AS m
  FROM known
),
sums AS (
  SELECT window_start, sum(sessions) AS sessions, sum(kwh) AS kwh, sum(15.0 * kwh) AS revenue_old, sum(15.0 * m * kwh * (1 - 0.3 * (m - 1))) AS revenue_new
  FROM priced GROUP BY window_start
)
SELECT *, CASE WHEN revenue_old = 0 THEN 0 ELSE roundbankers((revenue_new - revenue_old) / revenue_old * 10000, 0) / 100 END AS revenue_gain_pct FROM sums
"""
