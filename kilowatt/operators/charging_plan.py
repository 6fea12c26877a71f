"""Charging moved into the cheapest hours of each stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.config import DEFAULT_TARIFF, TariffParams
from kilowatt.functions.expressions import MICROS_PER_HOUR, round_half_even
from kilowatt.operators.pricing import SCHEDULE_SQL


def hourly_prices(schedule: DataFrame, params: TariffParams = DEFAULT_TARIFF) -> list[float]:
    """The schedule's price of each of the 168 hours of a week from Monday 00:00; flat where it has none."""
    known = {(r["day_of_week"], r["hour"]): r["price"] for r in schedule.select("day_of_week", "hour", round_half_even("new_price", 6).alias("price")).collect()}
    return [known.get((day, hour), params.flat_price) for day in range(7) for hour in range(24)]


def charging_plan(clean: DataFrame, prices: list[float]) -> DataFrame:
    """(session_id, hour_start, price, kwh_before, kwh_after): every session's energy by clock hour (UTC).

    Before, a car charges from its arrival on; after, for as long in all, but in the cheapest
    hours of its stay, the earlier of equal ones first.  Sessions without energy or charging
    time are left out.  A stay has at most 49 clock hours, so each plan is made inside its row.
    """
    hour = F.lit(MICROS_PER_HOUR)
    last = F.floor((F.unix_micros("disconnect_ts") - 1) / hour)
    needs = F.least("charging_hours", "session_hours")
    # whole microseconds, as hours since the epoch would cost digits
    charging = clean.where("kwh > 0 and charging_hours > 0").withColumns({"_start": F.unix_micros("connect_ts"), "_end": F.unix_micros("disconnect_ts"), "_needs": needs})

    def in_hour(k: F.Column, a: F.Column, b: F.Column) -> F.Column:
        return F.greatest(F.least(b, (k + 1) * hour) - F.greatest(a, k * hour), F.lit(0.0)) / hour

    # hour 0 of the epoch was a Thursday's
    price = lambda k: F.element_at(F.array(*map(F.lit, prices)), (F.pmod(k + 72, F.lit(168)) + 1).cast("int"))
    stay = F.transform(F.sequence(F.floor(F.col("_start") / hour), last), lambda k: F.struct(price(k).alias("price"), k.alias("hour"), in_hour(k, F.col("_start"), F.col("_end")).alias("free")))
    planned = charging.select("session_id", "kwh", "_start", "_needs", stay.alias("_stay"))

    def sooner(x: F.Column) -> F.Column:
        """Time in the hours of the stay that are taken before this one."""
        before = F.filter("_stay", lambda y: (y["price"] < x["price"]) | (y["price"] == x["price"]) & (y["hour"] < x["hour"]))
        return F.aggregate(before, F.lit(0.0), lambda total, y: total + y["free"])

    parts = F.transform("_stay", lambda x: F.struct(x["hour"].alias("hour"), x["price"].alias("price"), in_hour(x["hour"], F.col("_start"), F.col("_start") + F.col("_needs") * hour).alias("before"), F.least(F.greatest(F.col("_needs") - sooner(x), F.lit(0.0)), x["free"]).alias("after")))
    rows = planned.select("session_id", (F.col("kwh") / F.col("_needs")).alias("_power"), F.inline(parts))
    return rows.select("session_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "price", (F.col("_power") * F.col("before")).alias("kwh_before"), (F.col("_power") * F.col("after")).alias("kwh_after"))


def network_load(plan: DataFrame) -> DataFrame:
    """The network's energy and its cost in every clock hour, before and after."""
    sums = plan.groupBy("hour_start", "price").agg(F.sum("kwh_before").alias("kwh_before"), F.sum("kwh_after").alias("kwh_after"))
    return sums.select("*", (F.col("price") * F.col("kwh_before")).alias("cost_before"), (F.col("price") * F.col("kwh_after")).alias("cost_after"))


SMART_CHARGING_SQL = SCHEDULE_SQL + """
, charging AS (
  SELECT session_id, kwh, connect_ts AS a, disconnect_ts AS b, least(charging_hours, session_hours) AS needs FROM clean_sessions WHERE kwh > 0 AND charging_hours > 0
),
stays AS (
  SELECT c.*, h, coalesce(round(s.new_price, 6), 15.0) AS price,
         (least(epoch_us(b), epoch_us(h) + 3600000000) - greatest(epoch_us(a), epoch_us(h))) / 3.6e9 AS free,
         greatest(least(epoch_us(a) + needs * 3.6e9, epoch_us(h) + 3600000000) - greatest(epoch_us(a), epoch_us(h)), 0) / 3.6e9 AS used
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 microsecond, INTERVAL 1 hour)) AS h FROM charging) c
  LEFT JOIN schedule s ON s.hour = hour(h) AND s.day_of_week = isodow(h) - 1
),
taken AS (SELECT *, coalesce(sum(free) OVER (PARTITION BY session_id ORDER BY price, h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sooner FROM stays)
SELECT h AS hour_start, price, sum(kwh / needs * used) AS kwh_before, sum(kwh / needs * least(greatest(needs - sooner, 0), free)) AS kwh_after,
       price * sum(kwh / needs * used) AS cost_before, price * sum(kwh / needs * least(greatest(needs - sooner, 0), free)) AS cost_after
FROM taken GROUP BY h, price
"""
