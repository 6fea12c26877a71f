"""Hour-of-week tariffs priced from utilization, and their projected effect.

Sessions are aggregated to demand cells first (hour x weekday, optionally
also keyed by site or any other columns in ``by``); all pricing is then
arithmetic on the cells.  The aggregation is the only shuffle, and it is
combined map-side, so only cell partials cross the network.

Demand response is local to a cell: energy and sessions scale by
``1 - elasticity * relative price change``; lost demand does not move to
cheaper hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatt.config import DEFAULT_TARIFF, TariffParams
from kilowatt.functions.expressions import (
    DAY_LABELS,
    clip,
    round_half_even,
    tariff_multiplier,
    tariff_period,
    utc_hour,
    utc_weekday,
)
from kilowatt.operators.panel import distinct_readings
from kilowatt.operators.sessions import CLEAN_SESSIONS_SQL
from kilowatt.plans.storage import join_small

SCHEDULE_COLUMNS = [
    "hour",
    "day_of_week",
    "predicted_util",
    "kwh",
    "session_count",
    "tariff_multiplier",
    "old_price",
    "new_price",
    "period",
    "kwh_adj",
    "sessions_old",
    "sessions_new",
    "util_after",
    "revenue_old",
    "revenue_new",
    "revenue_diff",
]


def demand_profile(clean: DataFrame, by: Sequence[str] = (), util_col: str = "utilization") -> DataFrame:
    """Mean utilization, energy and sessions per observed (by..., hour, weekday) cell.

    ``util_col`` names the utilization to price from, so a forecast column
    can stand in for the recorded one.
    """
    cells = clean.select(*by, utc_hour("connect_ts").alias("hour"), utc_weekday("connect_ts").alias("day_of_week"), util_col, "kwh")
    return cells.groupBy(*by, "hour", "day_of_week").agg(
        F.avg(util_col).alias("predicted_util"),
        F.sum("kwh").alias("kwh"),
        F.count(F.lit(1)).alias("session_count"),
    )


def price_cells(profile: DataFrame, params: TariffParams = DEFAULT_TARIFF) -> DataFrame:
    """Price each demand cell and project energy, sessions, utilization and revenue."""
    flat = F.lit(params.flat_price)
    m = tariff_multiplier("predicted_util", params)
    factor = F.lit(1.0) - F.lit(params.elasticity) * (F.col("new_price") - F.col("old_price")) / F.col("old_price")
    return (
        profile.withColumn("tariff_multiplier", m)
        .withColumn("old_price", flat)
        .withColumn("new_price", flat * F.col("tariff_multiplier"))
        .withColumn("period", tariff_period("hour"))
        .withColumn("_f", factor)
        .withColumn("kwh_adj", F.col("kwh") * F.col("_f"))
        .withColumn("sessions_old", F.col("session_count"))
        .withColumn("sessions_new", round_half_even(F.col("session_count") * F.col("_f")).cast("long"))
        .withColumn("util_after", clip(F.col("predicted_util") * F.col("_f"), 0.0, 1.0))
        .withColumn("revenue_old", F.col("old_price") * F.col("kwh"))
        .withColumn("revenue_new", F.col("new_price") * F.col("kwh_adj"))
        .withColumn("revenue_diff", F.col("revenue_new") - F.col("revenue_old"))
        .drop("_f")
    )


def tariff_schedule(clean: DataFrame, params: TariffParams = DEFAULT_TARIFF, by: Sequence[str] = ()) -> DataFrame:
    """The priced hour-of-week schedule, optionally one per ``by`` key."""
    return price_cells(demand_profile(clean, by), params).select(*by, *SCHEDULE_COLUMNS)


def site_tariff_schedule(clean: DataFrame, params: TariffParams = DEFAULT_TARIFF) -> DataFrame:
    return tariff_schedule(clean, params, by=["site_label"]).select(
        "site_label",
        "hour",
        "day_of_week",
        "predicted_util",
        "kwh",
        "session_count",
        "tariff_multiplier",
        "new_price",
        "period",
        "kwh_adj",
        "sessions_new",
        "util_after",
        "revenue_old",
        "revenue_new",
        "revenue_diff",
    )


def station_tariff_schedule(clean: DataFrame, params: TariffParams = DEFAULT_TARIFF) -> DataFrame:
    """The schedule priced separately for every charging station.

    Each station's hour-of-week cells come from its own sessions, so a busy
    station can surge in hours when the network as a whole is flat.
    """
    return tariff_schedule(clean, params, by=["station_id"]).select(
        "station_id",
        "hour",
        "day_of_week",
        "predicted_util",
        "kwh",
        "session_count",
        "tariff_multiplier",
        "new_price",
        "period",
        "kwh_adj",
        "sessions_new",
        "util_after",
        "revenue_old",
        "revenue_new",
        "revenue_diff",
    )


def forecast_tariff_schedule(scored: DataFrame, params: TariffParams = DEFAULT_TARIFF) -> DataFrame:
    """Hour-of-week cells priced from predicted utilization, with the observed one beside it.

    ``scored`` has a row for each session: hour, day_of_week, prediction, label (the observed
    utilization, which doesn't enter the price) and kwh.
    """
    cells = scored.groupBy("hour", "day_of_week").agg(
        F.avg("prediction").alias("predicted_util"), F.avg("label").alias("actual_util"), F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("session_count")
    )
    return price_cells(cells, params).select(
        "hour", "day_of_week", "period", "predicted_util", "actual_util", "kwh", "session_count", "tariff_multiplier", "new_price", "kwh_adj", "revenue_old", "revenue_new"
    )


def tariff_summary(schedule: DataFrame) -> DataFrame:
    """Headline metrics of a schedule as (metric, value) rows."""
    offpeak = F.col("period") == "Off-Peak"
    s = schedule.agg(
        F.sum("revenue_old").alias("old"),
        F.sum("revenue_new").alias("new"),
        F.avg("predicted_util").alias("ub"),
        F.avg("util_after").alias("ua"),
        F.sum(F.when(offpeak, F.col("sessions_old"))).alias("so"),
        F.sum(F.when(offpeak, F.col("sessions_new"))).alias("sn"),
    )
    gain = F.coalesce(F.try_divide((F.col("new") - F.col("old")) * 100.0, F.col("old")), F.lit(0.0))
    uplift = F.coalesce(F.try_divide((F.col("sn") - F.col("so")).cast("double") * 100.0, F.col("so").cast("double")), F.lit(0.0))
    wide = s.select(
        round_half_even("old", 2).alias("total_revenue_old"),
        round_half_even("new", 2).alias("total_revenue_new"),
        round_half_even(gain, 2).alias("revenue_gain_pct"),
        round_half_even("ub", 4).alias("util_before"),
        round_half_even("ua", 4).alias("util_after"),
        round_half_even(uplift, 2).alias("offpeak_uplift_pct"),
    )
    names = wide.columns
    return wide.unpivot([], names, "metric", "value").select("metric", F.col("value").cast("double"))


def hourly_tariff(schedule: DataFrame, params: TariffParams = DEFAULT_TARIFF) -> DataFrame:
    flat = F.lit(params.flat_price)
    return (
        schedule.groupBy("hour")
        .agg(F.avg("tariff_multiplier").alias("mean_multiplier"))
        .withColumn("hourly_price", flat * F.col("mean_multiplier"))
        .withColumn(
            "direction",
            F.when(F.col("hourly_price") > flat, F.lit("above")).when(F.col("hourly_price") < flat, F.lit("below")).otherwise(F.lit("flat")),
        )
    )


def period_revenue_change(schedule: DataFrame) -> DataFrame:
    g = schedule.groupBy("period").agg(F.sum("revenue_old").alias("revenue_old"), F.sum("revenue_new").alias("revenue_new"))
    change = F.coalesce(F.try_divide((F.col("revenue_new") - F.col("revenue_old")) * 100.0, F.col("revenue_old")), F.lit(0.0))
    return g.withColumn("change_pct", change)


def utilization_shift(schedule: DataFrame, bins: int = 39) -> DataFrame:
    """Cells per bin of utilization before and after pricing; bins equal on [0, 1]."""
    spark = schedule.sparkSession
    values = schedule.select(
        F.explode(
            F.array(
                F.struct(F.lit("before").alias("which"), F.col("predicted_util").alias("v")),
                F.struct(F.lit("after").alias("which"), F.col("util_after").alias("v")),
            )
        ).alias("x")
    ).select("x.which", "x.v").filter(F.col("v").isNotNull())
    first = F.floor(F.col("v") * F.lit(float(bins))) + F.lit(1)
    # The product can round to the wrong side of an edge (31 / 39 * 39 < 31).
    fixed = F.when(F.col("v") >= first / F.lit(float(bins)), first + 1).when(F.col("v") < (first - 1) / F.lit(float(bins)), first - 1).otherwise(first)
    b = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).cast("int")
    counts = values.groupBy("which", b.alias("bin")).agg(F.count(F.lit(1)).alias("cells"))
    grid = spark.range(2 * bins).select(
        F.when(F.col("id") < bins, F.lit("before")).otherwise(F.lit("after")).alias("which"),
        (F.col("id") % bins + 1).cast("int").alias("bin"),
    )
    return grid.join(counts, ["which", "bin"], "left").select("which", "bin", F.coalesce("cells", F.lit(0)).cast("long").alias("cells"))


def week_grid(spark: SparkSession) -> DataFrame:
    """All 168 (day_of_week, hour) cells, Monday = 0."""
    return spark.range(168).select((F.col("id") / 24).cast("int").alias("day_of_week"), (F.col("id") % 24).cast("int").alias("hour"))


def multiplier_grid(schedule: DataFrame) -> DataFrame:
    grid = week_grid(schedule.sparkSession)
    labels = F.array(*[F.lit(d) for d in DAY_LABELS])
    return grid.join(schedule.select("day_of_week", "hour", "tariff_multiplier"), ["day_of_week", "hour"], "left").select(
        "day_of_week",
        F.element_at(labels, F.col("day_of_week") + 1).alias("day_label"),
        "hour",
        F.col("tariff_multiplier").alias("multiplier"),
    )


def offpeak_uplift(schedule: DataFrame) -> DataFrame:
    return (
        schedule.filter(F.col("period") == "Off-Peak")
        .groupBy("hour")
        .agg(F.sum("sessions_old").cast("long").alias("sessions_old"), F.sum("sessions_new").cast("long").alias("sessions_new"))
    )


__all__ = [
    "demand_profile",
    "price_cells",
    "tariff_schedule",
    "site_tariff_schedule",
    "station_tariff_schedule",
    "forecast_tariff_schedule",
    "tariff_summary",
    "hourly_tariff",
    "period_revenue_change",
    "utilization_shift",
    "multiplier_grid",
    "offpeak_uplift",
    "week_grid",
]


# DuckDB statements of the tariff queries over the clean sessions, used to
# check the Spark operators.

def zone_tariff(readings: DataFrame, zones: DataFrame, params: TariffParams = DEFAULT_TARIFF) -> DataFrame:
    """The price that each zone announces after every reading, from the occupancy known by then.

    A reading without occupancy keeps the last known rate, and a zone that has none yet
    charges the flat price.  Only earlier steps of the same zone count, so later readings
    change no earlier price.  Zones without chargers announce nothing.
    """
    equipped = zones.where("charger_count > 0").select("zone_id", "charger_count")
    rate = clip(F.col("occupancy") / F.col("charger_count"), 0.0, 1.0)
    by_step = Window.partitionBy("zone_id").orderBy("step")
    known = join_small(distinct_readings(readings), equipped, "zone_id", "inner").select("zone_id", "step", F.last(rate, True).over(by_step).alias("known_rate"))
    priced = known.withColumn("multiplier", tariff_multiplier("known_rate", params))
    return priced.select(
        "zone_id",
        "step",
        "known_rate",
        "multiplier",
        (F.lit(params.flat_price) * F.col("multiplier")).alias("new_price"),
        (F.col("multiplier") != F.lag("multiplier", 1, 1.0).over(by_step)).alias("changed"),
    )


ZONE_TARIFF_SQL = """
WITH rates AS (
  SELECT DISTINCT r.zone_id, r.step, least(greatest(r.occupancy / g.charger_count, 0.0), 1.0) AS rate, r.occupancy
  FROM zone_readings r JOIN grid_zones g ON g.zone_id = r.zone_id WHERE g.charger_count > 0
),
known AS (
  SELECT zone_id, step, last_value(CASE WHEN occupancy IS NOT NULL THEN rate END IGNORE NULLS) OVER (PARTITION BY zone_id ORDER BY step) AS known_rate
  FROM rates
),
priced AS (
  SELECT *, CASE WHEN known_rate >= 0.8 THEN 1.3 + 0.5 * least((known_rate - 0.8) / 0.2, 1.0)
                 WHEN known_rate <= 0.3 THEN 0.85 - 0.25 * least((0.3 - known_rate) / 0.3, 1.0)
                 ELSE 1.0 END AS multiplier
  FROM known
)
SELECT zone_id, step, known_rate, multiplier, 15.0 * multiplier AS new_price,
       multiplier <> lag(multiplier, 1, 1.0) OVER (PARTITION BY zone_id ORDER BY step) AS changed
FROM priced
"""

DEMAND_PROFILE_SQL = CLEAN_SESSIONS_SQL + """
SELECT hour, day_of_week, avg(utilization) AS predicted_util, sum(kwh) AS kwh, count(*) AS session_count
FROM clean_sessions GROUP BY hour, day_of_week
"""

_PRICED_CELLS_SQL = """
, profile AS (
  SELECT {by} hour, day_of_week, avg(utilization) AS predicted_util, sum(kwh) AS kwh, count(*) AS session_count
  FROM clean_sessions GROUP BY {by} hour, day_of_week
),
priced AS (
  SELECT *, CASE WHEN predicted_util >= 0.8 THEN 1.3 + 0.5 * least((predicted_util - 0.8) / 0.2, 1.0)
                 WHEN predicted_util <= 0.3 THEN 0.85 - 0.25 * least((0.3 - predicted_util) / 0.3, 1.0)
                 ELSE 1.0 END AS tariff_multiplier
  FROM profile
),
projected AS (
  SELECT *, 15.0 AS old_price, 15.0 * tariff_multiplier AS new_price,
         1.0 - 0.3 * (15.0 * tariff_multiplier - 15.0) / 15.0 AS f,
         CASE WHEN hour <= 6 OR hour >= 22 THEN 'Off-Peak'
              WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 14 AND 16 THEN 'Shoulder' ELSE 'Peak' END AS period
  FROM priced
),
schedule AS (
  SELECT {by} hour, day_of_week, predicted_util, kwh, session_count, tariff_multiplier, old_price, new_price, period,
         kwh * f AS kwh_adj, session_count AS sessions_old, CAST(roundbankers(session_count * f, 0) AS BIGINT) AS sessions_new,
         least(greatest(predicted_util * f, 0.0), 1.0) AS util_after,
         old_price * kwh AS revenue_old, new_price * kwh * f AS revenue_new, new_price * kwh * f - old_price * kwh AS revenue_diff
  FROM projected
)
"""

SCHEDULE_SQL = CLEAN_SESSIONS_SQL + _PRICED_CELLS_SQL.format(by="")

TARIFF_SCHEDULE_SQL = SCHEDULE_SQL + "SELECT * FROM schedule"

SITE_TARIFF_SCHEDULE_SQL = CLEAN_SESSIONS_SQL + _PRICED_CELLS_SQL.format(by="site_label,") + """
SELECT site_label, hour, day_of_week, predicted_util, kwh, session_count, tariff_multiplier, new_price, period,
       kwh_adj, sessions_new, util_after, revenue_old, revenue_new, revenue_diff FROM schedule
"""

STATION_TARIFF_SCHEDULE_SQL = CLEAN_SESSIONS_SQL + _PRICED_CELLS_SQL.format(by="station_id,") + """
SELECT station_id, hour, day_of_week, predicted_util, kwh, session_count, tariff_multiplier, new_price, period,
       kwh_adj, sessions_new, util_after, revenue_old, revenue_new, revenue_diff FROM schedule
"""

TARIFF_SUMMARY_SQL = SCHEDULE_SQL + """
, s AS (
  SELECT sum(revenue_old) AS o, sum(revenue_new) AS n, avg(predicted_util) AS ub, avg(util_after) AS ua,
         sum(sessions_old) FILTER (WHERE period = 'Off-Peak') AS so, sum(sessions_new) FILTER (WHERE period = 'Off-Peak') AS sn
  FROM schedule
)
SELECT 'total_revenue_old' AS metric, roundbankers(o * 100, 0) / 100 AS value FROM s
UNION ALL SELECT 'total_revenue_new', roundbankers(n * 100, 0) / 100 FROM s
UNION ALL SELECT 'revenue_gain_pct', roundbankers(CASE WHEN o = 0 THEN 0 ELSE (n - o) * 100.0 / o END * 100, 0) / 100 FROM s
UNION ALL SELECT 'util_before', roundbankers(ub * 10000, 0) / 10000 FROM s
UNION ALL SELECT 'util_after', roundbankers(ua * 10000, 0) / 10000 FROM s
UNION ALL SELECT 'offpeak_uplift_pct', roundbankers(coalesce(CASE WHEN so = 0 THEN 0 ELSE (sn - so) * 100.0 / so END, 0) * 100, 0) / 100 FROM s
"""

HOURLY_TARIFF_SQL = SCHEDULE_SQL + """
SELECT hour, avg(tariff_multiplier) AS mean_multiplier, 15.0 * avg(tariff_multiplier) AS hourly_price,
       CASE WHEN 15.0 * avg(tariff_multiplier) > 15.0 THEN 'above' WHEN 15.0 * avg(tariff_multiplier) < 15.0 THEN 'below' ELSE 'flat' END AS direction
FROM schedule GROUP BY hour
"""

PERIOD_REVENUE_CHANGE_SQL = SCHEDULE_SQL + """
SELECT period, sum(revenue_old) AS revenue_old, sum(revenue_new) AS revenue_new,
       CASE WHEN sum(revenue_old) = 0 THEN 0.0 ELSE (sum(revenue_new) - sum(revenue_old)) * 100.0 / sum(revenue_old) END AS change_pct
FROM schedule GROUP BY period
"""

UTILIZATION_SHIFT_SQL = SCHEDULE_SQL + """
, vals AS (
  SELECT 'before' AS which, predicted_util AS v FROM schedule UNION ALL SELECT 'after', util_after FROM schedule
),
bins AS (
  SELECT w.which, b.bin FROM (VALUES ('before'), ('after')) w(which), range(1, 40) b(bin)
)
SELECT bins.which, CAST(bins.bin AS INTEGER) AS bin,
       (SELECT count(*) FROM vals WHERE vals.which = bins.which
          AND least(greatest(CAST(floor(v * 39) AS BIGINT) + 1, 1), 39) = bins.bin) AS cells
FROM bins
"""

MULTIPLIER_GRID_SQL = SCHEDULE_SQL + """
SELECT d.d AS day_of_week, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][d.d + 1] AS day_label, h.h AS hour,
       s.tariff_multiplier AS multiplier
FROM range(7) d(d) CROSS JOIN range(24) h(h)
LEFT JOIN schedule s ON s.day_of_week = d.d AND s.hour = h.h
"""

OFFPEAK_UPLIFT_SQL = SCHEDULE_SQL + """
SELECT hour, sum(sessions_old) AS sessions_old, sum(sessions_new) AS sessions_new
FROM schedule WHERE period = 'Off-Peak' GROUP BY hour
"""
