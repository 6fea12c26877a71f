"""Reports over the clean zone panel.

Most reports aggregate per zone first and then across zones, matching the
unweighted "mean of zone means" the analysis uses.  Top-k zone lists are
at most k rows and are joined to the panel as broadcast semi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.functions.expressions import PEAK_HOURS, in_bands, is_weekend, weekday0
from kilowatt.operators import distributions as D
from kilowatt.operators.panel import PANEL_SQL
from kilowatt.operators.pricing import week_grid
from kilowatt.operators.session_reports import _density_sql, _histogram_sql
from kilowatt.operators.sessions import CLEAN_SESSIONS_SQL


def top_zones(panel: DataFrame, k: int = 20, measure: str = "occupancy") -> DataFrame:
    """The k zones with the largest total ``measure``; ties by zone id; all-null zones last."""
    totals = panel.groupBy("zone_id").agg(F.sum(measure).alias("total"))
    top = totals.orderBy(F.desc_nulls_last("total"), F.asc("zone_id")).limit(k)
    w = Window.orderBy(F.desc_nulls_last("total"), F.asc("zone_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "zone_id", F.col("total").cast("double"))


def keep_zones(panel: DataFrame, chosen: DataFrame) -> DataFrame:
    """Semi-join the panel to a short zone list (at most k rows, broadcast)."""
    return panel.join(F.broadcast(chosen.select("zone_id")), "zone_id", "left_semi")


def top_zone_hourly_occupancy(panel: DataFrame, k: int = 20) -> DataFrame:
    rows = keep_zones(panel, top_zones(panel, k, "occupancy"))
    return rows.groupBy("zone_id", F.hour("ts").cast("int").alias("hour")).agg(F.avg("occupancy").alias("mean_occupancy"))


def zone_price_occupancy(panel: DataFrame, zones: DataFrame) -> DataFrame:
    means = panel.groupBy("zone_id").agg(F.avg("price").alias("mean_price"), F.avg("occupancy_rate").alias("mean_rate"))
    means = means.filter(F.col("mean_price").isNotNull() & F.col("mean_rate").isNotNull())
    flags = zones.select("zone_id", F.col("cbd").alias("_cbd"))
    out = means.join(flags, "zone_id", "left")
    return out.select("zone_id", "mean_price", "mean_rate", F.coalesce("_cbd", F.lit(0)).cast("int").alias("cbd"))


def price_occupancy_fit(zone_means: DataFrame) -> DataFrame:
    """Correlation and least-squares line of zone mean rate on zone mean price."""
    s = zone_means.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.covar_samp("mean_rate", "mean_price").alias("_cov"),
        F.var_samp("mean_price").alias("_vx"),
        F.var_samp("mean_rate").alias("_vy"),
        F.avg("mean_price").alias("_mx"),
        F.avg("mean_rate").alias("_my"),
    )
    enough = (F.col("n") > 2) & (F.col("_vx") > 0)
    slope = F.col("_cov") / F.col("_vx")
    corr = F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))
    return s.select(
        "n",
        F.when(enough & (F.col("_vy") > 0), corr).alias("correlation"),
        F.when(enough, slope).alias("slope"),
        F.when(enough, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )


def network_occupancy(panel: DataFrame) -> DataFrame:
    """Unweighted mean rate across zones at each step, with calendar parts of its time."""
    g = panel.groupBy("step", "ts").agg(F.avg("occupancy_rate").alias("network_rate"))
    return g.select(
        "step",
        "ts",
        F.hour("ts").cast("int").alias("hour"),
        weekday0("ts").alias("day_of_week"),
        is_weekend(weekday0("ts")).alias("is_weekend"),
        "network_rate",
    )


def weekly_profile(network: DataFrame) -> DataFrame:
    cells = network.groupBy("day_of_week", "hour").agg(F.avg("network_rate").alias("mean_rate"))
    return week_grid(network.sparkSession).join(cells, ["day_of_week", "hour"], "left").select("day_of_week", "hour", "mean_rate")


def weekend_occupancy(network: DataFrame) -> DataFrame:
    kinds = network.sparkSession.range(2).select(F.col("id").cast("int").alias("is_weekend"))
    means = network.groupBy("is_weekend").agg(F.avg("network_rate").alias("mean_rate"))
    return kinds.join(means, "is_weekend", "left").select("is_weekend", "mean_rate")


def zone_peak_contrast(panel: DataFrame, k: int = 15) -> DataFrame:
    rows = keep_zones(panel, top_zones(panel, k, "occupancy_rate"))
    peak = in_bands(F.hour("ts"), PEAK_HOURS)
    return rows.groupBy("zone_id").agg(
        F.avg(F.when(peak, F.col("occupancy_rate"))).alias("peak_rate"),
        F.avg(F.when(~peak, F.col("occupancy_rate"))).alias("other_rate"),
    )


def volatility_window(steps: int, cap: int = 24) -> int:
    """Rows in the rolling window: min(cap, steps // 4), with 0 read as cap and 1 as 2."""
    k = min(cap, steps // 4)
    if k == 0:
        return cap
    if k == 1:
        return 2
    return k


def rolling_volatility(panel: DataFrame, steps: int, k_zones: int = 5) -> DataFrame:
    """Rolling sample std of the rate for the network and the busiest zones."""
    network = network_occupancy(panel).select(F.lit("network").alias("series"), "step", F.col("network_rate").alias("rate"))
    zones = keep_zones(panel, top_zones(panel, k_zones, "occupancy_rate")).select(
        F.col("zone_id").cast("string").alias("series"), "step", F.col("occupancy_rate").alias("rate")
    )
    k = volatility_window(steps)
    w = Window.partitionBy("series").orderBy("step").rowsBetween(1 - k, 0)
    return network.unionByName(zones).withColumn("volatility", F.stddev_samp("rate").over(w))


def panel_rate_by(panel: DataFrame, part: F.Column, name: str) -> DataFrame:
    """Mean over zones of each zone's mean rate per calendar part."""
    per_zone = panel.groupBy("zone_id", part.alias(name)).agg(F.avg("occupancy_rate").alias("_zr"))
    return per_zone.groupBy(name).agg(F.avg("_zr").alias("panel_rate"))


def hourly_comparison(hourly_demand: DataFrame, panel: DataFrame) -> DataFrame:
    rates = panel_rate_by(panel, F.hour("ts").cast("int"), "hour")
    out = hourly_demand.select("hour", "sessions_per_day").join(rates, "hour", "left")
    return out.select("hour", "sessions_per_day", F.coalesce("panel_rate", F.lit(0.0)).alias("panel_rate"))


def weekday_comparison(sessions_per_weekday: DataFrame, panel: DataFrame) -> DataFrame:
    rates = panel_rate_by(panel, weekday0("ts"), "day_of_week")
    days = panel.sparkSession.range(7).select(F.col("id").cast("int").alias("day_of_week"))
    out = days.join(sessions_per_weekday, "day_of_week", "left").join(rates, "day_of_week", "left")
    return out.select(
        "day_of_week",
        F.coalesce("sessions_per_week", F.lit(0.0)).alias("sessions_per_week"),
        F.coalesce("panel_rate", F.lit(0.0)).alias("panel_rate"),
    )


def panel_summary(panel: DataFrame) -> DataFrame:
    per_zone = panel.groupBy("zone_id").agg(
        F.avg("occupancy").alias("o"), F.avg("price").alias("p"), F.avg("volume").alias("v"), F.avg("occupancy_rate").alias("r")
    )
    zm = per_zone.agg(F.struct(F.avg("o").alias("o"), F.avg("p").alias("p"), F.avg("v").alias("v"), F.avg("r").alias("r"))).scalar()
    return panel.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("step").cast("long").alias("steps"),
        F.count_distinct("zone_id").cast("long").alias("zones"),
        F.max("occupancy_rate").alias("max_rate"),
    ).select(
        "first_ts",
        "last_ts",
        "steps",
        "zones",
        zm.getField("o").alias("mean_occupancy"),
        zm.getField("p").alias("mean_price"),
        zm.getField("v").alias("mean_volume"),
        zm.getField("r").alias("mean_rate"),
        "max_rate",
    )


def price_histogram(panel: DataFrame, bins: int = 50) -> DataFrame:
    return D.histogram(D.as_values(panel, "price"), bins)


def rate_density(panel: DataFrame, points: int = 200) -> DataFrame:
    return D.kernel_density(D.as_values(panel, "occupancy_rate"), points, pad_bandwidths=3.0, clamp=(0.0, 1.0))


# DuckDB statements of the panel reports, used to check the Spark operators.
def _top_sql(k: int, measure: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, zone_id) AS INTEGER) AS rank, zone_id, total
FROM (SELECT zone_id, sum({measure}) AS total FROM panel GROUP BY zone_id)
QUALIFY rank <= {k}
"""


TOP_ZONES_SQL = PANEL_SQL + _top_sql(20, "occupancy")

TOP_ZONE_HOURLY_OCCUPANCY_SQL = PANEL_SQL + f"""
, top AS ({_top_sql(20, "occupancy")})
SELECT zone_id, hour(ts) AS hour, avg(occupancy) AS mean_occupancy
FROM panel WHERE zone_id IN (SELECT zone_id FROM top) GROUP BY 1, 2
"""

ZONE_PRICE_OCCUPANCY_SQL = PANEL_SQL + """
, means AS (SELECT zone_id, avg(price) AS mean_price, avg(occupancy_rate) AS mean_rate FROM panel GROUP BY zone_id)
SELECT m.zone_id, m.mean_price, m.mean_rate, coalesce(g.cbd, 0) AS cbd
FROM means m LEFT JOIN grid_zones g ON g.zone_id = m.zone_id
WHERE m.mean_price IS NOT NULL AND m.mean_rate IS NOT NULL
"""

PRICE_OCCUPANCY_FIT_SQL = ZONE_PRICE_OCCUPANCY_SQL.replace(
    "SELECT m.zone_id, m.mean_price, m.mean_rate, coalesce(g.cbd, 0) AS cbd", ", zpo AS (SELECT m.zone_id, m.mean_price, m.mean_rate"
).replace(
    "WHERE m.mean_price IS NOT NULL AND m.mean_rate IS NOT NULL",
    """WHERE m.mean_price IS NOT NULL AND m.mean_rate IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) > 2 AND var_samp(mean_price) > 0 AND var_samp(mean_rate) > 0
            THEN covar_samp(mean_rate, mean_price) / sqrt(var_samp(mean_price) * var_samp(mean_rate)) END AS correlation,
       CASE WHEN count(*) > 2 AND var_samp(mean_price) > 0 THEN covar_samp(mean_rate, mean_price) / var_samp(mean_price) END AS slope,
       CASE WHEN count(*) > 2 AND var_samp(mean_price) > 0
            THEN avg(mean_rate) - covar_samp(mean_rate, mean_price) / var_samp(mean_price) * avg(mean_price) END AS intercept
FROM zpo""",
)

NETWORK_SQL = PANEL_SQL + """
, network AS (
  SELECT step, ts, hour(ts) AS hour, isodow(ts) - 1 AS day_of_week, CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         avg(occupancy_rate) AS network_rate
  FROM panel GROUP BY step, ts
)
"""

NETWORK_OCCUPANCY_SQL = NETWORK_SQL + "SELECT * FROM network"

WEEKLY_PROFILE_SQL = NETWORK_SQL + """
, cells AS (SELECT day_of_week, hour, avg(network_rate) AS mean_rate FROM network GROUP BY 1, 2)
SELECT d.d AS day_of_week, h.h AS hour, c.mean_rate
FROM range(7) d(d) CROSS JOIN range(24) h(h) LEFT JOIN cells c ON c.day_of_week = d.d AND c.hour = h.h
"""

WEEKEND_OCCUPANCY_SQL = NETWORK_SQL + """
SELECT k.k AS is_weekend, (SELECT avg(network_rate) FROM network n WHERE n.is_weekend = k.k) AS mean_rate FROM range(2) k(k)
"""

ZONE_PEAK_CONTRAST_SQL = PANEL_SQL + f"""
, top AS ({_top_sql(15, "occupancy_rate")})
SELECT zone_id,
       avg(occupancy_rate) FILTER (WHERE hour(ts) BETWEEN 7 AND 10 OR hour(ts) BETWEEN 17 AND 20) AS peak_rate,
       avg(occupancy_rate) FILTER (WHERE NOT (hour(ts) BETWEEN 7 AND 10 OR hour(ts) BETWEEN 17 AND 20)) AS other_rate
FROM panel WHERE zone_id IN (SELECT zone_id FROM top) GROUP BY zone_id
"""

PANEL_SUMMARY_SQL = PANEL_SQL + """
, z AS (SELECT zone_id, avg(occupancy) AS o, avg(price) AS p, avg(volume) AS v, avg(occupancy_rate) AS r FROM panel GROUP BY zone_id)
SELECT min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT step) AS steps, count(DISTINCT zone_id) AS zones,
       (SELECT avg(o) FROM z) AS mean_occupancy, (SELECT avg(p) FROM z) AS mean_price,
       (SELECT avg(v) FROM z) AS mean_volume, (SELECT avg(r) FROM z) AS mean_rate, max(occupancy_rate) AS max_rate
FROM panel
"""

ROLLING_VOLATILITY_SQL = NETWORK_SQL + f"""
, top AS ({_top_sql(5, "occupancy_rate")}),
series AS (
  SELECT 'network' AS series, step, network_rate AS rate FROM network
  UNION ALL SELECT CAST(zone_id AS VARCHAR), step, occupancy_rate FROM panel WHERE zone_id IN (SELECT zone_id FROM top)
),
k AS (SELECT CASE WHEN least(24, count(*) // 4) = 0 THEN 24 WHEN least(24, count(*) // 4) = 1 THEN 2
                  ELSE least(24, count(*) // 4) END AS k FROM time_steps)
SELECT series, step, rate,
       CASE WHEN count(rate) OVER w >= 2 THEN stddev_samp(rate) OVER w END AS volatility
FROM series
WINDOW w AS (PARTITION BY series ORDER BY step ROWS BETWEEN (SELECT k - 1 FROM k) PRECEDING AND CURRENT ROW)
"""

PRICE_HISTOGRAM_SQL = PANEL_SQL + _histogram_sql("SELECT price AS v FROM panel WHERE price IS NOT NULL", 50)

RATE_DENSITY_SQL = PANEL_SQL + _density_sql("SELECT occupancy_rate AS v FROM panel WHERE occupancy_rate IS NOT NULL", 200, 3.0, True)

HOURLY_COMPARISON_SQL = CLEAN_SESSIONS_SQL.rstrip() + ",\n" + PANEL_SQL.strip()[len("WITH "):] + """
, days AS (SELECT greatest(count(DISTINCT date), 1) AS d FROM clean_sessions),
counts AS (SELECT hour, count(*) AS n FROM clean_sessions GROUP BY hour),
zone_hours AS (SELECT zone_id, hour(ts) AS hour, avg(occupancy_rate) AS r FROM panel GROUP BY 1, 2),
rates AS (SELECT hour, avg(r) AS panel_rate FROM zone_hours GROUP BY hour)
SELECT h.h AS hour, coalesce(c.n, 0) / (SELECT d FROM days) AS sessions_per_day, coalesce(r.panel_rate, 0.0) AS panel_rate
FROM range(24) h(h) LEFT JOIN counts c ON c.hour = h.h LEFT JOIN rates r ON r.hour = h.h
"""

WEEKDAY_COMPARISON_SQL = CLEAN_SESSIONS_SQL.rstrip() + ",\n" + PANEL_SQL.strip()[len("WITH "):] + """
, weeks AS (SELECT greatest(count(DISTINCT week), 1) AS w FROM clean_sessions),
counts AS (SELECT day_of_week, count(*) AS n FROM clean_sessions GROUP BY 1),
zone_days AS (SELECT zone_id, isodow(ts) - 1 AS day_of_week, avg(occupancy_rate) AS r FROM panel GROUP BY 1, 2),
rates AS (SELECT day_of_week, avg(r) AS panel_rate FROM zone_days GROUP BY 1)
SELECT d.d AS day_of_week, coalesce(c.n, 0) / (SELECT w FROM weeks) AS sessions_per_week, coalesce(r.panel_rate, 0.0) AS panel_rate
FROM range(7) d(d) LEFT JOIN counts c ON c.day_of_week = d.d LEFT JOIN rates r ON r.day_of_week = d.d
"""
