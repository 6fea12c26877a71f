"""How charging demand really responds to price, measured on the zone panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.functions.expressions import tariff_period
from kilowatt.operators.panel import PANEL_SQL

# Prices that differ from the network's by less than this don't move.
STILL = 1e-9


def price_response(panel: DataFrame) -> DataFrame:
    """Elasticity and correlation of volume and price in each tariff period.

    Both measures count relative to the zone's own mean, less the mean of all zones at the
    same step, so what remains is how a zone's demand moves with its own price.  Zones with
    a missing value or a mean of zero don't count.  Sums by zone and by step are combined
    inside the tasks first; no zone's series is gathered.
    """
    rows = panel.select(tariff_period(F.hour("ts")).alias("period"), "zone_id", "step", "volume", "price")
    means = rows.groupBy("period", "zone_id").agg(F.avg("volume").alias("_v"), F.avg("price").alias("_p"), F.count_if(F.col("volume").isNull() | F.col("price").isNull()).alias("_missing"))
    counting = means.where("_missing = 0 and _v > 0 and _p > 0").drop("_missing")
    relative = rows.join(counting, ["period", "zone_id"]).select("period", "zone_id", "step", (F.col("volume") / F.col("_v")).alias("v"), (F.col("price") / F.col("_p")).alias("p"))
    swings = relative.groupBy("period", "step").agg(F.avg("v").alias("_v"), F.avg("p").alias("_p"))
    own = relative.join(swings, ["period", "step"]).select("period", "zone_id", (F.col("v") - F.col("_v")).alias("v"), (F.col("p") - F.col("_p")).alias("p"))
    sums = own.groupBy("period").agg(
        F.count_distinct("zone_id").alias("zones"), F.sum(F.col("v") * F.col("p")).alias("_vp"), F.sum(F.col("p") * F.col("p")).alias("_pp"), F.sum(F.col("v") * F.col("v")).alias("_vv"), F.max(F.abs("p")).alias("_most_p"), F.max(F.abs("v")).alias("_most_v")
    )
    moves = (F.col("zones") >= 2) & (F.col("_most_p") > STILL)
    steps = rows.groupBy("period").agg(F.count_distinct("step").alias("steps"))
    return steps.join(sums, "period", "left").select(
        "period",
        F.coalesce("zones", F.lit(0)).cast("long").alias("zones"),
        "steps",
        F.when(moves, -F.col("_vp") / F.col("_pp")).alias("elasticity"),
        F.when(moves & (F.col("_most_v") > STILL), F.col("_vp") / F.sqrt(F.col("_vv") * F.col("_pp"))).alias("correlation"),
    )


PRICE_RESPONSE_SQL = PANEL_SQL + """
, r AS (
  SELECT *, CASE WHEN hour(ts) <= 6 OR hour(ts) >= 22 THEN 'Off-Peak' WHEN hour(ts) BETWEEN 7 AND 9 OR hour(ts) BETWEEN 14 AND 16 THEN 'Shoulder' ELSE 'Peak' END AS period FROM panel
),
m AS (
  SELECT period, zone_id, avg(volume) AS mv, avg(price) AS mp FROM r GROUP BY period, zone_id
  HAVING count(*) = count(volume) AND count(*) = count(price) AND avg(volume) > 0 AND avg(price) > 0
),
x AS (
  SELECT r.period, r.zone_id, r.step, volume / mv - avg(volume / mv) OVER w AS v, price / mp - avg(price / mp) OVER w AS p
  FROM r JOIN m ON m.period = r.period AND m.zone_id = r.zone_id WINDOW w AS (PARTITION BY r.period, r.step)
),
s AS (SELECT period, count(DISTINCT zone_id) AS zones, sum(v * p) AS vp, sum(p * p) AS pp, sum(v * v) AS vv, max(abs(p)) AS ap, max(abs(v)) AS av FROM x GROUP BY period)
SELECT t.period, coalesce(zones, 0) AS zones, t.steps, CASE WHEN zones >= 2 AND ap > 1e-9 THEN -vp / pp END AS elasticity,
       CASE WHEN zones >= 2 AND ap > 1e-9 AND av > 1e-9 THEN vp / sqrt(vv * pp) END AS correlation
FROM (SELECT period, count(DISTINCT step) AS steps FROM r GROUP BY period) t LEFT JOIN s USING (period)
"""
