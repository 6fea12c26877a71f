"""What happens across the zone graph: where drivers could go instead, and how peaks spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.operators.panel import PANEL_SQL
from kilowatt.plans.storage import join_small


def zone_relief(panel: DataFrame, links: DataFrame, zones: DataFrame) -> DataFrame:
    """For every zone and step, the quietest adjacent zone, if it is quieter than the zone itself.

    Links count in their own direction only.  Neighbours need chargers and a known rate at
    the step.  Equal rates go to the nearer zone, then to the smaller id.  Every reading is
    sent once to its own zone and once to each zone that links to it, so the panel is built
    only once and no zone's neighbours are gathered.
    """
    open_zones = zones.where("charger_count > 0").select(F.col("zone_id").alias("dst_zone"))
    adjacent = links.where((F.col("adjacent") == 1) & (F.col("src_zone") != F.col("dst_zone"))).dropDuplicates(["src_zone", "dst_zone"])
    seen_from = adjacent.join(open_zones, "dst_zone", "left_semi").groupBy(F.col("dst_zone").alias("zone_id")).agg(F.collect_list(F.struct(F.col("src_zone").alias("to"), "distance_km")).alias("_seen"))
    own = F.array(F.struct(F.col("zone_id").alias("to"), F.lit(None).cast("double").alias("distance_km")))
    # the link's own zone never comes with a distance, and a neighbour always does
    sent = join_small(panel.select("zone_id", "step", "occupancy_rate"), seen_from, "zone_id").select("zone_id", "step", "occupancy_rate", F.inline(F.concat(own, F.coalesce("_seen", F.array().cast("array<struct<to:bigint,distance_km:double>>")))))
    itself = F.col("to") == F.col("zone_id")
    rate = F.when(~itself, F.col("occupancy_rate"))
    best = F.min(F.when(rate.isNotNull(), F.struct(rate.alias("rate"), "distance_km", "zone_id")))
    met = sent.groupBy("to", "step").agg(
        F.max(itself).alias("_present"), F.max(F.when(itself, F.col("occupancy_rate"))).alias("occupancy_rate"), F.count(rate).alias("neighbours"), F.avg(rate).alias("neighbour_rate"), best.alias("_best")
    )
    quieter = F.col("_best.rate") < F.col("occupancy_rate")
    return met.where("_present").select(
        F.col("to").alias("zone_id"),
        "step",
        "occupancy_rate",
        "neighbours",
        "neighbour_rate",
        F.when(quieter, F.col("_best.zone_id")).alias("relief_zone"),
        F.when(quieter, F.col("_best.rate")).alias("relief_rate"),
    )


ZONE_RELIEF_SQL = PANEL_SQL + """
, near AS (
  SELECT DISTINCT src_zone, dst_zone, distance_km FROM zone_links
  WHERE adjacent = 1 AND src_zone <> dst_zone AND dst_zone IN (SELECT zone_id FROM grid_zones WHERE charger_count > 0)
),
met AS (
  SELECT p.zone_id, p.step, any_value(p.occupancy_rate) AS occupancy_rate, count(q.occupancy_rate) AS neighbours, avg(q.occupancy_rate) AS neighbour_rate,
         arg_min(q.zone_id, (q.occupancy_rate, n.distance_km, q.zone_id)) FILTER (WHERE q.occupancy_rate IS NOT NULL) AS z, min(q.occupancy_rate) AS r
  FROM panel p LEFT JOIN near n ON n.src_zone = p.zone_id LEFT JOIN panel q ON q.zone_id = n.dst_zone AND q.step = p.step
  GROUP BY p.zone_id, p.step
)
SELECT zone_id, step, occupancy_rate, neighbours, neighbour_rate, CASE WHEN r < occupancy_rate THEN z END AS relief_zone,
       CASE WHEN r < occupancy_rate THEN r END AS relief_rate
FROM met
"""
