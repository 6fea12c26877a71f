"""Demand peaks as they spread through neighbouring zones and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.operators.components import connected
from kilowatt.operators.panel import PANEL_SQL
from kilowatt.plans.storage import ensure_checkpoint_dir, join_small

# A zone is busy from this multiple of its own mean occupancy rate on.
BUSY_FACTOR = 1.5
# Rates this close below the bound, as a share of it, reach it: means differ in their last digits by the order of summation.
TOLERANCE = 1e-9


def busy_cells(panel: DataFrame, factor: float = BUSY_FACTOR) -> DataFrame:
    """(zone, step) cells whose rate reaches ``factor`` times the zone's mean, each with the run of consecutive steps that it lies in.

    A run is named by its first step and its zone.
    """
    zone = Window.partitionBy("zone_id")
    bound = F.avg("occupancy_rate").over(zone) * F.lit(factor * (1 - TOLERANCE))
    busy = panel.select("zone_id", "step", "ts", "occupancy_rate", bound.alias("_bound")).where("occupancy_rate > 0 and occupancy_rate >= _bound")
    # consecutive steps keep the same distance from their place in the series
    island = busy.withColumn("_island", F.col("step") - F.row_number().over(zone.orderBy("step")))
    start = F.min("step").over(Window.partitionBy("zone_id", "_island"))
    return island.select("zone_id", "step", "ts", "occupancy_rate", F.struct(start.alias("step"), "zone_id").alias("run"))


def peak_events(panel: DataFrame, links: DataFrame, factor: float = BUSY_FACTOR) -> DataFrame:
    """One row for each group of busy cells connected over consecutive steps of a zone or adjacent zones at one step.

    Runs of a zone are the nodes of the graph, and runs of adjacent zones that share a step
    are linked, so its size follows the number of peaks, not of hours.  The least run of an
    event holds its first step and the smallest zone busy then.  Links count in both
    directions; zones without any have events of their own.
    """
    ensure_checkpoint_dir(panel.sparkSession)
    cells = busy_cells(panel, factor).checkpoint()
    pairs = links.where((F.col("adjacent") == 1) & (F.col("src_zone") != F.col("dst_zone"))).select(F.least("src_zone", "dst_zone").alias("zone_id"), F.greatest("src_zone", "dst_zone").alias("_to")).distinct()
    here = join_small(cells.select("zone_id", "step", F.col("run").alias("a")), pairs, "zone_id", "inner")
    there = cells.select(F.col("zone_id").alias("_to"), "step", F.col("run").alias("b"))
    groups = connected(here.join(there, ["_to", "step"]).select("a", "b"))
    placed = cells.join(groups.withColumnRenamed("node", "run"), "run", "left").withColumn("event", F.coalesce("component", "run"))
    hours = placed.groupBy("event", "step").agg(F.count(F.lit(1)).alias("_zones"), F.max("occupancy_rate").alias("_rate"), F.min("ts").alias("_ts"))
    spans = hours.groupBy("event").agg(
        F.min_by("_ts", "step").alias("first_ts"), F.max("step").alias("last_step"), F.sum("_zones").alias("cells"), F.max("_zones").alias("widest"), F.max("_rate").alias("peak_rate")
    )
    reached = placed.select("event", "zone_id").distinct().groupBy("event").agg(F.count(F.lit(1)).alias("zones"))
    return spans.join(reached, "event").select(
        F.col("event.step").alias("first_step"), F.col("event.zone_id").alias("first_zone"), "first_ts", "last_step", "cells", "zones", "widest", "peak_rate"
    )


# Follows every busy cell to all others that it touches, so it suits small panels only.
PEAK_EVENTS_SQL = PANEL_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, busy AS (
  SELECT zone_id, step, ts, occupancy_rate FROM (SELECT *, avg(occupancy_rate) OVER (PARTITION BY zone_id) AS usual FROM panel)
  WHERE occupancy_rate > 0 AND occupancy_rate >= 1.5 * usual * (1 - 1e-9)
),
near AS (
  SELECT src_zone AS x, dst_zone AS y FROM zone_links WHERE adjacent = 1
  UNION SELECT dst_zone, src_zone FROM zone_links WHERE adjacent = 1
),
touching AS (
  SELECT a.zone_id AS z, a.step AS s, b.zone_id AS z2, b.step AS s2 FROM busy a JOIN busy b ON a.zone_id = b.zone_id AND abs(a.step - b.step) = 1
  UNION ALL SELECT a.zone_id, a.step, b.zone_id, b.step FROM busy a JOIN near n ON n.x = a.zone_id JOIN busy b ON b.zone_id = n.y AND b.step = a.step
),
reach AS (
  SELECT zone_id AS z, step AS s, zone_id AS z2, step AS s2 FROM busy
  UNION SELECT r.z, r.s, t.z2, t.s2 FROM reach r JOIN touching t ON t.z = r.z2 AND t.s = r.s2
),
placed AS (
  SELECT b.*, e.first, count(*) OVER (PARTITION BY e.first, b.step) AS zones_then
  FROM busy b JOIN (SELECT z, s, min((s2, z2)) AS first FROM reach GROUP BY z, s) e ON e.z = b.zone_id AND e.s = b.step
)
SELECT min(step) AS first_step, arg_min(zone_id, (step, zone_id)) AS first_zone, min(ts) AS first_ts, max(step) AS last_step,
       count(*) AS cells, count(DISTINCT zone_id) AS zones, max(zones_then) AS widest, max(occupancy_rate) AS peak_rate
FROM placed GROUP BY first
"""
