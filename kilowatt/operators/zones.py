"""Zone, station and zone-graph dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.functions.expressions import safe_ratio


def enrich_zones(zones: DataFrame) -> DataFrame:
    """Zones with a text key, fast-charger share and charger density (0 for a zero or missing divisor)."""
    return zones.select(
        "zone_id",
        F.col("zone_id").cast("string").alias("zone_key"),
        "charger_count",
        "fast_count",
        "area_km2",
        "cbd",
        "dynamic_pricing",
        safe_ratio("fast_count", "charger_count").alias("fast_ratio"),
        safe_ratio("charger_count", "area_km2").alias("charger_density"),
    )


def clean_charger_sites(stations: DataFrame) -> DataFrame:
    """Stations with a position and a charger count, plus their fast-charger share."""
    kept = stations.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & F.col("charger_count").isNotNull())
    return kept.select(
        "station_id",
        "zone_id",
        "longitude",
        "latitude",
        "fast",
        "slow",
        "charger_count",
        safe_ratio("fast", "charger_count").alias("fast_ratio"),
    )


def network_inventory(zones: DataFrame, stations: DataFrame) -> DataFrame:
    """One row: zone counts by kind, zone chargers, stations and station chargers."""
    s = stations.agg(
        F.count(F.lit(1)).cast("long").alias("stations"),
        F.coalesce(F.sum("charger_count"), F.lit(0)).cast("long").alias("station_chargers"),
    )
    z = zones.agg(
        F.count(F.lit(1)).cast("long").alias("zones"),
        F.count_if(F.col("cbd") == 1).cast("long").alias("cbd_zones"),
        F.count_if(F.col("dynamic_pricing") == 1).cast("long").alias("dynamic_pricing_zones"),
        F.coalesce(F.sum("charger_count"), F.lit(0)).cast("long").alias("zone_chargers"),
    )
    st = s.select(F.struct("*")).scalar()
    return z.select(
        "zones",
        "cbd_zones",
        (F.col("zones") - F.col("cbd_zones")).alias("other_zones"),
        "dynamic_pricing_zones",
        "zone_chargers",
        st.getField("stations").alias("stations"),
        st.getField("station_chargers").alias("station_chargers"),
    )


def zone_graph_shape(links: DataFrame) -> DataFrame:
    """Nodes, non-self edges, adjacent edges and their mean distance."""
    nodes = links.select(F.col("src_zone").alias("z")).union(links.select(F.col("dst_zone").alias("z"))).agg(
        F.count_distinct("z").cast("long")
    )
    edges = links.filter(F.col("src_zone") != F.col("dst_zone"))
    return edges.agg(
        F.count(F.lit(1)).cast("long").alias("edges"),
        F.count_if(F.col("adjacent") == 1).cast("long").alias("adjacent_edges"),
        F.avg("distance_km").alias("mean_distance_km"),
    ).select(nodes.scalar().alias("nodes"), "edges", "adjacent_edges", "mean_distance_km")


# DuckDB statements of the dimension queries, used to check the Spark operators.
ENRICH_ZONES_SQL = """
SELECT zone_id, CAST(zone_id AS VARCHAR) AS zone_key, charger_count, fast_count, area_km2, cbd, dynamic_pricing,
       coalesce(CASE WHEN charger_count <> 0 THEN fast_count / charger_count END, 0.0) AS fast_ratio,
       coalesce(CASE WHEN area_km2 <> 0 THEN charger_count / area_km2 END, 0.0) AS charger_density
FROM grid_zones
"""

CLEAN_CHARGER_SITES_SQL = """
SELECT station_id, zone_id, longitude, latitude, fast, slow, charger_count,
       coalesce(CASE WHEN charger_count <> 0 THEN fast / charger_count END, 0.0) AS fast_ratio
FROM charger_sites WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND charger_count IS NOT NULL
"""

NETWORK_INVENTORY_SQL = """
SELECT count(*) AS zones, count(*) FILTER (WHERE cbd = 1) AS cbd_zones, count(*) FILTER (WHERE cbd <> 1) AS other_zones,
       count(*) FILTER (WHERE dynamic_pricing = 1) AS dynamic_pricing_zones, coalesce(sum(charger_count), 0) AS zone_chargers,
       (SELECT count(*) FROM charger_sites) AS stations, (SELECT coalesce(sum(charger_count), 0) FROM charger_sites) AS station_chargers
FROM grid_zones
"""

ZONE_GRAPH_SHAPE_SQL = """
SELECT (SELECT count(DISTINCT z) FROM (SELECT src_zone AS z FROM zone_links UNION ALL SELECT dst_zone FROM zone_links)) AS nodes,
       count(*) AS edges, count(*) FILTER (WHERE adjacent = 1) AS adjacent_edges, avg(distance_km) AS mean_distance_km
FROM zone_links WHERE src_zone <> dst_zone
"""
