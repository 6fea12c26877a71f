"""CSV inputs: the long tables written in export layouts read back exactly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir
from kilowatt.operators import panel as PN
from kilowatt.operators import sessions as S
from kilowatt.operators.reshape import to_wide
from kilowatt.sources import csv_inputs as C
from kilowatt.sources.tables import read_readings, read_sessions, read_time_steps, read_zones


def write_csv(df, path):
    df.coalesce(1).write.option("header", True).csv(path)
    return path


def same_rows(a, b):
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_zone_matrices_round_trip(spark, tmp_dir):
    readings = PN.distinct_readings(read_readings(spark, data_dir("odd")))
    zones = sorted(r[0] for r in readings.select("zone_id").distinct().collect())
    folder = os.path.join(tmp_dir, "matrices")
    os.makedirs(folder)
    for m in PN.MEASURES:
        wide = to_wide(readings, "step", "zone_id", m, zones).orderBy("step")
        out = write_csv(wide, os.path.join(tmp_dir, f"{m}-dir"))
        part = [f for f in os.listdir(out) if f.endswith(".csv")][0]
        os.link(os.path.join(out, part), os.path.join(folder, f"{m}.csv"))
    back = C.read_zone_matrices(spark, folder)
    assert same_rows(back.select("zone_id", "step", *PN.MEASURES), readings)


def test_matrix_of_a_very_large_network(spark, tmp_dir):
    zones = range(1, 25_001)
    path = os.path.join(tmp_dir, "occupancy.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(["step", *map(str, zones)]) + "\n")
        fh.write(",".join(["0", *(f"{z}.5" for z in zones)]) + "\n")
        fh.write(",".join(["1", "", *(str(z) for z in zones[1:])]) + "\n")
    found = {(r["zone_id"], r["step"]): r["occupancy"] for r in C.read_wide_matrix(spark, path, "occupancy").collect()}
    assert found == {(z, 0): z + 0.5 for z in zones} | {(z, 1): float(z) if z > 1 else None for z in zones}


def test_time_axis_with_bom(spark, tmp_dir):
    axis = read_time_steps(spark, data_dir("sf0.001"))
    path = os.path.join(tmp_dir, "time.csv")
    rows = axis.orderBy("step").collect()
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write("year,month,day,hour,minute,second\n")
        for r in rows:
            fh.write(f"{r['year']},{r['month']},{r['day']},{r['hour']},{r['minute']},{r['second']}\n")
    assert same_rows(C.read_time_axis(spark, path), axis)


def test_zones_round_trip(spark, tmp_dir):
    zones = read_zones(spark, data_dir("sf0.1"))
    renamed = zones.select(*[F.col(dst).alias(src) for src, dst in C.ZONE_COLUMNS.items()])
    path = write_csv(renamed, os.path.join(tmp_dir, "information"))
    assert same_rows(C.read_zones(spark, path).select(*zones.columns), zones)


def test_session_export_cleans_the_same(spark, tmp_dir):
    raw = read_sessions(spark, data_dir("odd")).drop("user_inputs")
    renamed = raw.select(*[F.col(dst).cast("string").alias(src) for src, dst in C.SESSION_EXPORT_COLUMNS.items()])
    path = write_csv(renamed, os.path.join(tmp_dir, "sessions"))
    back = C.read_session_export(spark, path)
    assert same_rows(S.clean_sessions(back), S.clean_sessions(read_sessions(spark, data_dir("odd"))))


def test_zone_edges_from_matrices(spark, tmp_dir):
    ids = [101, 102, 103]
    adj = os.path.join(tmp_dir, "adj.csv")
    dist = os.path.join(tmp_dir, "distance.csv")
    with open(adj, "w") as fa, open(dist, "w") as fd:
        fa.write("zone," + ",".join(map(str, ids)) + "\n")
        fd.write("zone," + ",".join(map(str, ids)) + "\n")
        for a in ids:
            fa.write(f"{a}," + ",".join("1" if abs(a - b) == 1 else "0" for b in ids) + "\n")
            fd.write(f"{a}," + ",".join(str(float(abs(a - b))) for b in ids) + "\n")
    edges = {(r["src_zone"], r["dst_zone"]): (r["adjacent"], r["distance_km"]) for r in C.read_zone_edges(spark, adj, dist).collect()}
    assert len(edges) == 9 and edges[(101, 102)] == (1, 1.0) and edges[(101, 103)] == (0, 2.0)


def test_stations_in_either_layout(spark, tmp_dir):
    def stations(name: str, text: str):
        path = os.path.join(tmp_dir, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        return C.read_stations(spark, path)

    named = stations("named.csv", "station_id,longitude,latitude,fast,slow,count,grid\n7,114.1,22.5,2,3,5,102\n8,,x,,1,,\n")
    assert [tuple(x) for x in named.orderBy("station_id").collect()] == [(7, 102, 114.1, 22.5, 2, 3, 5), (8, None, None, None, None, 1, None)]
    # without an id, a station is known by all of its values
    plain = stations("plain.csv", "longitude,latitude,fast,slow,count\n114.1,22.5,2,3,5\n114.1,22.5,2,3,6\n").collect()
    assert len({x.station_id for x in plain}) == 2 and {x.zone_id for x in plain} == {None}
