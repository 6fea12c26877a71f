"""Whether charging behaviour has moved away from what the session forecaster learned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.functions.expressions import utc_week_start
from kilowatt.operators.features import is_training_row
from kilowatt.operators.ordering import BLOCK, in_time_order, lay_out
from kilowatt.operators.sessions import CLEAN_SESSIONS_SQL
from kilowatt.plans.storage import join_small

MEASURES = ["kwh", "session_hours", "utilization"]
BINS = 10
# Shares below this count as this much, so that empty bins have a logarithm.
LEAST_SHARE = 0.0001
# Critical value of the two-sample Kolmogorov-Smirnov test at a level of five percent.
CRITICAL = 1.36


def demand_drift(clean: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Compare each later week with the forecaster's training rows: greatest gap between the two distributions, and stability index.

    Rows are first counted by value.  These counts are range-partitioned by value and added
    up within each block of the range; a table with one row for each block, measure and week
    carries the totals on.  The gap can only peak at a value of the week or just before one,
    so no value is paired with weeks that lack it.  Without training rows there is nothing
    to compare with: the figures are null.
    """
    ordered = in_time_order(clean.select("session_id", "connect_ts", *MEASURES), "connect_ts", "session_id", "kwh", "_previous").where("_rank > 1")
    # training rows have no week
    week = F.when(~is_training_row(train_share), utc_week_start("connect_ts")).alias("window_start")
    values = ordered.select(week, *[F.round(m, 9).alias(m) for m in MEASURES]).unpivot(["window_start"], MEASURES, "measure", "value")
    laid = lay_out(values.groupBy("measure", "value", "window_start").agg(F.count(F.lit(1)).alias("_rows")), ["measure", "value"])
    trained = F.when(F.col("window_start").isNull(), F.col("_rows")).otherwise(0)

    totals = laid.groupBy(BLOCK, "measure", "window_start").agg(F.sum("_rows").alias("_rows"), F.sum(trained).alias("_trained"))
    blocks = totals.groupBy(BLOCK, "measure").agg(F.sum("_trained").alias("_trained"))
    measure = Window.partitionBy("measure")
    before = measure.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(BLOCK, "measure", F.coalesce(F.sum("_trained").over(before), F.lit(0)).alias("_trained_before"), F.sum("_trained").over(measure).alias("_n"))
    weekly = Window.partitionBy("measure", "window_start")
    before = weekly.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(BLOCK, "measure", "window_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(weekly).alias("_m"))
    carried = carried.join(blocks, [BLOCK, "measure"]).withColumnsRenamed({BLOCK: "_b", "measure": "_measure", "window_start": "_week"})

    upto = Window.partitionBy(BLOCK, "measure").orderBy("value")  # with all rows of the same value
    same = Window.partitionBy(BLOCK, "measure", "value")
    summed = laid.withColumns({"_trained_upto": F.sum(trained).over(upto), "_trained_here": F.sum(trained).over(same)})
    summed = summed.withColumn("_upto", F.sum("_rows").over(Window.partitionBy(BLOCK, "measure", "window_start").orderBy("value")))
    met = join_small(summed, carried, (F.col(BLOCK) == F.col("_b")) & (F.col("measure") == F.col("_measure")) & F.col("window_start").eqNullSafe(F.col("_week")), "inner")

    below = F.col("_trained_before") + F.col("_trained_upto") - F.col("_trained_here")
    share = F.try_divide(F.col("_before") + F.col("_upto"), F.col("_m"))
    gap = F.greatest(
        share - F.try_divide(below + F.col("_trained_here"), F.col("_n")),
        F.try_divide(below, F.col("_n")) - F.try_divide(F.col("_before") + F.col("_upto") - F.col("_rows"), F.col("_m")),
    )
    # an edge lies below a value if the training rows below that value reach the edge's rank
    bin_of = F.least(F.floor(F.try_divide(below * BINS, F.col("_n"))), F.lit(BINS - 1))
    found = met.select("measure", "window_start", "_rows", "_m", "_n", gap.alias("_gap"), bin_of.alias("_bin")).groupBy("measure", "window_start").agg(
        F.max("_gap").alias("ks"), F.max("_m").alias("sessions"), F.max("_n").alias("_n"), F.array(*[F.sum(F.when(F.col("_bin") == k, F.col("_rows")).otherwise(0)) for k in range(BINS)]).alias("_bins")
    ).checkpoint()  # one row for each week and measure
    usual = found.where("window_start is null").select("measure", F.col("_bins").alias("_usual"))

    def share_of(bins: str, k: int, rows: str) -> F.Column:
        return F.greatest(F.col(bins)[k] / F.col(rows), F.lit(LEAST_SHARE))

    parts = [(share_of("_bins", k, "sessions") - share_of("_usual", k, "_n")) * F.ln(share_of("_bins", k, "sessions") / share_of("_usual", k, "_n")) for k in range(BINS)]
    psi = F.when(F.col("_n") > 0, sum(parts[1:], parts[0]))
    n, m = F.col("_n").cast("double"), F.col("sessions").cast("double")
    return found.where("window_start is not null").join(usual, "measure", "left").select(
        "window_start", "measure", "sessions", "ks", psi.alias("psi"), (F.col("ks") > CRITICAL * F.sqrt(F.try_divide(n + m, n * m))).alias("drifted")
    )


DEMAND_DRIFT_SQL = CLEAN_SESSIONS_SQL + """
, placed AS (SELECT *, row_number() OVER (ORDER BY connect_ts, session_id) - 1 AS place, count(*) OVER () - 1 AS n FROM clean_sessions),
split AS (SELECT *, CASE WHEN place > floor(0.8 * n) THEN date_trunc('week', connect_ts) END AS later_week FROM placed WHERE place > 0),
vals AS (
  SELECT later_week AS week, 'kwh' AS measure, round(kwh, 9) AS x FROM split
  UNION ALL SELECT later_week, 'session_hours', round(session_hours, 9) FROM split
  UNION ALL SELECT later_week, 'utilization', round(utilization, 9) FROM split
),
weeks AS (SELECT measure, week, count(*) AS m FROM vals WHERE week IS NOT NULL GROUP BY ALL),
base AS (SELECT measure, x, row_number() OVER (PARTITION BY measure ORDER BY x) AS r, count(*) OVER (PARTITION BY measure) AS n FROM vals WHERE week IS NULL),
points AS (SELECT measure, x, week, count(*) AS c FROM vals GROUP BY ALL),
grid AS (
  SELECT w.measure, w.week, w.m, p.x, sum(p.c) FILTER (WHERE p.week = w.week) AS there, sum(p.c) FILTER (WHERE p.week IS NULL) AS usual
  FROM weeks w JOIN points p ON p.measure = w.measure GROUP BY ALL
),
gaps AS (
  SELECT measure, week, m, abs(sum(there) OVER upto / m - sum(usual) OVER upto / sum(usual) OVER (PARTITION BY measure, week)) AS gap
  FROM (SELECT * REPLACE (coalesce(there, 0) AS there, coalesce(usual, 0) AS usual) FROM grid)
  WINDOW upto AS (PARTITION BY measure, week ORDER BY x)
),
ks AS (SELECT measure, week, m, max(gap) AS ks FROM gaps GROUP BY ALL),
edges AS (
  SELECT b.measure, any_value(b.n) AS n, list(b.x) AS edges FROM base b JOIN range(1, 10) t(k) ON b.r = (t.k * b.n + 9) // 10 GROUP BY b.measure
),
binned AS (SELECT v.measure, v.week, len(list_filter(e.edges, lambda y: y < v.x)) AS bin, count(*) AS c FROM vals v JOIN edges e USING (measure) GROUP BY ALL),
shares AS (
  SELECT w.measure, w.week, e.n, greatest(coalesce(a.c, 0) / w.m, 0.0001) AS a, greatest(coalesce(b.c, 0) / e.n, 0.0001) AS b
  FROM weeks w JOIN edges e USING (measure) CROSS JOIN range(0, 10) t(k)
  LEFT JOIN binned a ON a.measure = w.measure AND a.week = w.week AND a.bin = t.k
  LEFT JOIN binned b ON b.measure = w.measure AND b.week IS NULL AND b.bin = t.k
),
psi AS (SELECT measure, week, any_value(n) AS n, sum((a - b) * ln(a / b)) AS psi FROM shares GROUP BY ALL)
SELECT week AS window_start, measure, m AS sessions, ks, psi, ks > 1.36 * sqrt((n + m) / (n * m)) AS drifted
FROM ks JOIN psi USING (measure, week)
"""
