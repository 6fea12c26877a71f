"""Descriptive reports over clean sessions: demand by hour, weekday and
period, energy and duration distributions, revenue per day, correlations.

Calendar parts are on the UTC clock of the connect time.  Divisors such as
"distinct dates" are scalar subqueries, which Spark runs once and inlines,
instead of cross joins.  Dense calendars (24 hours, 7 weekdays, 168 cells)
come from ``spark.range`` and are joined to the aggregates, which are at
most that size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.functions.expressions import pearson, round_half_even, usage_period
from kilowatt.operators import distributions as D
from kilowatt.operators.ordering import exact_quantiles
from kilowatt.operators.pricing import week_grid
from kilowatt.operators.sessions import CLEAN_SESSIONS_SQL, with_calendar


def period_summary(clean: DataFrame) -> DataFrame:
    cal = with_calendar(clean)
    return cal.groupBy("period").agg(
        F.count(F.lit(1)).alias("sessions"),
        round_half_even(F.avg("kwh"), 2).alias("mean_kwh"),
        round_half_even(F.avg("utilization"), 2).alias("mean_utilization"),
        round_half_even(F.sum("revenue"), 2).alias("revenue"),
    )


def hourly_demand(clean: DataFrame) -> DataFrame:
    """Sessions per observed day for each UTC hour, all 24 hours present."""
    cal = with_calendar(clean).select("hour", "date")
    days = cal.agg(F.greatest(F.count_distinct("date"), F.lit(1))).scalar()
    counts = cal.groupBy("hour").agg(F.count(F.lit(1)).alias("sessions"))
    hours = clean.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    out = hours.join(counts, "hour", "left").withColumn("sessions", F.coalesce("sessions", F.lit(0)).cast("long"))
    return out.select(
        "hour",
        "sessions",
        (F.col("sessions") / days.cast("double")).alias("sessions_per_day"),
        usage_period("hour").alias("period"),
    )


def peak_hour(hourly: DataFrame) -> DataFrame:
    """The busiest hour; the earliest wins a tie."""
    return hourly.orderBy(F.desc("sessions_per_day"), F.asc("hour")).limit(1).select("hour", "sessions_per_day")


def weekday_site_demand(clean: DataFrame) -> DataFrame:
    """Sessions per ISO week for every weekday x site label."""
    cal = with_calendar(clean).select("day_of_week", "site_label", "week")
    weeks = cal.agg(F.greatest(F.count_distinct("week"), F.lit(1))).scalar()
    counts = cal.groupBy("day_of_week", "site_label").agg(F.count(F.lit(1)).alias("sessions"))
    labels = cal.select("site_label").distinct()
    grid = labels.select("site_label", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_of_week"))
    out = grid.join(counts, ["day_of_week", "site_label"], "left").withColumn(
        "sessions", F.coalesce("sessions", F.lit(0)).cast("long")
    )
    return out.select("day_of_week", "site_label", "sessions", (F.col("sessions") / weeks.cast("double")).alias("sessions_per_week"))


def weekday_demand(clean: DataFrame) -> DataFrame:
    """Sessions per ISO week for each UTC weekday that has sessions."""
    cal = with_calendar(clean).select("day_of_week", "week")
    weeks = cal.agg(F.greatest(F.count_distinct("week"), F.lit(1))).scalar()
    return cal.groupBy("day_of_week").agg((F.count(F.lit(1)) / weeks.cast("double")).alias("sessions_per_week"))


def energy_stats(clean: DataFrame) -> DataFrame:
    """Count, mean, exact median and sample standard deviation of energy."""
    moments = clean.agg(
        F.count(F.lit(1)).alias("n"), F.avg("kwh").alias("mean"), F.stddev_samp("kwh").alias("std")
    )
    med = exact_quantiles(clean, "kwh", [0.5], names=["median"]).select(F.col("median"))
    return moments.select(
        F.col("n").cast("long").alias("n"), "mean", med.scalar().alias("median"), "std"
    )


def energy_histogram(clean: DataFrame, bins: int = 60) -> DataFrame:
    return D.histogram(D.as_values(clean, "kwh"), bins)


def revenue_histogram(clean: DataFrame, bins: int = 50) -> DataFrame:
    return D.histogram(D.as_values(clean, "revenue"), bins)


def energy_density(clean: DataFrame, points: int = 200) -> DataFrame:
    return D.kernel_density(D.as_values(clean, "kwh"), points)


def utilization_density(clean: DataFrame, points: int = 200) -> DataFrame:
    return D.kernel_density(D.as_values(clean, "utilization"), points, pad_bandwidths=3.0, clamp=(0.0, 1.0))


def duration_density(clean: DataFrame, points: int = 100) -> DataFrame:
    cal = with_calendar(clean)
    return D.kernel_density(D.as_values(cal, "session_hours", "period"), points, group_cols=["period"])


def duration_box_stats(clean: DataFrame) -> DataFrame:
    cal = with_calendar(clean)
    return D.box_stats(D.as_values(cal, "session_hours", "period"), ["period"])


def utilization_grid(clean: DataFrame) -> DataFrame:
    cal = with_calendar(clean)
    cells = cal.groupBy("hour", "day_of_week").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("utilization").alias("mean_utilization")
    )
    grid = week_grid(clean.sparkSession)
    out = grid.join(cells, ["day_of_week", "hour"], "left")
    return out.select("hour", "day_of_week", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"), "mean_utilization")


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per UTC date by usage period, plus a grand-total row with a null date."""
    cal = with_calendar(clean)

    def part(p: str) -> F.Column:
        return F.sum(F.when(F.col("period") == p, F.col("revenue")).otherwise(F.lit(0.0)))

    out = cal.rollup("date").agg(
        part("peak").alias("peak_revenue"),
        part("shoulder").alias("shoulder_revenue"),
        part("off-peak").alias("offpeak_revenue"),
    )
    return out.withColumn("total_revenue", F.col("peak_revenue") + F.col("shoulder_revenue") + F.col("offpeak_revenue"))


def idle_energy_correlation(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        pearson("idle_hours", "kwh").alias("correlation"),
        F.avg("idle_hours").alias("mean_idle_hours"),
    )


def approx_duration_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-site session-length percentiles with bounded memory per group.

    ``percentile_approx`` keeps a sketch per group, so a site holding a
    large share of all sessions is summarized without gathering its values;
    the returned values are actual data values with rank error at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("session_hours", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("site_label").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")).select(
        "site_label", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def session_summary(clean: DataFrame) -> DataFrame:
    """One row: counts, date range, means, exact median duration and total revenue."""
    cal = with_calendar(clean)
    base = cal.agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("station_id").cast("long").alias("stations"),
        F.count_distinct("site_label").cast("long").alias("sites"),
        F.avg("kwh").alias("mean_kwh"),
        F.avg("session_hours").alias("mean_session_hours"),
        F.avg("utilization").alias("mean_utilization"),
        F.avg("idle_hours").alias("mean_idle_hours"),
        F.sum("revenue").alias("total_revenue"),
    )
    med = exact_quantiles(clean, "session_hours", [0.5], names=["median"]).select("median").scalar()
    return base.select(
        "sessions",
        "first_date",
        "last_date",
        "stations",
        "sites",
        "mean_kwh",
        "mean_session_hours",
        med.alias("median_session_hours"),
        "mean_utilization",
        "mean_idle_hours",
        "total_revenue",
    )


# DuckDB statements of the session reports, used to check the Spark operators.
_PERIOD = (
    "CASE WHEN {h} BETWEEN 7 AND 10 OR {h} BETWEEN 17 AND 20 THEN 'peak' "
    "WHEN {h} BETWEEN 11 AND 16 THEN 'shoulder' ELSE 'off-peak' END"
)

PERIOD_SUMMARY_SQL = CLEAN_SESSIONS_SQL + f"""
SELECT {_PERIOD.format(h='hour')} AS period, count(*) AS sessions,
       roundbankers(avg(kwh) * 100, 0) / 100 AS mean_kwh,
       roundbankers(avg(utilization) * 100, 0) / 100 AS mean_utilization,
       roundbankers(sum(revenue) * 100, 0) / 100 AS revenue
FROM clean_sessions GROUP BY 1
"""

HOURLY_DEMAND_SQL = CLEAN_SESSIONS_SQL + f"""
, days AS (SELECT greatest(count(DISTINCT date), 1) AS d FROM clean_sessions),
counts AS (SELECT hour, count(*) AS n FROM clean_sessions GROUP BY hour)
SELECT h.h AS hour, coalesce(c.n, 0) AS sessions, coalesce(c.n, 0) / (SELECT d FROM days) AS sessions_per_day,
       {_PERIOD.format(h='h.h')} AS period
FROM range(24) h(h) LEFT JOIN counts c ON c.hour = h.h
"""

PEAK_HOUR_SQL = HOURLY_DEMAND_SQL.replace(
    "FROM range(24) h(h) LEFT JOIN counts c ON c.hour = h.h",
    "FROM range(24) h(h) LEFT JOIN counts c ON c.hour = h.h ORDER BY sessions_per_day DESC, hour LIMIT 1",
).replace(
    "SELECT h.h AS hour, coalesce(c.n, 0) AS sessions,", "SELECT h.h AS hour,"
).replace(f",\n       {_PERIOD.format(h='h.h')} AS period", "")

WEEKDAY_SITE_DEMAND_SQL = CLEAN_SESSIONS_SQL + """
, weeks AS (SELECT greatest(count(DISTINCT week), 1) AS w FROM clean_sessions),
labels AS (SELECT DISTINCT site_label FROM clean_sessions),
counts AS (SELECT day_of_week, site_label, count(*) AS n FROM clean_sessions GROUP BY 1, 2)
SELECT d.d AS day_of_week, l.site_label, coalesce(c.n, 0) AS sessions, coalesce(c.n, 0) / (SELECT w FROM weeks) AS sessions_per_week
FROM range(7) d(d) CROSS JOIN labels l
LEFT JOIN counts c ON c.day_of_week = d.d AND c.site_label = l.site_label
"""

ENERGY_STATS_SQL = CLEAN_SESSIONS_SQL + """
SELECT count(*) AS n, avg(kwh) AS mean, quantile_cont(kwh, 0.5) AS median, stddev_samp(kwh) AS std FROM clean_sessions
"""

UTILIZATION_GRID_SQL = CLEAN_SESSIONS_SQL + """
, cells AS (SELECT hour, day_of_week, count(*) AS n, avg(utilization) AS u FROM clean_sessions GROUP BY 1, 2)
SELECT h.h AS hour, d.d AS day_of_week, coalesce(c.n, 0) AS sessions, c.u AS mean_utilization
FROM range(24) h(h) CROSS JOIN range(7) d(d) LEFT JOIN cells c ON c.hour = h.h AND c.day_of_week = d.d
"""

DAILY_REVENUE_SQL = CLEAN_SESSIONS_SQL + f"""
, p AS (SELECT date, {_PERIOD.format(h='hour')} AS period, revenue FROM clean_sessions)
SELECT date,
       sum(CASE WHEN period = 'peak' THEN revenue ELSE 0 END) AS peak_revenue,
       sum(CASE WHEN period = 'shoulder' THEN revenue ELSE 0 END) AS shoulder_revenue,
       sum(CASE WHEN period = 'off-peak' THEN revenue ELSE 0 END) AS offpeak_revenue,
       sum(CASE WHEN period = 'peak' THEN revenue ELSE 0 END) + sum(CASE WHEN period = 'shoulder' THEN revenue ELSE 0 END)
         + sum(CASE WHEN period = 'off-peak' THEN revenue ELSE 0 END) AS total_revenue
FROM p GROUP BY ROLLUP (date)
"""

IDLE_ENERGY_CORRELATION_SQL = CLEAN_SESSIONS_SQL + """
SELECT count(*) AS n,
       CASE WHEN stddev_samp(idle_hours) > 0 AND stddev_samp(kwh) > 0 THEN covar_samp(idle_hours, kwh) / (stddev_samp(idle_hours) * stddev_samp(kwh)) END AS correlation,
       avg(idle_hours) AS mean_idle_hours
FROM clean_sessions
"""

SESSION_SUMMARY_SQL = CLEAN_SESSIONS_SQL + """
SELECT count(*) AS sessions, min(date) AS first_date, max(date) AS last_date, count(DISTINCT station_id) AS stations,
       count(DISTINCT site_label) AS sites, avg(kwh) AS mean_kwh, avg(session_hours) AS mean_session_hours,
       quantile_cont(session_hours, 0.5) AS median_session_hours, avg(utilization) AS mean_utilization,
       avg(idle_hours) AS mean_idle_hours, sum(revenue) AS total_revenue
FROM clean_sessions
"""

DURATION_BOX_STATS_SQL = CLEAN_SESSIONS_SQL + f"""
, v AS (SELECT {_PERIOD.format(h='hour')} AS period, session_hours AS x FROM clean_sessions),
q AS (
  SELECT period, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY period
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.period, f.n, f.q1, f.median, f.q3,
       min(x) FILTER (WHERE x >= lf AND x <= hf) AS whisker_low,
       max(x) FILTER (WHERE x >= lf AND x <= hf) AS whisker_high,
       count(*) FILTER (WHERE x < lf OR x > hf) AS outliers
FROM f JOIN v USING (period) GROUP BY f.period, f.n, f.q1, f.median, f.q3
"""


def _histogram_sql(values_sql: str, bins: int) -> str:
    return f"""
, vals AS ({values_sql}),
st AS (SELECT min(v) AS mn, max(v) AS mx, count(*) AS n FROM vals),
b AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi, n FROM st),
w AS (SELECT lo, hi, n, (hi - lo) / {bins} AS w FROM b),
binned AS (
  SELECT least(greatest(
           CASE WHEN v < lo + (f - 1) * w THEN f - 1 WHEN v >= lo + f * w THEN f + 1 ELSE f END, 1), {bins}) AS bin
  FROM (SELECT v, CAST(floor((v - lo) / w) AS BIGINT) + 1 AS f, lo, w FROM vals, w)
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, w.lo + (g.bin - 1) * w.w AS lo,
       CASE WHEN g.bin = {bins} THEN w.hi ELSE w.lo + g.bin * w.w END AS hi,
       coalesce(c.n, 0) AS n, coalesce(c.n, 0) / (w.n * w.w) AS density
FROM range(1, {bins + 1}) g(bin) CROSS JOIN w LEFT JOIN counts c ON c.bin = g.bin
"""


ENERGY_HISTOGRAM_SQL = CLEAN_SESSIONS_SQL + _histogram_sql("SELECT kwh AS v FROM clean_sessions", 60)
REVENUE_HISTOGRAM_SQL = CLEAN_SESSIONS_SQL + _histogram_sql("SELECT revenue AS v FROM clean_sessions", 50)


def _density_sql(values_sql: str, points: int, pad: float, clamp: bool, group: str | None = None) -> str:
    g = f"{group}, " if group else ""
    on = f"USING ({group})" if group else "ON TRUE"
    lo = "mn - {pad} * h".format(pad=pad)
    hi = "mx + {pad} * h".format(pad=pad)
    if clamp:
        lo, hi = f"greatest({lo}, 0.0)", f"least({hi}, 1.0)"
    return f"""
, vals AS ({values_sql}),
st AS (SELECT {g}count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS mn, max(v) AS mx FROM vals {"GROUP BY " + group if group else ""}),
gr AS (SELECT {g}n, h, {lo} AS lo, {hi} AS hi FROM st WHERE n >= 2 AND h > 0),
pts AS (SELECT {g}n, h, lo, hi, p.p AS point, lo + p.p * (hi - lo) / {points - 1} AS x FROM gr, range({points}) p(p))
SELECT {g}CAST(point AS INTEGER) AS point, x, sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM pts JOIN vals {on} GROUP BY {g}point, x, n, h
"""


ENERGY_DENSITY_SQL = CLEAN_SESSIONS_SQL + _density_sql("SELECT kwh AS v FROM clean_sessions", 200, 0.0, False)
UTILIZATION_DENSITY_SQL = CLEAN_SESSIONS_SQL + _density_sql("SELECT utilization AS v FROM clean_sessions", 200, 3.0, True)
DURATION_DENSITY_SQL = CLEAN_SESSIONS_SQL + _density_sql(
    f"SELECT {_PERIOD.format(h='hour')} AS period, session_hours AS v FROM clean_sessions", 100, 0.0, False, "period"
)
