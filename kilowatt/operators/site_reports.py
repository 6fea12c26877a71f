"""Reports for the people who run a site: its days on the local clock, and what its drivers asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.functions.expressions import hours_between, iso_year, local_clock, utc_date, utc_hour
from kilowatt.operators.sessions import CLEAN_SESSIONS_SQL, utc_wall_to_instant


def site_daily_report(clean: DataFrame) -> DataFrame:
    """One row per site and local day: sessions, drivers, energy, idle time, revenue and the busiest hour.

    ``clean`` also needs the raw ``timezone``.  Weeks are ISO weeks with their own year, so
    the last days of December can belong to the next one.  The earliest of equally busy
    hours counts.
    """
    clock = clean.withColumn("_clock", local_clock("connect_ts", "timezone"))
    dated = clock.withColumns({"local_date": utc_date("_clock"), "_hour": utc_hour("_clock")})
    key = ["site_label", "local_date"]
    # hours first: a busy day of a large site then is 24 rows from each task
    hourly = dated.groupBy(*key, "_hour").agg(
        F.count(F.lit(1)).alias("_sessions"), F.sum("kwh").alias("_kwh"), F.sum("idle_hours").alias("_idle"), F.sum("utilization").alias("_used"), F.sum("revenue").alias("_revenue")
    )
    daily = hourly.groupBy(*key).agg(
        F.sum("_sessions").alias("sessions"),
        F.sum("_kwh").alias("kwh"),
        F.sum("_idle").alias("idle_hours"),
        (F.sum("_used") / F.sum("_sessions")).alias("mean_utilization"),
        F.sum("_revenue").alias("revenue"),
        F.min_by("_hour", F.struct(-F.col("_sessions"), "_hour")).alias("busiest_hour"),
    )
    drivers = dated.where("user_id is not null").groupBy(*key).agg(F.count_distinct("user_id").alias("drivers"))
    return daily.join(drivers, key, "left").select(
        *key,
        iso_year("local_date").alias("iso_year"),
        F.weekofyear("local_date").cast("int").alias("iso_week"),
        "sessions",
        F.coalesce("drivers", F.lit(0)).cast("long").alias("drivers"),
        "kwh",
        "idle_hours",
        "mean_utilization",
        "revenue",
        "busiest_hour",
    )


def latest_request(inputs: str) -> F.Column:
    """The request that was changed last: entries without a time rank before all others, ties go to the later entry."""
    known = F.filter(inputs, lambda x: x.isNotNull())
    placed = F.transform(known, lambda x, k: F.struct(x["modified_at"].alias("at"), k.alias("place"), x.alias("request")))
    # ordered by hand, as the requests themselves need no order
    return F.reduce(placed, F.try_element_at(placed, F.lit(1)), lambda best, x: F.when((x["at"] >= best["at"]) | best["at"].isNull(), x).otherwise(best))["request"]


def driver_requests(clean: DataFrame) -> DataFrame:
    """Per site, the energy that drivers asked for and got, and cars left beyond the announced departure.

    ``clean`` also needs the raw ``user_inputs``.  Only the latest request of a session counts.
    """
    rows = clean.withColumn("_request", latest_request("user_inputs"))
    asked = F.when(~F.isnan("_request.kwh_requested"), F.col("_request.kwh_requested"))
    late = hours_between(utc_wall_to_instant("_request.requested_departure"), "disconnect_ts")
    rows = rows.withColumns({"_asked": asked, "_late": F.when(late > 0, late)})
    short = F.when(F.col("kwh") < F.col("_asked"), F.col("_asked") - F.col("kwh"))

    def total(x: F.Column) -> F.Column:
        return F.coalesce(F.sum(x), F.lit(0.0))

    return rows.groupBy("site_label").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("_request").alias("requests"),
        total(F.col("_asked")).alias("requested_kwh"),
        total(F.when(F.col("_asked").isNotNull(), F.col("kwh"))).alias("received_kwh"),
        F.count(short).alias("short_sessions"),
        total(short).alias("short_kwh"),
        F.count("_late").alias("overstays"),
        total(F.col("_late")).alias("overstay_hours"),
    )


SITE_DAILY_REPORT_SQL = CLEAN_SESSIONS_SQL + """
, clock AS (
  SELECT *, CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone(timezone, timezone('UTC', connect_ts)) ELSE connect_ts END AS local_ts
  FROM clean_sessions
),
hourly AS (SELECT site_label, CAST(local_ts AS DATE) AS local_date, hour(local_ts) AS h, count(*) AS n FROM clock GROUP BY ALL),
busiest AS (SELECT site_label, local_date, h FROM hourly QUALIFY row_number() OVER (PARTITION BY site_label, local_date ORDER BY n DESC, h) = 1)
SELECT c.site_label, b.local_date, isoyear(b.local_date) AS iso_year, week(b.local_date) AS iso_week, count(*) AS sessions,
       count(DISTINCT user_id) AS drivers, sum(kwh) AS kwh, sum(idle_hours) AS idle_hours, avg(utilization) AS mean_utilization,
       sum(revenue) AS revenue, any_value(b.h) AS busiest_hour
FROM clock c JOIN busiest b ON b.site_label = c.site_label AND b.local_date = CAST(c.local_ts AS DATE)
GROUP BY c.site_label, b.local_date
"""

DRIVER_REQUESTS_SQL = CLEAN_SESSIONS_SQL + """
, entries AS (
  SELECT session_id, i, user_inputs[i] AS r FROM clean_sessions, range(1, len(user_inputs) + 1) t(i) WHERE user_inputs[i] IS NOT NULL
),
last_entries AS (SELECT session_id, r FROM entries QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY r.modified_at DESC NULLS LAST, i DESC) = 1),
asked AS (
  SELECT c.*, l.session_id IS NOT NULL AS has_request, CASE WHEN isnan(r.kwh_requested) THEN NULL ELSE r.kwh_requested END AS wanted,
         (epoch_us(disconnect_ts) - epoch_us(r.requested_departure)) / 3.6e9 AS late
  FROM clean_sessions c LEFT JOIN last_entries l USING (session_id)
)
SELECT site_label, count(*) AS sessions, count(*) FILTER (WHERE has_request) AS requests, coalesce(sum(wanted), 0) AS requested_kwh,
       coalesce(sum(kwh) FILTER (WHERE wanted IS NOT NULL), 0) AS received_kwh, count(*) FILTER (WHERE kwh < wanted) AS short_sessions,
       coalesce(sum(wanted - kwh) FILTER (WHERE kwh < wanted), 0) AS short_kwh, count(*) FILTER (WHERE late > 0) AS overstays,
       coalesce(sum(late) FILTER (WHERE late > 0), 0) AS overstay_hours
FROM asked GROUP BY site_label
"""
