"""How each month's reported sessions and revenue changed after its close, as late and corrected records arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.functions.expressions import utc_date
from kilowatt.operators.sessions import assess, clean_projection, session_versions

SUMS = ["sessions", "kwh", "revenue"]
CHANGES = ["added", "removed", "corrected"]


def _month(ts: str) -> F.Column:
    """Months since the year 0 of an instant's UTC date; a closing has the number of the month that it begins."""
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def _first_day(month: str) -> F.Column:
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), (F.col(month) % 12 + 1).cast("int"), F.lit(1))


def revenue_restatement(raw: DataFrame) -> DataFrame:
    """One row per month and closing: the month's sessions, energy and revenue in the books, and what changed since the last closing.

    The books at a closing hold each session's newest version written before it.  So a
    version is in the books from the closing after it was written until the last one
    before its successor.  Versions become sums over such spans of closings, of which
    there are few, and only those are spread over the closings.
    """
    last = raw.agg(F.max("modified_at").alias("m")).select(F.year("m") * 12 + F.month("m")).first()[0]
    assessed = assess(session_versions(raw).dropDuplicates(["session_id", "modified_at"]))
    history = Window.partitionBy("session_id").orderBy("modified_at")
    spans = assessed.select(
        "modified_at", *clean_projection(), (F.col("status") == "ok").alias("ok"), (_month("modified_at") + 1).alias("since"), F.coalesce(F.lead(_month("modified_at")).over(history), F.lit(last)).alias("until")
    )
    # a version replaced before the next closing was never in the books
    booked = spans.where("since <= until").select("session_id", "modified_at", "since", "until", "kwh", "revenue", F.when(F.col("ok"), _month("connect_ts")).alias("month"))
    rows = booked.withColumns({"before": F.lag("month").over(history), "kwh_before": F.lag("kwh").over(history)})

    held = rows.where("month is not null and until > month").select("month", F.greatest("since", F.col("month") + 1).alias("since"), "until", "kwh", "revenue")
    sums = held.groupBy("month", "since", "until").agg(F.count(F.lit(1)).alias("sessions"), F.sum("kwh").alias("kwh"), F.sum("revenue").alias("revenue"))
    totals = sums.withColumn("closing", F.explode(F.sequence("since", "until"))).groupBy("month", "closing").agg(*(F.sum(x).alias(x) for x in SUMS))

    # at a month's first closing, all its sessions are added
    first = F.col("since") <= F.col("month") + 1
    stays = ~first & F.col("before").eqNullSafe(F.col("month"))
    came = rows.where("month is not null and until > month").select(
        "month", F.greatest("since", F.col("month") + 1).alias("closing"), F.when(stays, F.when(F.col("kwh") != F.col("kwh_before"), "corrected")).otherwise("added").alias("change")
    )
    left = rows.where((F.col("since") > F.col("before") + 1) & ~F.col("before").eqNullSafe(F.col("month"))).select(F.col("before").alias("month"), F.col("since").alias("closing"), F.lit("removed").alias("change"))
    changes = came.unionByName(left).where("change is not null").groupBy("month", "closing").agg(*(F.count_if(F.col("change") == x).alias(x) for x in CHANGES))

    closings = totals.select("month").distinct().withColumn("closing", F.explode(F.sequence(F.col("month") + 1, F.lit(last))))
    found = closings.join(totals, ["month", "closing"], "left").join(changes, ["month", "closing"], "left").fillna(0, [*SUMS, *CHANGES])
    by_closing = Window.partitionBy("month").orderBy("closing")
    return found.withColumn("first_revenue", F.first("revenue").over(by_closing)).select(_first_day("month").alias("month"), _first_day("closing").alias("closing"), *SUMS, "first_revenue", *CHANGES)
