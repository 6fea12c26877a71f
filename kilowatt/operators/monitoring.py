"""Scoring pricing policies against recorded sessions.

A policy is a row of ``tariff_policies``: an elasticity and bonuses that
widen (or narrow) the surge and discount multipliers.  Recorded sessions are
cut into weekly windows; each window's hour-of-week cells are priced under
every policy and scored with seven KPIs.  One Spark job scores every
policy x window x cell: sessions are aggregated to cells first (the only
shuffle of session rows), and each cell fans out to the policies, whose
count is checked before they are inlined into the plan.

The week-by-week feedback loop, where each week's KPIs adjust the next
week's bonuses and elasticity, is a recurrence; it runs per policy over the
policy's weekly cells (bounded by the calendar, not by the data volume)
with ``applyInPandas``, so policies are scored in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.config import DEFAULT_MONITORING, DEFAULT_TARIFF, MonitoringParams, TariffParams
from kilowatt.operators.sessions import CLEAN_SESSIONS_SQL
from kilowatt.functions.expressions import (
    TARIFF_PERIODS,
    clip,
    round_half_even,
    tariff_multiplier,
    tariff_period,
    utc_hour,
    utc_week_start,
    utc_weekday,
)

# Largest number of policies inlined into one scoring plan; more are joined.
MAX_POLICIES = 10_000

KPI_COLUMNS = [
    "total_revenue",
    "avg_utilization",
    "avg_wait_minutes",
    "pricing_efficiency",
    "offpeak_util",
    "price_change_frac",
    "volume_change_frac",
]


def weekly_cells(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean utilization and energy per (by..., week, hour, weekday) cell with sessions."""
    return (
        clean.select(
            *by,
            utc_week_start("connect_ts").alias("window_start"),
            utc_hour("connect_ts").alias("hour"),
            utc_weekday("connect_ts").alias("day_of_week"),
            "utilization",
            "kwh",
        )
        .groupBy(*by, "window_start", "hour", "day_of_week")
        .agg(F.avg("utilization").alias("util"), F.sum("kwh").alias("kwh"))
    )


def policy_rows(policies: DataFrame) -> list[dict]:
    """The policies as plain values; callers check that there are few enough to inline."""
    rows = policies.select("policy_id", "elasticity", "surge_bonus", "discount_bonus").collect()
    return [r.asDict() for r in rows]


def with_policies(cells: DataFrame, policies: DataFrame) -> DataFrame:
    """Pair every cell with every policy, carrying the policy parameters."""
    if policies.count() > MAX_POLICIES:
        return with_policy_blocks(cells, policies)
    structs = [
        F.struct(
            F.lit(int(p["policy_id"])).alias("policy_id"),
            F.lit(float(p["elasticity"])).alias("elasticity"),
            F.lit(float(p["surge_bonus"])).alias("surge_bonus"),
            F.lit(float(p["discount_bonus"])).alias("discount_bonus"),
        )
        for p in policy_rows(policies)
    ]
    if not structs:
        empty = F.array().cast("array<struct<policy_id:int,elasticity:double,surge_bonus:double,discount_bonus:double>>")
        return cells.select("*", F.explode(empty).alias("_p")).select("*", "_p.*").drop("_p")
    return cells.select("*", F.explode(F.array(*structs)).alias("_p")).select("*", "_p.*").drop("_p")


def with_policy_blocks(cells: DataFrame, policies: DataFrame) -> DataFrame:
    """The same pairs for any number of policies: cells are joined with blocks of about a thousand."""
    blocks = max(1, policies.count() // 1000)
    block = F.pmod(F.xxhash64("policy_id", "elasticity", "surge_bonus", "discount_bonus"), F.lit(blocks)).cast("int")
    grouped = policies.groupBy(block.alias("_block")).agg(F.collect_list(F.struct("policy_id", "elasticity", "surge_bonus", "discount_bonus")).alias("_policies"))
    spread = cells.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return spread.join(grouped, "_block").select(*cells.columns, F.inline("_policies"))


def price_under_policy(
    cells: DataFrame,
    tariff: TariffParams = DEFAULT_TARIFF,
    limits: MonitoringParams = DEFAULT_MONITORING,
) -> DataFrame:
    """Price cells carrying ``elasticity``, ``surge_bonus`` and ``discount_bonus`` columns."""
    m0 = tariff_multiplier("util", tariff)
    flat = F.lit(tariff.flat_price)
    m = (
        F.when(F.col("_m0") > 1, F.least(F.col("_m0") + F.col("surge_bonus"), F.lit(limits.max_multiplier)))
        .when(F.col("_m0") < 1, F.greatest(F.col("_m0") - F.col("discount_bonus"), F.lit(limits.min_multiplier)))
        .otherwise(F.lit(1.0))
    )
    wait = F.when(
        F.col("util_adj") > limits.wait_threshold,
        (F.col("util_adj") - F.lit(limits.wait_threshold)) * F.lit(limits.wait_minutes_per_unit),
    ).otherwise(F.lit(0.0))
    return (
        cells.withColumn("_m0", m0)
        .withColumn("multiplier", m)
        .withColumn("new_price", flat * F.col("multiplier"))
        .withColumn("price_change", (F.col("new_price") - flat) / flat)
        .withColumn("volume_change", -F.col("elasticity") * F.col("price_change"))
        .withColumn("kwh_adj", F.col("kwh") * (F.lit(1.0) + F.col("volume_change")))
        .withColumn("util_adj", clip(F.col("util") * (F.lit(1.0) + F.col("volume_change")), 0.0, 1.0))
        .withColumn("revenue", F.col("new_price") * F.col("kwh_adj"))
        .withColumn("wait_minutes", wait)
        .withColumn("period", tariff_period("hour"))
        .drop("_m0")
    )


def policy_pricing(clean: DataFrame, policies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    priced = price_under_policy(with_policies(weekly_cells(clean, by), policies))
    return priced.select(
        *by,
        "policy_id",
        "window_start",
        "hour",
        "day_of_week",
        "period",
        "util",
        "kwh",
        "multiplier",
        "new_price",
        "price_change",
        "volume_change",
        "kwh_adj",
        "util_adj",
        "revenue",
        "wait_minutes",
    )


def kpi_aggregates() -> list[F.Column]:
    offpeak = F.col("period") == "Off-Peak"
    return [
        F.sum("revenue").alias("total_revenue"),
        F.avg("util_adj").alias("avg_utilization"),
        F.avg("wait_minutes").alias("avg_wait_minutes"),
        (F.sum("revenue") / F.greatest(F.sum("kwh_adj"), F.lit(1.0))).alias("pricing_efficiency"),
        F.coalesce(F.avg(F.when(offpeak, F.col("util_adj"))), F.lit(0.0)).alias("offpeak_util"),
        F.avg("price_change").alias("price_change_frac"),
        F.avg("volume_change").alias("volume_change_frac"),
    ]


def policy_kpis(priced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Seven KPIs per policy and window, unweighted over cells."""
    return priced.groupBy(*by, "policy_id", "window_start").agg(*kpi_aggregates())


def next_bonuses(surge: F.Column, discount: F.Column, avg_util: F.Column, offpeak_util: F.Column, p: MonitoringParams = DEFAULT_MONITORING):
    """One adjustment step of the surge and discount bonuses."""
    s = (
        F.when(avg_util > p.high_utilization, F.least(surge + F.lit(p.bonus_step_up), F.lit(p.max_surge_bonus)))
        .when(avg_util < p.low_utilization, F.greatest(surge - F.lit(p.bonus_step_down), F.lit(p.min_surge_bonus)))
        .otherwise(surge)
    )
    d = F.when(
        offpeak_util < p.low_offpeak_utilization, F.least(discount + F.lit(p.bonus_step_up), F.lit(p.max_discount_bonus))
    ).otherwise(F.greatest(discount - F.lit(p.bonus_step_down), F.lit(p.min_discount_bonus)))
    return s, d


def next_elasticity(e: F.Column, price_change: F.Column, volume_change: F.Column, p: MonitoringParams = DEFAULT_MONITORING) -> F.Column:
    w = p.elasticity_smoothing
    return F.lit(w) * e + F.lit(1.0 - w) * F.abs(volume_change) / F.greatest(F.abs(price_change), F.lit(p.min_price_change))


def with_policy_params(kpis: DataFrame, policies: DataFrame) -> DataFrame:
    params = policies.select("policy_id", "elasticity", "surge_bonus", "discount_bonus")
    return kpis.join(F.broadcast(params), "policy_id", "inner") if policies.count() <= MAX_POLICIES else kpis.join(params, "policy_id", "inner")


def recommend_bonuses(kpis: DataFrame, policies: DataFrame) -> DataFrame:
    k = with_policy_params(kpis, policies)
    s, d = next_bonuses(F.col("surge_bonus"), F.col("discount_bonus"), F.col("avg_utilization"), F.col("offpeak_util"))
    return k.select("policy_id", "window_start", s.alias("next_surge_bonus"), d.alias("next_discount_bonus"))


def update_elasticity(kpis: DataFrame, policies: DataFrame) -> DataFrame:
    k = with_policy_params(kpis, policies)
    e = next_elasticity(F.col("elasticity"), F.col("price_change_frac"), F.col("volume_change_frac"))
    return k.select("policy_id", "window_start", e.alias("next_elasticity"))


def _summary_by(kpis: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wait reduction from first to last window, response rate, the last window's KPIs and all windows' revenue."""
    g = kpis.groupBy(*keys).agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.min_by("avg_wait_minutes", "window_start").alias("_w0"),
        F.max_by("avg_wait_minutes", "window_start").alias("_w1"),
        F.avg(F.abs("volume_change_frac")).alias("_resp"),
        F.max_by("pricing_efficiency", "window_start").alias("_eff"),
        F.max_by("avg_utilization", "window_start").alias("_util"),
        F.max_by("total_revenue", "window_start").alias("_rev"),
    )
    reduction = F.when(F.col("_w0") > 0, (F.col("_w0") - F.col("_w1")) / F.col("_w0") * F.lit(100.0)).otherwise(F.lit(0.0))
    return g.withColumn("wait_reduction_pct", round_half_even(reduction, 2))


def monitoring_summary(kpis: DataFrame) -> DataFrame:
    """Per policy: wait reduction first to last window, response rate and the last window's KPIs."""
    return _summary_by(kpis, ["policy_id"]).select(
        "policy_id",
        "wait_reduction_pct",
        round_half_even("_resp", 4).alias("customer_response_rate"),
        round_half_even("_eff", 4).alias("final_efficiency"),
        round_half_even("_util", 4).alias("final_utilization"),
        round_half_even("_rev", 2).alias("final_revenue"),
    )


# Revenues that differ by at most this share of the highest count as equal.
REVENUE_TIE = 1e-9


def site_policy_review(clean: DataFrame, policies: DataFrame) -> DataFrame:
    """Every policy's summary on each site's own demand, and which one earns most there.

    Elasticity describes the drivers, so only policies that assume the same one compete.
    Each site has one best policy for each elasticity; nearly equal revenues go to the
    lowest policy id.
    """
    site = ["site_label"]
    summary = _summary_by(policy_kpis(policy_pricing(clean, policies, site), site), [*site, "policy_id"])
    rivals = Window.partitionBy("site_label", "elasticity")
    top = F.max("total_revenue").over(rivals)
    judged = with_policy_params(summary, policies).withColumn("_ties", top - F.col("total_revenue") <= F.abs(top) * REVENUE_TIE)
    return judged.select(
        "site_label",
        "policy_id",
        "wait_reduction_pct",
        F.col("_resp").alias("customer_response_rate"),
        F.col("_eff").alias("final_efficiency"),
        F.col("_util").alias("final_utilization"),
        F.col("_rev").alias("final_revenue"),
        "total_revenue",
        (F.col("policy_id") == F.min(F.when(F.col("_ties"), F.col("policy_id"))).over(rivals)).alias("best"),
    )


def kpi_trend(kpis: DataFrame) -> DataFrame:
    """Four KPI series per policy in long form, flagging windows with above-median wait.

    The median is over one policy's weekly windows, a calendar-bounded set.
    """
    med = F.median("avg_wait_minutes").over(Window.partitionBy("policy_id"))
    flagged = kpis.withColumn("high_wait", F.col("avg_wait_minutes") > med)
    return flagged.unpivot(
        ["policy_id", "window_start", "high_wait"],
        ["total_revenue", "avg_utilization", "avg_wait_minutes", "pricing_efficiency"],
        "kpi",
        "value",
    ).select("policy_id", "window_start", "kpi", "value", "high_wait")


def wait_check(priced: DataFrame) -> DataFrame:
    return priced.filter(F.col("wait_minutes") > 0).select(
        "policy_id", "window_start", "hour", "day_of_week", "util_adj", "wait_minutes"
    )


FEEDBACK_SCHEMA = (
    "policy_id int, window_start timestamp, elasticity double, surge_bonus double, discount_bonus double, "
    "total_revenue double, avg_utilization double, avg_wait_minutes double, pricing_efficiency double, "
    "offpeak_util double, price_change_frac double, volume_change_frac double"
)


def _feedback_runner(tariff: TariffParams, limits: MonitoringParams):
    """Build the per-policy recurrence run inside each ``applyInPandas`` group.

    The returned function closes over plain numbers only, so executors can
    run it without importing this package.
    """
    offpeak_hours = set()
    for label, ranges in TARIFF_PERIODS:
        if label == "Off-Peak":
            for lo, hi in ranges:
                offpeak_hours.update(range(lo, hi + 1))
    cfg = {
        "flat": float(tariff.flat_price),
        "surge_at": float(tariff.surge_threshold),
        "discount_at": float(tariff.discount_threshold),
        "s_lo": float(tariff.surge_range[0]),
        "s_hi": float(tariff.surge_range[1]),
        "d_lo": float(tariff.discount_range[0]),
        "d_hi": float(tariff.discount_range[1]),
        "m_min": float(limits.min_multiplier),
        "m_max": float(limits.max_multiplier),
        "wait_at": float(limits.wait_threshold),
        "wait_per": float(limits.wait_minutes_per_unit),
        "up": float(limits.bonus_step_up),
        "down": float(limits.bonus_step_down),
        "high": float(limits.high_utilization),
        "low": float(limits.low_utilization),
        "low_off": float(limits.low_offpeak_utilization),
        "s_max": float(limits.max_surge_bonus),
        "s_min": float(limits.min_surge_bonus),
        "d_max": float(limits.max_discount_bonus),
        "d_min": float(limits.min_discount_bonus),
        "smooth": float(limits.elasticity_smoothing),
        "min_pc": float(limits.min_price_change),
    }
    columns = [c.split()[0] for c in FEEDBACK_SCHEMA.split(", ")]
    off = frozenset(offpeak_hours)

    def run(pdf):
        c = cfg
        pdf = pdf.sort_values(["window_start", "hour", "day_of_week"])
        e = float(pdf["elasticity"].iloc[0])
        s = float(pdf["surge_bonus"].iloc[0])
        d = float(pdf["discount_bonus"].iloc[0])
        pid = int(pdf["policy_id"].iloc[0])
        out = []
        for window, cells in pdf.groupby("window_start", sort=True):
            u = cells["util"].to_numpy(dtype="float64")
            kwh = cells["kwh"].to_numpy(dtype="float64")
            surge = c["s_lo"] + np.minimum((u - c["surge_at"]) / (1.0 - c["surge_at"]), 1.0) * (c["s_hi"] - c["s_lo"])
            disc = c["d_hi"] - np.minimum((c["discount_at"] - u) / c["discount_at"], 1.0) * (c["d_hi"] - c["d_lo"])
            m0 = np.where(u >= c["surge_at"], surge, np.where(u <= c["discount_at"], disc, 1.0))
            m0 = np.where(np.isnan(u), 1.0, m0)
            m = np.where(m0 > 1, np.minimum(m0 + s, c["m_max"]), np.where(m0 < 1, np.maximum(m0 - d, c["m_min"]), 1.0))
            price = c["flat"] * m
            pc = (price - c["flat"]) / c["flat"]
            vc = -e * pc
            kwh_adj = kwh * (1.0 + vc)
            util_adj = np.clip(u * (1.0 + vc), 0.0, 1.0)
            revenue = price * kwh_adj
            wait = np.where(util_adj > c["wait_at"], (util_adj - c["wait_at"]) * c["wait_per"], 0.0)
            is_off = cells["hour"].isin(off).to_numpy()
            kpi = {
                "total_revenue": float(revenue.sum()),
                "avg_utilization": float(util_adj.mean()),
                "avg_wait_minutes": float(wait.mean()),
                "pricing_efficiency": float(revenue.sum() / max(kwh_adj.sum(), 1.0)),
                "offpeak_util": float(util_adj[is_off].mean()) if is_off.any() else 0.0,
                "price_change_frac": float(pc.mean()),
                "volume_change_frac": float(vc.mean()),
            }
            out.append({"policy_id": pid, "window_start": window, "elasticity": e, "surge_bonus": s, "discount_bonus": d, **kpi})
            au, ou = kpi["avg_utilization"], kpi["offpeak_util"]
            if au > c["high"]:
                s_next = min(s + c["up"], c["s_max"])
            elif au < c["low"]:
                s_next = max(s - c["down"], c["s_min"])
            else:
                s_next = s
            if ou < c["low_off"]:
                d_next = min(d + c["up"], c["d_max"])
            else:
                d_next = max(d - c["down"], c["d_min"])
            e_next = c["smooth"] * e + (1.0 - c["smooth"]) * abs(kpi["volume_change_frac"]) / max(abs(kpi["price_change_frac"]), c["min_pc"])
            s, d, e = s_next, d_next, e_next
        return pd.DataFrame(out, columns=columns)

    return run


def policy_feedback_loop(
    clean: DataFrame,
    policies: DataFrame,
    tariff: TariffParams = DEFAULT_TARIFF,
    limits: MonitoringParams = DEFAULT_MONITORING,
) -> DataFrame:
    """Run each policy week by week, carrying the adjusted parameters forward."""
    cells = with_policies(weekly_cells(clean), policies)
    return cells.groupBy("policy_id").applyInPandas(_feedback_runner(tariff, limits), FEEDBACK_SCHEMA)


def final_parameters(history: DataFrame, limits: MonitoringParams = DEFAULT_MONITORING) -> DataFrame:
    """Each policy's parameters after its last window's adjustment."""
    last = history.groupBy("policy_id").agg(F.max_by(F.struct(*history.columns), "window_start").alias("h")).select("h.*")
    s, d = next_bonuses(F.col("surge_bonus"), F.col("discount_bonus"), F.col("avg_utilization"), F.col("offpeak_util"), limits)
    e = next_elasticity(F.col("elasticity"), F.col("price_change_frac"), F.col("volume_change_frac"), limits)
    return last.select("policy_id", e.alias("elasticity"), s.alias("surge_bonus"), d.alias("discount_bonus"))


# DuckDB statements of policy scoring, used to check the Spark operators.
def _policy_pricing_sql(keys: str = "") -> str:
    """Cells priced under every policy; ``keys`` lists extra grouping columns, each followed by a comma."""
    return CLEAN_SESSIONS_SQL + f"""
, cells AS (
  SELECT {keys} date_trunc('week', connect_ts) AS window_start, hour, day_of_week, avg(utilization) AS util, sum(kwh) AS kwh
  FROM clean_sessions GROUP BY ALL
),
m AS (
  SELECT c.*, p.policy_id, p.elasticity, p.surge_bonus, p.discount_bonus,
         CASE WHEN util >= 0.8 THEN 1.3 + 0.5 * least((util - 0.8) / 0.2, 1.0)
              WHEN util <= 0.3 THEN 0.85 - 0.25 * least((0.3 - util) / 0.3, 1.0) ELSE 1.0 END AS m0
  FROM cells c CROSS JOIN tariff_policies p
),
priced AS (
  SELECT *, CASE WHEN m0 > 1 THEN least(m0 + surge_bonus, 2.0) WHEN m0 < 1 THEN greatest(m0 - discount_bonus, 0.5) ELSE 1.0 END AS multiplier
  FROM m
),
moved AS (
  SELECT *, 15.0 * multiplier AS new_price, (15.0 * multiplier - 15.0) / 15.0 AS price_change,
         -elasticity * (15.0 * multiplier - 15.0) / 15.0 AS volume_change
  FROM priced
),
policy_cells AS (
  SELECT {keys} policy_id, window_start, hour, day_of_week,
         CASE WHEN hour <= 6 OR hour >= 22 THEN 'Off-Peak'
              WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 14 AND 16 THEN 'Shoulder' ELSE 'Peak' END AS period,
         util, kwh, multiplier, new_price, price_change, volume_change,
         kwh * (1 + volume_change) AS kwh_adj,
         least(greatest(util * (1 + volume_change), 0.0), 1.0) AS util_adj,
         new_price * kwh * (1 + volume_change) AS revenue,
         CASE WHEN least(greatest(util * (1 + volume_change), 0.0), 1.0) > 0.9
              THEN (least(greatest(util * (1 + volume_change), 0.0), 1.0) - 0.9) * 150 ELSE 0.0 END AS wait_minutes,
         elasticity, surge_bonus, discount_bonus
  FROM moved
)
"""


POLICY_PRICING_SQL = _policy_pricing_sql()

POLICY_PRICING_REPORT_SQL = POLICY_PRICING_SQL + """
SELECT policy_id, window_start, hour, day_of_week, period, util, kwh, multiplier, new_price, price_change,
       volume_change, kwh_adj, util_adj, revenue, wait_minutes FROM policy_cells
"""

POLICY_KPIS_SQL = POLICY_PRICING_SQL + """
, kpis AS (
  SELECT policy_id, window_start, sum(revenue) AS total_revenue, avg(util_adj) AS avg_utilization,
         avg(wait_minutes) AS avg_wait_minutes, sum(revenue) / greatest(sum(kwh_adj), 1.0) AS pricing_efficiency,
         coalesce(avg(util_adj) FILTER (WHERE period = 'Off-Peak'), 0.0) AS offpeak_util,
         avg(price_change) AS price_change_frac, avg(volume_change) AS volume_change_frac,
         any_value(elasticity) AS elasticity, any_value(surge_bonus) AS surge_bonus, any_value(discount_bonus) AS discount_bonus
  FROM policy_cells GROUP BY policy_id, window_start
)
"""

SITE_POLICY_KPIS_SQL = _policy_pricing_sql("site_label,") + """
SELECT site_label, policy_id, window_start, sum(revenue) AS total_revenue, avg(util_adj) AS avg_utilization,
       avg(wait_minutes) AS avg_wait_minutes, sum(revenue) / greatest(sum(kwh_adj), 1.0) AS pricing_efficiency,
       coalesce(avg(util_adj) FILTER (WHERE period = 'Off-Peak'), 0.0) AS offpeak_util,
       avg(price_change) AS price_change_frac, avg(volume_change) AS volume_change_frac
FROM policy_cells GROUP BY site_label, policy_id, window_start
"""

POLICY_KPIS_REPORT_SQL = POLICY_KPIS_SQL + """
SELECT policy_id, window_start, total_revenue, avg_utilization, avg_wait_minutes, pricing_efficiency, offpeak_util,
       price_change_frac, volume_change_frac FROM kpis
"""

RECOMMEND_BONUSES_SQL = POLICY_KPIS_SQL + """
SELECT policy_id, window_start,
       CASE WHEN avg_utilization > 0.75 THEN least(surge_bonus + 0.04, 0.30)
            WHEN avg_utilization < 0.45 THEN greatest(surge_bonus - 0.02, -0.10) ELSE surge_bonus END AS next_surge_bonus,
       CASE WHEN offpeak_util < 0.35 THEN least(discount_bonus + 0.04, 0.20) ELSE greatest(discount_bonus - 0.02, -0.05) END AS next_discount_bonus
FROM kpis
"""

UPDATE_ELASTICITY_SQL = POLICY_KPIS_SQL + """
SELECT policy_id, window_start,
       0.9 * elasticity + 0.1 * abs(volume_change_frac) / greatest(abs(price_change_frac), 0.000001) AS next_elasticity
FROM kpis
"""

MONITORING_SUMMARY_SQL = POLICY_KPIS_SQL + """
, ends AS (
  SELECT policy_id, arg_min(avg_wait_minutes, window_start) AS w0, arg_max(avg_wait_minutes, window_start) AS w1,
         avg(abs(volume_change_frac)) AS resp, arg_max(pricing_efficiency, window_start) AS eff,
         arg_max(avg_utilization, window_start) AS util, arg_max(total_revenue, window_start) AS rev
  FROM kpis GROUP BY policy_id
)
SELECT policy_id,
       roundbankers(CASE WHEN w0 > 0 THEN (w0 - w1) / w0 * 100 ELSE 0.0 END * 100, 0) / 100 AS wait_reduction_pct,
       roundbankers(resp * 10000, 0) / 10000 AS customer_response_rate,
       roundbankers(eff * 10000, 0) / 10000 AS final_efficiency,
       roundbankers(util * 10000, 0) / 10000 AS final_utilization,
       roundbankers(rev * 100, 0) / 100 AS final_revenue
FROM ends
"""

SITE_POLICY_REVIEW_SQL = "WITH site_kpis AS (" + SITE_POLICY_KPIS_SQL + """)
, summary AS (
  SELECT site_label, policy_id, arg_min(avg_wait_minutes, window_start) AS w0, arg_max(avg_wait_minutes, window_start) AS w1,
         avg(abs(volume_change_frac)) AS customer_response_rate, arg_max(pricing_efficiency, window_start) AS final_efficiency,
         arg_max(avg_utilization, window_start) AS final_utilization, arg_max(total_revenue, window_start) AS final_revenue,
         sum(total_revenue) AS total_revenue
  FROM site_kpis GROUP BY site_label, policy_id
),
rivals AS (SELECT s.*, p.elasticity, max(total_revenue) OVER (PARTITION BY site_label, p.elasticity) AS top FROM summary s JOIN tariff_policies p USING (policy_id))
SELECT site_label, policy_id, CASE WHEN w0 > 0 THEN roundbankers((w0 - w1) / w0 * 10000, 0) / 100 ELSE 0 END AS wait_reduction_pct,
       customer_response_rate, final_efficiency, final_utilization, final_revenue, total_revenue,
       policy_id = min(policy_id) FILTER (WHERE top - total_revenue <= abs(top) * 1e-9) OVER (PARTITION BY site_label, elasticity) AS best
FROM rivals
"""

KPI_TREND_SQL = POLICY_KPIS_SQL + """
, flagged AS (
  SELECT *, avg_wait_minutes > median(avg_wait_minutes) OVER (PARTITION BY policy_id) AS high_wait FROM kpis
)
SELECT policy_id, window_start, 'total_revenue' AS kpi, total_revenue AS value, high_wait FROM flagged
UNION ALL SELECT policy_id, window_start, 'avg_utilization', avg_utilization, high_wait FROM flagged
UNION ALL SELECT policy_id, window_start, 'avg_wait_minutes', avg_wait_minutes, high_wait FROM flagged
UNION ALL SELECT policy_id, window_start, 'pricing_efficiency', pricing_efficiency, high_wait FROM flagged
"""

POLICY_WAIT_CHECK_SQL = POLICY_PRICING_SQL + """
SELECT policy_id, window_start, hour, day_of_week, util_adj, wait_minutes FROM policy_cells WHERE wait_minutes > 0
"""
