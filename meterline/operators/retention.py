"""Cohort retention: the MRR bridge of every signup cohort, month by month.

Pipeline: account x month spine -> MRR at each month end -> movement type of
each account-month -> bridge per (cohort, month index) -> rates and curves.
Everything up to the bridge is keyed by account; the bridge is a
partial-and-final aggregate to (cohort, month), small enough that the ratios
after it are cheap self-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.columns import deal_mrr, distinct_accounts, live_at, money, month_number, month_start, ratio
from meterline.operators.revenue import latest_usage_date, month_deltas, mrr_on_months

KEY = ["cohort_month", "month_index"]


def month_spine(accounts: DataFrame, usage: DataFrame) -> DataFrame:
    """Every month start from the first signup month to the month of the latest usage date."""
    lo = distinct_accounts(accounts).agg(F.min(month_start("signup_date")).alias("_lo"))
    rep = latest_usage_date(usage).select(month_start("as_of_date").alias("_rep"))
    return (
        lo.crossJoin(rep)
        .where(F.col("_lo") <= F.col("_rep"))
        .select(F.explode(F.sequence("_lo", "_rep", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
        .select(F.col("month_start").cast("date").alias("month_start"))
    )


def account_month_spine(accounts: DataFrame, usage: DataFrame) -> DataFrame:
    """Gap-free account x month rows from the signup month to the reporting month; churn does not cut it."""
    rep = latest_usage_date(usage).select(month_start("as_of_date").alias("_rep"))
    acc = distinct_accounts(accounts).select("account_id", month_start("signup_date").alias("_cohort"))
    months = (
        acc.crossJoin(F.broadcast(rep))
        .where(F.col("_cohort") <= F.col("_rep"))
        .select(
            "account_id",
            "_cohort",
            F.explode(F.sequence(F.col("_cohort"), F.col("_rep"), F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
        )
    )
    return months.select(
        "account_id",
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
        F.col("month_start").cast("date").alias("month_start"),
        F.last_day("month_start").alias("month_end"),
        (month_number("month_start") - month_number("_cohort")).cast("int").alias("month_index"),
    )


def account_mrr(accounts: DataFrame, deals: DataFrame, usage: DataFrame) -> DataFrame:
    spine = account_month_spine(accounts, usage).select(
        "account_id", F.col("month_start").alias("month"), "cohort_month", "month_index"
    )
    mrr = mrr_on_months(spine, month_deltas(deals))
    return mrr.select(
        "account_id",
        F.col("month").alias("month_start"),
        "cohort_month",
        "month_index",
        F.coalesce(F.col("mrr"), F.lit(0)).cast("decimal(24,2)").alias("mrr"),
    )


def movements(account_mrr_df: DataFrame) -> DataFrame:
    """Movement type of each account-month: new, reactivation, churn, expansion, contraction or flat."""
    w = Window.partitionBy("account_id").orderBy("month_start")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = account_mrr_df.withColumns(
        {
            "prev_mrr": F.lag("mrr").over(w).cast("decimal(24,2)"),
            "_first_paid": F.min(F.when(F.col("mrr") > 0, F.col("month_start"))).over(whole),
        }
    )
    prev = F.coalesce(F.col("prev_mrr"), F.lit(0))
    mrr = F.col("mrr")
    kind = (
        F.when(F.col("month_start") == F.col("_first_paid"), F.lit("new"))
        .when((prev == 0) & (mrr > 0), F.lit("reactivation"))
        .when((prev > 0) & (mrr == 0), F.lit("churn"))
        .when(mrr > prev, F.lit("expansion"))
        .when(mrr < prev, F.lit("contraction"))
        .otherwise(F.lit("flat"))
    )
    return out.select("account_id", "month_start", "cohort_month", "month_index", "mrr", "prev_mrr", kind.alias("movement_type"))


def mrr_movements(accounts: DataFrame, deals: DataFrame, usage: DataFrame) -> DataFrame:
    return movements(account_mrr(accounts, deals, usage))


def cohort_sizes(accounts: DataFrame) -> DataFrame:
    return (
        distinct_accounts(accounts)
        .groupBy(F.date_format(month_start("signup_date"), "yyyy-MM").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("cohort_accounts"))
    )


def bridge(movements_df: DataFrame) -> DataFrame:
    t = F.col("movement_type")
    prev = F.coalesce(F.col("prev_mrr"), F.lit(0))
    mrr = F.col("mrr")

    def total(c):
        return money(F.coalesce(F.sum(c), F.lit(0)))

    return movements_df.groupBy(*KEY).agg(
        F.count_if(mrr > 0).alias("active_accounts"),
        F.count_if(t == "churn").alias("churned_accounts"),
        total(prev).alias("starting_mrr"),
        total(F.when(t == "new", mrr)).alias("new_mrr"),
        total(F.when(t.isin("expansion", "reactivation"), mrr - prev)).alias("expansion_mrr"),
        total(F.when(t == "contraction", prev - mrr)).alias("contraction_mrr"),
        total(F.when(t == "churn", prev)).alias("churned_mrr"),
        total(mrr).alias("ending_mrr"),
    )


def mrr_bridge(accounts: DataFrame, deals: DataFrame, usage: DataFrame) -> DataFrame:
    return bridge(mrr_movements(accounts, deals, usage))


def identity_residual(bridge_df: DataFrame) -> DataFrame:
    residual = (
        F.col("starting_mrr")
        + F.col("new_mrr")
        + F.col("expansion_mrr")
        - F.col("contraction_mrr")
        - F.col("churned_mrr")
        - F.col("ending_mrr")
    )
    return bridge_df.select(*KEY, money(residual).alias("residual"))


def _cohort_windows(bridge_df: DataFrame) -> DataFrame:
    """The bridge with each cohort's month-0 values, ending MRR twelve months back and running churn.

    One sort by (cohort, month index) serves every column. The bridge holds one row per
    cohort and month, so a cohort's window is bounded by the calendar.
    """
    by_cohort = Window.partitionBy("cohort_month")
    ordered = by_cohort.orderBy("month_index")
    return bridge_df.withColumns(
        {
            "_end_12": F.first("ending_mrr").over(ordered.rangeBetween(-12, -12)),
            "_m0_mrr": F.max(F.when(F.col("month_index") == 0, F.col("ending_mrr"))).over(by_cohort),
            "_m0_active": F.max(F.when(F.col("month_index") == 0, F.col("active_accounts"))).over(by_cohort),
            "_cum_churn": F.sum("churned_mrr").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )


def _rate_columns() -> list:
    start = F.col("starting_mrr")
    nz = F.when(start != 0, start)
    return [
        ratio(start + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr"), nz).alias("nrr_mom"),
        ratio(start - F.col("contraction_mrr") - F.col("churned_mrr"), nz).alias("grr_mom"),
        ratio(F.col("ending_mrr"), F.when(F.col("_end_12") != 0, F.col("_end_12"))).alias("nrr_ttm"),
    ]


def _curve_columns() -> list:
    return [
        ratio(F.col("ending_mrr"), F.when(F.col("_m0_mrr") != 0, F.col("_m0_mrr"))).alias("mrr_vs_m0"),
        ratio(F.col("active_accounts"), F.when(F.col("_m0_active") != 0, F.col("_m0_active"))).alias("logo_vs_m0"),
        ratio(F.col("ending_mrr"), F.when(F.col("active_accounts") != 0, F.col("active_accounts"))).alias("arpa"),
        money(F.col("_cum_churn")).alias("cumulative_churned_mrr"),
    ]


def rates(bridge_df: DataFrame) -> DataFrame:
    return _cohort_windows(bridge_df).select(*KEY, *_rate_columns())


def curves(bridge_df: DataFrame) -> DataFrame:
    return _cohort_windows(bridge_df).select(*KEY, *_curve_columns())


def retention_report(bridge_df: DataFrame, sizes: DataFrame) -> DataFrame:
    whole = _cohort_windows(bridge_df).select("*", *_rate_columns(), *_curve_columns()).join(sizes, "cohort_month", "left")

    def euros(c):
        return F.round(c, 0).cast("decimal(24,0)")

    def pct(c):
        return F.round(F.col(c) * 100, 1)

    return whole.select(
        *KEY,
        F.coalesce(F.col("cohort_accounts"), F.lit(0)).cast("bigint").alias("cohort_accounts"),
        F.col("active_accounts").cast("bigint").alias("active_accounts"),
        F.col("churned_accounts").cast("bigint").alias("churned_accounts"),
        euros(F.col("starting_mrr")).alias("starting_mrr"),
        euros(F.col("new_mrr")).alias("new_mrr"),
        euros(F.col("expansion_mrr")).alias("expansion_mrr"),
        euros(-F.col("contraction_mrr")).alias("contraction_mrr"),
        euros(-F.col("churned_mrr")).alias("churned_mrr"),
        euros(F.col("ending_mrr")).alias("ending_mrr"),
        pct("nrr_mom").alias("nrr_mom_pct"),
        pct("grr_mom").alias("grr_mom_pct"),
        pct("nrr_ttm").alias("nrr_ttm_pct"),
        pct("mrr_vs_m0").alias("mrr_retention_vs_m0_pct"),
        pct("logo_vs_m0").alias("logo_retention_vs_m0_pct"),
        F.round("arpa", 0).alias("arpa"),
        euros(F.col("cumulative_churned_mrr")).alias("cumulative_churned_mrr"),
    ).orderBy(*KEY)


def cohort_retention_report(accounts: DataFrame, deals: DataFrame, usage: DataFrame) -> DataFrame:
    return retention_report(mrr_bridge(accounts, deals, usage), cohort_sizes(accounts))


def reconcile_mrr(accounts: DataFrame, deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Cohort roll-up, sum of rounded deal MRR and ACV / 12 at the reporting date, side by side."""
    as_of = latest_usage_date(usage)
    b = mrr_bridge(accounts, deals, usage)
    cohort_first = F.to_date(F.concat(F.col("cohort_month"), F.lit("-01")))
    cohort = (
        b.crossJoin(F.broadcast(as_of))
        .where(F.add_months(cohort_first, F.col("month_index")) == month_start("as_of_date"))
        .agg(money(F.coalesce(F.sum("ending_mrr"), F.lit(0))).alias("cohort_mrr"))
    )
    live = deals.crossJoin(F.broadcast(as_of)).where(live_at(F.col("as_of_date")))
    ledger = live.agg(
        money(F.coalesce(F.sum(deal_mrr()), F.lit(0))).alias("ledger_mrr"),
        (F.coalesce(F.sum("realized_price"), F.lit(0)).cast("double") / 12).alias("acv_mrr"),
    )
    return as_of.crossJoin(cohort).crossJoin(ledger).select("as_of_date", "cohort_mrr", "ledger_mrr", "acv_mrr")


def cohort_mrr_by_tier(accounts: DataFrame, deals: DataFrame, usage: DataFrame) -> DataFrame:
    """The cohort bridge split by the tier that earns the revenue.

    When an account starts paying for one tier as it stops paying for another, both changes count
    as migration and not as expansion or contraction.
    """
    keys = ("account_id", "contract_tier")
    deltas = month_deltas(deals.withColumn("contract_tier", F.initcap(F.trim("contract_tier"))), keys)
    spine = account_month_spine(accounts, usage).select("account_id", F.col("month_start").alias("month"), "cohort_month", "month_index")
    rows = mrr_on_months(spine.join(deltas.select(*keys).distinct(), "account_id"), deltas, keys)
    now, prior = F.col("mrr"), F.col("prior")
    rows = rows.withColumn("prior", F.coalesce(F.lag("mrr").over(Window.partitionBy(*keys).orderBy("month")), F.lit(0)))
    same_month = Window.partitionBy("account_id", "month")
    started, stopped = (prior == 0) & (now > 0), (prior > 0) & (now == 0)
    rows = rows.withColumns(
        {
            "_now": F.sum(now).over(same_month),
            "_prior": F.sum(prior).over(same_month),
            "_moved": F.max(started).over(same_month) & F.max(stopped).over(same_month),
        }
    ).withColumn("_first_paid", F.min(F.when(F.col("_now") > 0, F.col("month"))).over(Window.partitionBy("account_id")))
    kind = (
        F.when(F.col("month") == F.col("_first_paid"), F.lit("new"))
        .when((F.col("_prior") == 0) & (F.col("_now") > 0), F.lit("expansion"))
        .when((F.col("_prior") > 0) & (F.col("_now") == 0), F.lit("churned"))
        .when(F.col("_moved") & started, F.lit("migrated_in"))
        .when(F.col("_moved") & stopped, F.lit("migrated_out"))
        .when(now > prior, F.lit("expansion"))
        .when(now < prior, F.lit("contraction"))
    )

    def total(c):
        return money(F.coalesce(F.sum(c), F.lit(0)))

    changes = ("new", "expansion", "migrated_in", "migrated_out", "contraction", "churned")
    return (
        rows.where((now > 0) | (prior > 0))
        .withColumn("_kind", kind)
        .groupBy(*KEY, "contract_tier")
        .agg(
            F.count_if(now > 0).alias("active_accounts"),
            total(prior).alias("starting_mrr"),
            *[total(F.when(F.col("_kind") == c, F.abs(now - prior))).alias(f"{c}_mrr") for c in changes],
            total(now).alias("ending_mrr"),
        )
    )
