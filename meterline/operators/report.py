"""The precomputed report table: every period, by region and industry, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import WON, distinct_accounts, join_null_safe, ratio
from meterline.operators.revenue import account_mrr_in_periods, latest_usage_date

SUMS = ("active_mrr", "active_customers", "_kept", "_capped", "_base", "_stayed", "_paid")
LEVELS = """
    stack(4, 'total', CAST(NULL AS STRING), CAST(NULL AS STRING),
             'region', _region, CAST(NULL AS STRING),
             'industry', CAST(NULL AS STRING), _industry,
             'region_industry', _region, _industry) AS (level, region, industry)
"""


def report_periods(deals: DataFrame, usage: DataFrame) -> DataFrame:
    """All months, quarters and years from the first closing to the latest usage: ``period``, its first and last month, and its reporting date."""
    span = deals.agg(F.min("close_date").alias("_first")).crossJoin(latest_usage_date(usage))
    parts = []
    for unit, months, label in (
        ("MONTH", 1, "date_format(s, 'yyyy-MM')"),
        ("QUARTER", 3, "concat('Q', quarter(s), ' ', year(s))"),
        ("YEAR", 12, "date_format(s, 'yyyy')"),
    ):
        starts = span.selectExpr(f"explode(sequence(trunc(_first, '{unit}'), trunc(as_of_date, '{unit}'), INTERVAL {months} MONTH)) AS s", "as_of_date")
        parts.append(starts.selectExpr(f"{label} AS period", "s AS _from", f"add_months(s, {months}) AS _until", f"least(last_day(add_months(s, {months - 1})), as_of_date) AS as_of_date"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def report_cube(deals: DataFrame, accounts: DataFrame, usage: DataFrame) -> DataFrame:
    """Bookings, recurring revenue and retention per period and group; each period is read at its own last day.

    Revenue is worked out once per month end, as quarters and years end with a month. Accounts are summed to regions and
    industries before subtotals and longer periods are built, so those come from a few rows.
    """
    master = distinct_accounts(accounts).select("account_id", F.col("region").alias("_region"), F.col("industry").alias("_industry"))
    periods = report_periods(deals, usage)
    groups = ["level", "region", "industry"]

    per_account = deals.groupBy("account_id", F.trunc("close_date", "month").alias("_month")).agg(
        F.count_if(F.col("deal_stage") == F.lit(WON)).alias("deals_won"),
        F.sum(F.when(F.col("deal_stage") == F.lit(WON), F.col("realized_price"))).alias("booked_acv"),
    )
    monthly = per_account.join(master, "account_id", "left").groupBy("_month", "_region", "_industry").agg(F.sum("deals_won").alias("deals_won"), F.sum("booked_acv").alias("booked_acv"))
    monthly = monthly.selectExpr("_month", "deals_won", "booked_acv", LEVELS).groupBy("_month", *groups).agg(F.sum("deals_won").alias("deals_won"), F.sum("booked_acv").alias("booked_acv"))
    inside = (F.col("_month") >= F.col("_from")) & (F.col("_month") < F.col("_until"))
    booked = monthly.join(F.broadcast(periods), inside).groupBy("period", *groups).agg(F.sum("deals_won").alias("deals_won"), F.sum("booked_acv").alias("booked_acv"))

    days = periods.select("as_of_date", F.col("as_of_date").alias("_day")).distinct()
    now, prior = F.col("now"), F.col("prior")
    revenue = (
        account_mrr_in_periods(deals, days, 12)
        .join(master, "account_id", "left")
        .groupBy("_day", "_region", "_industry")
        .agg(
            F.sum(now).alias("active_mrr"),
            F.count_if(F.col("now_live") > 0).alias("active_customers"),
            F.sum(F.when(prior > 0, now)).alias("_kept"),
            F.sum(F.when(prior > 0, F.least(now, prior))).alias("_capped"),
            F.sum(F.when(prior > 0, prior)).alias("_base"),
            F.count_if((prior > 0) & (now > 0)).alias("_stayed"),
            F.count_if(prior > 0).alias("_paid"),
        )
        .selectExpr("_day AS as_of_date", *SUMS, LEVELS)
        .groupBy("as_of_date", *groups)
        .agg(*[F.sum(c).alias(c) for c in SUMS])
    )
    grid = periods.select("period", "as_of_date").crossJoin(monthly.select(*groups).distinct())
    rows = join_null_safe(join_null_safe(grid, booked, ["period", *groups]), revenue, ["as_of_date", *groups])
    return rows.select(
        "period",
        *groups,
        "as_of_date",
        F.coalesce("deals_won", F.lit(0)).cast("bigint").alias("deals_won"),
        F.coalesce("booked_acv", F.lit(0)).cast("decimal(24,2)").alias("booked_acv"),
        F.coalesce("active_mrr", F.lit(0)).cast("decimal(24,2)").alias("active_mrr"),
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        ratio(F.col("_kept"), F.col("_base")).alias("nrr"),
        ratio(F.col("_capped"), F.col("_base")).alias("grr"),
        ratio(F.col("_stayed"), F.col("_paid")).alias("logo_retention"),
    )
