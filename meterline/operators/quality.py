"""Data quality: every declared rule of the warehouse, reported instead of enforced.

A rule is broken only when its predicate is FALSE; a NULL passes, as a SQL CHECK
does, and NULLs are caught separately by ``check_schema``. Each check is one
projection building an array of broken rule names, so a row is scanned once
however many rules apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.columns import (
    DEAL_STAGES,
    DEAL_TYPES,
    LOST,
    STATUSES,
    TIERS,
    VARIANTS,
    WON,
    explode_violations,
    spread_join,
    violations,
)
from meterline.sources.tables import ACCOUNT_COLUMNS, DEAL_COLUMNS, USAGE_COLUMNS


def account_rules() -> list[tuple[str, Column]]:
    status, churn = F.col("account_status"), F.col("churn_date")
    return [
        ("employees_positive", F.col("employee_count") > 0),
        ("known_tier", F.col("current_tier").isin(*TIERS)),
        ("known_status", status.isin(*STATUSES)),
        ("churn_pair", (status == F.lit("churned")) == churn.isNotNull()),
        ("churn_order", churn >= F.col("signup_date")),
    ]


def broken_rows(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows that break a rule, repeats removed; only these are shuffled."""
    return df.where(F.size(violations(rules)) > 0).distinct()


def check_accounts(accounts: DataFrame) -> DataFrame:
    return explode_violations(broken_rows(accounts, account_rules()), ["account_id"], account_rules())


def tier_rules() -> list[tuple[str, Column]]:
    return [
        ("known_name", F.col("contract_tier").isin(*TIERS)),
        ("prices", (F.col("annual_list_price_per_seat") > 0) & (F.col("annual_cost_per_seat") >= 0)),
        ("capacity", (F.col("capacity_threshold_pct") > 0) & (F.col("capacity_threshold_pct") <= 1)),
        (
            "entitlements",
            (F.col("included_seats") > 0) & (F.col("included_api_calls") > 0) & (F.col("included_storage_gb") > 0),
        ),
    ]


def check_tiers(tiers: DataFrame) -> DataFrame:
    return explode_violations(tiers, ["contract_tier"], tier_rules())


def usage_rules() -> list[tuple[str, Column]]:
    return [
        (
            "non_negative",
            (F.col("active_seats") >= 0) & (F.col("api_calls_count") >= 0) & (F.col("storage_gb") >= 0),
        )
    ]


def check_usage(usage: DataFrame) -> DataFrame:
    return explode_violations(broken_rows(usage, usage_rules()), ["metric_id"], usage_rules())


def deal_rules() -> list[tuple[str, Column]]:
    stage = F.col("deal_stage")
    won = stage == F.lit(WON)
    start, end = F.col("contract_start_date"), F.col("contract_end_date")
    has_both = start.isNotNull() & end.isNotNull()
    has_none = start.isNull() & end.isNull()
    p = F.col("win_probability")
    return [
        ("known_tier", F.col("contract_tier").isin(*TIERS)),
        ("known_type", F.col("deal_type").isin(*DEAL_TYPES)),
        ("known_stage", stage.isin(*DEAL_STAGES)),
        ("known_variant", F.col("pricing_variant").isin(*VARIANTS)),
        ("seats_positive", F.col("contracted_seats") > 0),
        ("prices", (F.col("list_price") > 0) & (F.col("realized_price") > 0) & (F.col("unit_cost") >= 0)),
        ("discount", F.col("realized_price") <= F.col("list_price")),
        ("probability", (p >= 0) & (p <= 1)),
        ("term", F.col("contract_term_months").between(1, 60)),
        ("contract", F.when(won, has_both).when(stage.isNotNull(), has_none)),
        ("window", end > start),
        ("settled", F.when(won, p == 1).when(stage == F.lit(LOST), p == 0)),
    ]


def check_deals(deals: DataFrame) -> DataFrame:
    return explode_violations(deals, ["transaction_id"], deal_rules())


REQUIRED = {
    "accounts": [c for c in ACCOUNT_COLUMNS if c != "churn_date"],
    "deals": [c for c in DEAL_COLUMNS if c not in ("contract_start_date", "contract_end_date")],
    "usage_snapshots": [c for c in USAGE_COLUMNS if c != "received_at"],
}
ROW_ID = {"accounts": "account_id", "deals": "transaction_id", "usage_snapshots": "metric_id"}


def null_columns(required: list[str]) -> Column:
    """Names of the required columns that are NULL in the row."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))


def check_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row id, column) where a required column is NULL."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.where(F.size(null_columns(REQUIRED[name])) > 0).distinct().select(
                F.lit(name).alias("table_name"),
                F.col(ROW_ID[name]).cast("bigint").alias("row_id"),
                F.explode(null_columns(REQUIRED[name])).alias("column_name"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dupes(df: DataFrame, name: str, value: Column) -> DataFrame:
    return (
        df.groupBy(value.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(name).alias("key_name"), "key_value", "row_count")
    )


def duplicate_keys(accounts: DataFrame, deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Key values held by more than one stored row, for each declared key."""
    composite = F.concat_ws("|", F.col("account_id").cast("string"), F.date_format("recorded_date", "yyyy-MM-dd"))
    parts = [
        _dupes(accounts, "accounts.account_id", F.col("account_id").cast("string")),
        _dupes(accounts, "accounts.company_name", F.col("company_name")),
        _dupes(deals, "deals.transaction_id", F.col("transaction_id").cast("string")),
        _dupes(deals, "deals.deal_id", F.col("deal_id")),
        _dupes(usage, "usage_snapshots.metric_id", F.col("metric_id").cast("string")),
        _dupes(usage, "usage_snapshots.account_id+recorded_date", composite),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(child: DataFrame, key: str, parent_keys: DataFrame, relation: str) -> DataFrame:
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(parent_keys, key, "left_anti").select(
        F.lit(relation).alias("relation"), F.col(key).cast("string").alias("key_value"), F.col("row_count").cast("bigint")
    )


def orphan_keys(accounts: DataFrame, deals: DataFrame, usage: DataFrame, tiers: DataFrame) -> DataFrame:
    """Child keys with no parent: usage and deals without an account, deals on a tier off the card.

    Children are counted per key first, so the anti-join sees one row per key value.
    """
    ids = accounts.select("account_id").distinct()
    card = F.broadcast(tiers.select("contract_tier"))
    return (
        _orphans(usage, "account_id", ids, "usage_account")
        .unionByName(_orphans(deals, "account_id", ids, "deal_account"))
        .unionByName(_orphans(deals, "contract_tier", card, "deal_tier"))
    )


def deal_violations(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each ledger row with the sorted names of every rule it breaks, plus integrity rules."""
    ids = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
    by_ref = Window.partitionBy("deal_id")
    marked = spread_join(deals, ids, ["account_id"]).withColumn("_refs", F.count(F.lit(1)).over(by_ref))
    extra = F.array_compact(
        F.array(
            F.when(F.size(null_columns(REQUIRED["deals"])) > 0, F.lit("required_null")),
            F.when(F.col("_known").isNull(), F.lit("orphan_account")),
            F.when(F.col("_refs") > 1, F.lit("duplicate_deal_id")),
        )
    )
    v = F.array_sort(F.array_distinct(F.concat(violations(deal_rules()), extra)))
    return marked.withColumn("violations", v).withColumn("accepted", F.size("violations") == 0).drop("_known", "_refs")


def quarantine_deals(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    return deal_violations(deals, accounts).select("transaction_id", "accepted", "violations")


def rate_card_outliers(deals: DataFrame, tiers: DataFrame, limit: float = 0.35) -> DataFrame:
    """Won deals priced more than ``limit`` away from their tier's list price per seat."""
    card = F.broadcast(tiers.select("contract_tier", F.col("annual_list_price_per_seat").cast("double").alias("rate_card_price")))
    won = deals.where((F.col("deal_stage") == F.lit(WON)) & (F.col("contracted_seats") > 0)).join(card, "contract_tier")
    per_seat = F.col("realized_price").cast("double") / F.col("contracted_seats").cast("double")
    out = won.withColumn("realized_price_per_seat", per_seat).withColumn(
        "deviation", F.try_divide(F.col("realized_price_per_seat"), F.col("rate_card_price")) - 1
    )
    return out.where(F.abs("deviation") > limit).select(
        "transaction_id", "deal_id", "contract_tier", "realized_price_per_seat", "rate_card_price", "deviation"
    )


def quarantine(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split a batch by rules: accepted rows, and rejects carrying the sorted names of the rules they break."""
    checked = df.withColumn("violations", violations(rules))
    accepted = checked.where(F.size("violations") == 0).drop("violations")
    return accepted, checked.where(F.size("violations") > 0)
