"""Data-quality jobs: each reads a table location and returns the rule breaks it finds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import quality as q
from meterline.operators.ordering import materialize
from meterline.sources.rulebook import tier_entitlements, tier_table
from meterline.sources.tables import DEAL_COLUMNS, read_tables
from meterline.sources.versioned import Store, fresh_root, new_version


def check_accounts(spark: SparkSession, location: str) -> DataFrame:
    return q.check_accounts(read_tables(spark, location).accounts)


def check_tiers(spark: SparkSession, location: str) -> DataFrame:
    return q.check_tiers(tier_entitlements(read_tables(spark, location).rulebook))


def check_usage(spark: SparkSession, location: str) -> DataFrame:
    return q.check_usage(read_tables(spark, location).usage_snapshots)


def check_deals(spark: SparkSession, location: str) -> DataFrame:
    return q.check_deals(read_tables(spark, location).deals)


def check_schema(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return q.check_schema({"accounts": t.accounts, "deals": t.deals, "usage_snapshots": t.usage_snapshots})


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return q.duplicate_keys(t.accounts, t.deals, t.usage_snapshots)


def orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return q.orphan_keys(t.accounts, t.deals, t.usage_snapshots, tier_table(t.rulebook))


def quarantine_deals(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Split the ledger: accepted rows become the clean ledger, rejects go to quarantine with their rules."""
    t = read_tables(spark, location)
    checked = materialize(q.deal_violations(t.deals, t.accounts))
    store = Store(spark, target or fresh_root(spark, "deal_quarantine"))
    version = new_version()
    store.write(version, "clean_deals", checked.where("accepted").select(*DEAL_COLUMNS))
    store.write(version, "quarantine_deals", checked.where(~F.col("accepted")).select(*DEAL_COLUMNS, "violations"))
    store.commit(version)
    return checked.select("transaction_id", "accepted", "violations")


def rate_card_outliers(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return q.rate_card_outliers(t.deals, tier_table(t.rulebook))
