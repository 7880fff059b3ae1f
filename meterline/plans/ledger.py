"""Ledger and master-data jobs: each reads a table location and returns one result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import expansion as xp
from meterline.operators import ledger as lg
from meterline.operators import rules as rl
from meterline.operators.revenue import latest_usage_date
from meterline.sources.rulebook import read_rules, tier_entitlements as flatten_tiers, tier_table
from meterline.sources.tables import read_tables


def tier_entitlements(spark: SparkSession, location: str) -> DataFrame:
    return flatten_tiers(read_tables(spark, location).rulebook)


def date_dimension(spark: SparkSession, location: str) -> DataFrame:
    return lg.date_dimension(read_tables(spark, location).rulebook)


def deal_economics(spark: SparkSession, location: str) -> DataFrame:
    return lg.deal_economics(read_tables(spark, location).deals)


def apply_defaults(spark: SparkSession, location: str) -> DataFrame:
    return lg.apply_defaults(read_tables(spark, location).accounts)


def account_entitlements(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return lg.account_entitlements(t.accounts, tier_table(t.rulebook))


def assign_keys(spark: SparkSession, location: str) -> DataFrame:
    return lg.assign_keys(read_tables(spark, location).deals)


def dataset_profile(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return lg.dataset_profile(t.accounts, t.deals, t.usage_snapshots)


def trim_usage_after_churn(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return lg.trim_usage_after_churn(xp.current_usage(t.usage_snapshots), t.accounts)


def account_state(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rl.account_state(t.deals, t.accounts, latest_usage_date(t.usage_snapshots))


def coterm_addons(spark: SparkSession, location: str) -> DataFrame:
    return rl.coterm_addons(read_tables(spark, location).deals)


def matched_pair_assignment(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rl.matched_pair_assignment(t.accounts, t.deals)


def enrol_deals(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rl.enrol_deals(t.deals, read_rules(t.rulebook))


def reprice_deals(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rl.reprice_deals(t.deals, tier_table(t.rulebook))


def quota_select(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rl.quota_select(t.accounts, tier_table(t.rulebook))


def tier_fit(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rl.tier_fit(t.accounts, tier_table(t.rulebook))
