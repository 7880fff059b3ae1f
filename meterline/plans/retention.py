"""Cohort-retention jobs: each reads a table location and returns one result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import retention as rt
from meterline.operators import revenue
from meterline.sources.tables import read_tables


def account_month_spine(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rt.account_month_spine(t.accounts, t.usage_snapshots)


def account_mrr(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rt.account_mrr(t.accounts, t.deals, t.usage_snapshots)


def mrr_movements(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rt.mrr_movements(t.accounts, t.deals, t.usage_snapshots)


def cohort_sizes(spark: SparkSession, location: str) -> DataFrame:
    return rt.cohort_sizes(read_tables(spark, location).accounts)


def mrr_bridge(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rt.mrr_bridge(t.accounts, t.deals, t.usage_snapshots)


def cohort_retention_rates(spark: SparkSession, location: str) -> DataFrame:
    return rt.rates(mrr_bridge(spark, location))


def cohort_curves(spark: SparkSession, location: str) -> DataFrame:
    return rt.curves(mrr_bridge(spark, location))


def cohort_retention_report(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rt.cohort_retention_report(t.accounts, t.deals, t.usage_snapshots)


def mrr_identity(spark: SparkSession, location: str) -> DataFrame:
    return rt.identity_residual(mrr_bridge(spark, location))


def reconcile_mrr(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rt.reconcile_mrr(t.accounts, t.deals, t.usage_snapshots)


def cohort_mrr_by_tier(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return rt.cohort_mrr_by_tier(t.accounts, t.deals, t.usage_snapshots)


def account_history(spark: SparkSession, location: str) -> DataFrame:
    return revenue.account_history(read_tables(spark, location).deals)
