"""Price-experiment jobs: each reads a table location and returns one result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import experiment as ex
from meterline.operators import measures
from meterline.operators.revenue import latest_usage_date
from meterline.sources.rulebook import tier_table
from meterline.sources.tables import read_tables


def experiment_cells(spark: SparkSession, location: str) -> DataFrame:
    return ex.experiment_cells(read_tables(spark, location).deals)


def paired_strata(spark: SparkSession, location: str) -> DataFrame:
    return ex.paired_strata(read_tables(spark, location).deals)


def stratified_estimates(spark: SparkSession, location: str) -> DataFrame:
    return ex.stratified_estimates(read_tables(spark, location).deals)


def elasticity_intervals(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ex.elasticity_intervals(t.deals, tier_table(t.rulebook))


def win_rate_check(spark: SparkSession, location: str) -> DataFrame:
    return ex.win_rate_check(read_tables(spark, location).deals)


def margin_verdict(spark: SparkSession, location: str) -> DataFrame:
    return ex.margin_verdict(read_tables(spark, location).deals)


def price_elasticity_report(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ex.price_elasticity_report(t.deals, tier_table(t.rulebook))


def experiment_arm_summary(spark: SparkSession, location: str) -> DataFrame:
    return ex.experiment_arm_summary(read_tables(spark, location).deals)


def design_vs_observed(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ex.design_vs_observed(t.deals, tier_table(t.rulebook))


def mix_bias_check(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ex.mix_bias_check(t.deals, tier_table(t.rulebook))


def price_test_measures(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return measures.price_test_measures(t.deals, t.accounts, by=["region"])


def price_test_matrix(spark: SparkSession, location: str) -> DataFrame:
    return measures.price_test_matrix(read_tables(spark, location).deals)


def price_rollout_impact(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ex.price_rollout_impact(t.deals, latest_usage_date(t.usage_snapshots), tier_table(t.rulebook))


def price_test_renewals(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ex.renewals_by_arm(t.deals, t.usage_snapshots)
