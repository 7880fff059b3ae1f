"""Measure jobs: bookings, pipeline, recurring revenue, retention and the headline KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import measures as ms
from meterline.operators.evaluate import evaluate
from meterline.sources.rulebook import tier_table
from meterline.sources.tables import read_tables


def booking_measures(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ms.booking_measures(t.deals, tier_table(t.rulebook), ["contract_tier"])


def forecast_measures(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ms.forecast_measures(t.deals, t.accounts, ["region"])


def revenue_breakdown(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ms.revenue_breakdown(t.deals, t.accounts)


def mrr_measures(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ms.mrr_measures(t.deals, t.accounts, t.usage_snapshots, ["region"])


def mrr_series(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ms.mrr_series(t.deals, t.usage_snapshots)


def retention_measures(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ms.retention_measures(t.deals, t.accounts, t.usage_snapshots, ["region"])


def tier_quarter_scorecard(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ms.tier_quarter_scorecard(t.deals, t.usage_snapshots)


def executive_kpis(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ms.executive_kpis(t.deals, t.usage_snapshots)


def check_kpis(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ms.check_kpis(ms.executive_kpis(t.deals, t.usage_snapshots), t.kpi_checkpoints)


def evaluate_measures(
    spark: SparkSession, location: str, by: list[str] | None = None, filters: dict | None = None, measures: list[str] | None = None
) -> DataFrame:
    """Every measure, or those named, by account region unless another slicing is asked for; ``by=[]`` gives totals."""
    t = read_tables(spark, location)
    return evaluate(t.deals, t.accounts, t.usage_snapshots, tier_table(t.rulebook), ["region"] if by is None else by, filters=filters, measures=measures)
