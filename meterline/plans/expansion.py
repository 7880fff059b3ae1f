"""Expansion-readiness jobs: each reads a table location and returns one result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import expansion as xp
from meterline.operators import revenue
from meterline.sources.rulebook import Rules, read_rules, tier_table
from meterline.sources.tables import Tables, read_tables


def _scored(t: Tables, rules: Rules | None = None) -> DataFrame:
    return xp.scored(t.usage_snapshots, t.accounts, t.deals, tier_table(t.rulebook), rules or read_rules(t.rulebook))


def current_usage(spark: SparkSession, location: str) -> DataFrame:
    return xp.current_usage(read_tables(spark, location).usage_snapshots)


def live_contracts(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return xp.live_contracts(t.deals, t.usage_snapshots)


def utilisation_scores(spark: SparkSession, location: str) -> DataFrame:
    return _scored(read_tables(spark, location)).select(*xp.SCORE_COLUMNS)


def usage_trend(spark: SparkSession, location: str) -> DataFrame:
    return xp.usage_trend(_scored(read_tables(spark, location)))


def expansion_candidates(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return xp.candidates(_scored(t), tier_table(t.rulebook))


def _worklist(t: Tables) -> DataFrame:
    cands = xp.candidates(_scored(t), tier_table(t.rulebook))
    return xp.worklist(cands, xp.live_contracts(t.deals, t.usage_snapshots), t.accounts)


def expansion_worklist(spark: SparkSession, location: str) -> DataFrame:
    return _worklist(read_tables(spark, location))


def sustained_breach(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    rules = read_rules(t.rulebook)
    recent = xp.recent_readings(t.usage_snapshots, rules.sustained_months)
    scored = xp.scored(recent, t.accounts, t.deals, tier_table(t.rulebook), rules)
    return xp.sustained_breach(scored, t.usage_snapshots, rules.sustained_months)


def band_concentration(spark: SparkSession, location: str) -> DataFrame:
    return xp.band_concentration(_worklist(read_tables(spark, location)))


def _position(t: Tables) -> DataFrame:
    return xp.seat_position(t.usage_snapshots, t.accounts, t.deals, tier_table(t.rulebook))


def overage_targets(spark: SparkSession, location: str) -> DataFrame:
    return xp.overage_targets(_position(read_tables(spark, location)))


def capacity_measures(spark: SparkSession, location: str) -> DataFrame:
    return xp.capacity_measures(_position(read_tables(spark, location)))


def usage_sweep(spark: SparkSession, location: str) -> DataFrame:
    return xp.usage_sweep(_worklist(read_tables(spark, location)))


def suppress_open_duplicates(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return xp.suppress_open_duplicates(xp.usage_sweep(_worklist(t)), t.deals)


def _renewals(t: Tables) -> DataFrame:
    return xp.renewal_contracts(t.deals, t.usage_snapshots, _scored(t), tier_table(t.rulebook))


def renewal_risk(spark: SparkSession, location: str) -> DataFrame:
    return xp.renewal_risk(_renewals(read_tables(spark, location)))


def upgrade_at_renewal(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return xp.upgrade_at_renewal(_renewals(t), tier_table(t.rulebook))


def renewal_calendar(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return xp.renewal_calendar(t.deals, t.usage_snapshots, xp.renewal_risk(_renewals(t)))


def mrr_projection(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return revenue.mrr_projection(t.deals, t.usage_snapshots, xp.renewal_risk(_renewals(t)))
