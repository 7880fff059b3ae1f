"""Evaluate any set of measures for any slicing and filters.

``by`` may name account attributes (region, industry, current_tier), deal
attributes (contract_tier, deal_type) and calendar keys on the close date
(close_year, close_quarter, close_month). Filters restrict deals by their own
columns or by their account's attributes.

Recurring revenue, retention and capacity are read at one date: the latest usage date, or
the latest within the period that calendar filters choose. Sliced by calendar keys, recurring revenue
and retention are read once for every period, at its own last date.

Capacity can't be sliced by close date or by attributes of deals, and the price test can't be by deal type, which
makes its strata. Families without a meaning for ``by`` are left out, and asking for one is an error.

``CATALOGUE`` names every measure and its family. Only the families of the measures asked for are planned, each
once for all groups; they are then joined on the slicing keys with NULL matching NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import distinct_accounts, join_null_safe
from meterline.operators import expansion as xp
from meterline.operators import measures as ms
from meterline.operators.revenue import latest_usage_date

CATALOGUE: dict[str, list[str]] = {
    "bookings": [
        "deals", "deals_won", "deals_lost", "deals_open", "win_rate", "booked_acv", "booked_list_value", "cost_to_serve", "gross_margin",
        "realized_unit_margin", "contracted_seats", "realized_price_per_seat", "list_price_per_seat", "discount", "average_deal_size", "rate_card_realisation",
    ],
    "pipeline": ["open_pipeline", "weighted_pipeline", "avg_win_probability", "pipeline_coverage", "forecast_acv"],
    "price_test": [*ms.PRICE_TEST_COLUMNS, "control_acv_per_opp", "test_acv_per_opp", "acv_uplift_value", "margin_uplift_value", "experiment_opps"],
    "recurring": [
        "active_mrr", "active_arr", "active_customers", "arpa", "prior_mrr", "net_change", "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "as_of_date",
    ],
    "retention": ["retention_base_accounts", "nrr", "grr", "logo_retention"],
    "capacity": ["active_seats", "live_contracted_seats", "seat_utilisation", "seats_over_contract", "expansion_opportunity", "accounts_over_capacity"],
}


def _has_meaning(family: str, by: list[str]) -> bool:
    if family == "price_test":
        return "deal_type" not in by
    return family != "capacity" or all(c in ms.ACCOUNT_ATTRIBUTES for c in by)


def _values(value: object) -> list:
    return list(value) if isinstance(value, (list, tuple, set)) else [value]


def _in_period(usage: DataFrame, calendar: dict[str, object]) -> DataFrame:
    """Readings recorded in the period that the calendar filters choose."""
    dated = usage.withColumn("close_date", F.col("recorded_date"))
    return _filtered(dated, None, calendar)[0].drop("close_date") if calendar else usage


def _families(by: list[str], families: tuple[str, ...] | None, measures: list[str] | None) -> tuple[str, ...]:
    """The families to compute: those asked for, or those of the measures asked for, or all with a meaning for ``by``."""
    possible = [f for f in CATALOGUE if _has_meaning(f, by)]
    meaningless = [f for f in families or () if f not in possible]
    if meaningless:
        raise ValueError(f"{', '.join(meaningless)} can't be sliced by {', '.join(by)}")
    chosen = [f for f in possible if f in (families or possible)]
    unknown = [m for m in measures or () if not any(m in CATALOGUE[f] for f in chosen)]
    if unknown:
        raise ValueError(f"no measure {', '.join(unknown)} for this slicing")
    return tuple(f for f in chosen if not measures or any(m in CATALOGUE[f] for m in measures))


def _filtered(deals: DataFrame, accounts: DataFrame | None, filters: dict[str, object]) -> tuple[DataFrame, DataFrame]:
    if not filters:
        return deals, accounts
    acc = distinct_accounts(accounts) if accounts is not None else None
    for col, value in filters.items():
        cond = F.col(col).isin(*_values(value))
        if col in ms.ACCOUNT_ATTRIBUTES:
            acc = acc.where(cond)
        elif col in ms.CALENDAR:
            deals = ms.with_calendar(deals, [col]).where(cond).drop(col)
        else:
            deals = deals.where(cond)
    if any(c in ms.ACCOUNT_ATTRIBUTES for c in filters):
        deals = deals.join(acc.select("account_id"), "account_id", "left_semi")
    return deals, acc


def evaluate(
    deals: DataFrame,
    accounts: DataFrame,
    usage: DataFrame,
    tiers: DataFrame,
    by: list[str],
    families: tuple[str, ...] | None = None,
    measures: list[str] | None = None,
    filters: dict[str, object] | None = None,
) -> DataFrame:
    families, filters = _families(by, families, measures), filters or {}
    calendar = {c: v for c, v in filters.items() if c in ms.CALENDAR}
    usage = _in_period(usage, calendar)
    # A close date says nothing about what is live today, so such filters leave point-in-time measures alone.
    standing, _ = _filtered(deals, accounts, {c: v for c, v in filters.items() if c not in ms.CALENDAR})
    dated = [c for c in by if c in ms.CALENDAR]
    periods = ms.reading_periods(deals, usage, by, {c: _values(v) for c, v in calendar.items()}) if dated else None
    deals, accounts = _filtered(deals, accounts, filters)
    frames: list[DataFrame] = []
    if "bookings" in families:
        frames.append(ms.booking_measures(deals, tiers, by, accounts))
    if "pipeline" in families:
        frames.append(ms.forecast_measures(deals, accounts, by).drop("booked_acv"))
    if "price_test" in families:
        frames.append(ms.price_test_family(deals, accounts, by))
    if "recurring" in families:
        revenue = ms.mrr_measures(standing, accounts, usage, by, periods)
        frames.append(join_null_safe(revenue, F.broadcast(periods or latest_usage_date(usage)), dated))
    if "retention" in families:
        frames.append(ms.retention_measures(standing, accounts, usage, by, periods=periods).withColumnRenamed("base_accounts", "retention_base_accounts"))
    if "capacity" in families:
        position = xp.seat_position(usage, accounts, standing, tiers)
        if any(c in ms.ACCOUNT_ATTRIBUTES for c in filters):
            position = position.join(accounts.select("account_id"), "account_id", "left_semi")
        frames.append(xp.capacity_measures(position, by).withColumnRenamed("contracted_seats", "live_contracted_seats"))
    out = frames[0]
    for f in frames[1:]:
        extra = [c for c in f.columns if c not in out.columns or c in by]
        out = join_null_safe(out, f.select(*extra), by, "full") if by else out.crossJoin(f.select(*extra))
    return out.select(*by, *measures) if measures else out
