"""Sliceable business measures: bookings, pipeline, price test, recurring revenue, retention.

Each family is one ``groupBy(by).agg(...)``. Ratios are always ratios of sums,
recomputed at the grain asked for and never summed across groups.

Slicing deals by an account attribute (region, industry, current tier) would
join the ledger to the customer master on ``account_id``, and one reseller
account can hold a large share of all deals. So deals are first reduced to
additive partial sums per (account_id, deal-level keys); only those rows meet
the master, and a second aggregate finishes the measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.columns import (
    LOST,
    OPEN,
    WON,
    deal_mrr,
    distinct_accounts,
    is_won,
    join_null_safe,
    money,
    ratio,
)
from meterline.operators import experiment as ex
from meterline.operators.revenue import account_mrr_in_periods, account_mrr_points, latest_usage_date, month_deltas, mrr_on_months, reporting_dates

ACCOUNT_ATTRIBUTES = ("region", "industry", "current_tier", "company_name", "account_status")
CALENDAR = {
    "close_year": lambda: F.year("close_date"),
    "close_month": lambda: F.date_format("close_date", "yyyy-MM"),
    "close_quarter": lambda: F.concat(F.lit("Q"), F.quarter("close_date"), F.lit(" "), F.year("close_date")),
}


def _split_by(by: list[str]) -> tuple[list[str], list[str]]:
    account_keys = [c for c in by if c in ACCOUNT_ATTRIBUTES]
    deal_keys = [c for c in by if c not in ACCOUNT_ATTRIBUTES]
    return account_keys, deal_keys


def with_calendar(deals: DataFrame, by: list[str]) -> DataFrame:
    extra = {c: CALENDAR[c]() for c in by if c in CALENDAR}
    return deals.withColumns(extra) if extra else deals


def sliced_sums(deals: DataFrame, accounts: DataFrame | None, by: list[str], sums: dict[str, Column]) -> DataFrame:
    """Additive sums per ``by``, pre-aggregated per account when ``by`` needs account attributes.

    ``sums`` maps a name to a per-row value whose SUM is wanted; NULLs are skipped.
    A deal whose account is absent, or has a NULL attribute, falls in the NULL group.
    """
    account_keys, deal_keys = _split_by(by)
    deals = with_calendar(deals, deal_keys)
    row_aggs = [F.sum(v).alias(k) for k, v in sums.items()]
    if not account_keys:
        return deals.groupBy(*deal_keys).agg(*row_aggs)
    per_account = deals.groupBy("account_id", *deal_keys).agg(*row_aggs)
    attrs = distinct_accounts(accounts).select("account_id", *account_keys)
    joined = per_account.join(attrs, "account_id", "left")
    return joined.groupBy(*by).agg(*[F.sum(k).alias(k) for k in sums])


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


# Bookings -----------------------------------------------------------------------------------------


def booking_sums() -> dict[str, Column]:
    stage = F.col("deal_stage")
    won = stage == F.lit(WON)
    one = F.lit(1).cast("bigint")
    return {
        "deals": one,
        "deals_won": F.when(won, one),
        "deals_lost": F.when(stage == F.lit(LOST), one),
        "deals_open": F.when(stage == F.lit(OPEN), one),
        "booked_acv": F.when(won, F.col("realized_price")),
        "booked_list_value": F.when(won, F.col("list_price")),
        "cost_to_serve": F.when(won, F.col("unit_cost")),
        "contracted_seats": F.when(won, F.col("contracted_seats").cast("bigint")),
    }


def booking_measures(deals: DataFrame, tiers: DataFrame, by: list[str], accounts: DataFrame | None = None) -> DataFrame:
    """Deal counts, win rate, booked value, list value, cost, margin, seats, prices, discount, deal size, realisation."""
    s = sliced_sums(deals, accounts, by, booking_sums())
    acv, lst, cost = money(_z("booked_acv")), money(_z("booked_list_value")), money(_z("cost_to_serve"))
    won, lost = _z("deals_won"), _z("deals_lost")
    seats = _z("contracted_seats")
    out = s.select(
        *by,
        _z("deals").cast("bigint").alias("deals"),
        won.cast("bigint").alias("deals_won"),
        lost.cast("bigint").alias("deals_lost"),
        _z("deals_open").cast("bigint").alias("deals_open"),
        ratio(won, won + lost).alias("win_rate"),
        acv.alias("booked_acv"),
        lst.alias("booked_list_value"),
        cost.alias("cost_to_serve"),
        money(acv - cost).alias("gross_margin"),
        F.coalesce(ratio(acv - cost, acv), F.lit(0.0)).alias("realized_unit_margin"),
        seats.cast("bigint").alias("contracted_seats"),
        ratio(acv, seats).alias("realized_price_per_seat"),
        ratio(lst, seats).alias("list_price_per_seat"),
        F.coalesce(ratio(lst - acv, lst), F.lit(0.0)).alias("discount"),
        ratio(acv, won).alias("average_deal_size"),
    )
    if "contract_tier" in by:
        card = F.broadcast(tiers.select("contract_tier", F.col("annual_list_price_per_seat").alias("_card")))
        out = out.join(card, "contract_tier", "left")
    else:
        mean_card = tiers.agg(F.avg(F.col("annual_list_price_per_seat").cast("double")).alias("_card"))
        out = out.crossJoin(F.broadcast(mean_card))
    return out.withColumn("rate_card_realisation", ratio(F.col("realized_price_per_seat"), F.col("_card")) - 1).drop("_card")


def revenue_breakdown(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Won deals, value, margin, price per seat and discount by deal tier and, separately, by region."""
    won = deals.where(F.col("deal_stage") == F.lit(WON))
    sums = {
        "won_deals": F.lit(1).cast("bigint"),
        "booked_acv": F.col("realized_price"),
        "gross_margin": F.col("realized_price") - F.col("unit_cost"),
        "_seats": F.col("contracted_seats").cast("bigint"),
        "_list": F.col("list_price"),
    }

    def finish(df: DataFrame, dim: str, key: str) -> DataFrame:
        acv = F.col("booked_acv")
        return df.select(
            F.lit(dim).alias("dimension"),
            F.col(key).cast("string").alias("value"),
            F.col("won_deals").cast("bigint").alias("won_deals"),
            money(acv).alias("booked_acv"),
            money(F.col("gross_margin")).alias("gross_margin"),
            ratio(acv, F.col("_seats")).alias("price_per_seat"),
            ratio(F.col("_list") - acv, F.col("_list")).alias("discount"),
        )

    by_tier = finish(sliced_sums(won, None, ["contract_tier"], sums), "contract_tier", "contract_tier")
    by_region = finish(sliced_sums(won, accounts, ["region"], sums), "region", "region")
    return by_tier.unionByName(by_region)


# Pipeline -----------------------------------------------------------------------------------------


def forecast_measures(deals: DataFrame, accounts: DataFrame, by: list[str]) -> DataFrame:
    """Open value, probability-weighted forecast, mean win probability, coverage and total forecast."""
    is_open = F.col("deal_stage") == F.lit(OPEN)
    p = F.col("win_probability")
    sums = {
        "open_pipeline": F.when(is_open, F.col("realized_price")),
        "weighted_pipeline": F.when(is_open & p.isNotNull(), F.col("realized_price") * p),
        "_p_sum": F.when(is_open, p),
        "_p_n": F.when(is_open & p.isNotNull(), F.lit(1).cast("bigint")),
        "booked_acv": F.when(F.col("deal_stage") == F.lit(WON), F.col("realized_price")),
    }
    s = sliced_sums(deals, accounts, by, sums)
    open_v = money(_z("open_pipeline"))
    weighted = _z("weighted_pipeline").cast("decimal(30,6)")
    booked = money(_z("booked_acv"))
    return s.select(
        *by,
        open_v.alias("open_pipeline"),
        weighted.alias("weighted_pipeline"),
        ratio(F.col("_p_sum"), F.col("_p_n")).alias("avg_win_probability"),
        booked.alias("booked_acv"),
        ratio(open_v, booked).alias("pipeline_coverage"),
        (booked + weighted).cast("decimal(30,6)").alias("forecast_acv"),
    )


# Price test ---------------------------------------------------------------------------------------


def _sliced_price_test(cells: DataFrame, by: list[str]) -> DataFrame:
    """Per segment: pooled arm totals plus the stratified changes over deal-type strata.

    Control rates are plain ratios over all of the segment's control rows; test rates
    are weighted over the paired strata by control exposure.
    """
    pooled = ex.arm_totals(cells, by)
    wide = ex.with_changes(ex.estimates_wide(ex.paired(cells, by), by)).select(
        *by,
        "test_gm_per_opp",
        F.col("test_revenue_per_opp").alias("test_acv_per_opp"),
        "price_change",
        "quantity_change",
        "elasticity",
    )
    out = join_null_safe(pooled, wide, by, "left")
    out = out.withColumns(
        {
            "control_gm_per_opp": ratio(F.col("control_gm"), F.col("control_opps")),
            "control_acv_per_opp": ratio(F.col("control_acv"), F.col("control_opps")),
        }
    )
    n = F.col("control_opps").cast("double")
    return out.withColumns(
        {
            "gm_uplift": F.try_divide(F.col("test_gm_per_opp"), F.col("control_gm_per_opp")) - 1,
            "acv_uplift_value": (F.col("test_acv_per_opp") - F.col("control_acv_per_opp")) * n,
            "margin_uplift_value": (F.col("test_gm_per_opp") - F.col("control_gm_per_opp")) * n,
        }
    )


PRICE_TEST_COLUMNS = [  # of the price-test report; the family has more
    "control_opps",
    "test_opps",
    "control_won",
    "test_won",
    "control_seats",
    "test_seats",
    "control_acv",
    "test_acv",
    "control_gm",
    "test_gm",
    "control_price_per_seat",
    "test_price_per_seat",
    "control_gm_per_opp",
    "test_gm_per_opp",
    "price_change",
    "quantity_change",
    "elasticity",
    "gm_uplift",
    "win_rate_gap_pp",
    "verdict",
]


def price_test_measures(deals: DataFrame, accounts: DataFrame, by: list[str]) -> DataFrame:
    return price_test_family(deals, accounts, by).select(*by, *PRICE_TEST_COLUMNS)


def price_test_family(deals: DataFrame, accounts: DataFrame, by: list[str]) -> DataFrame:
    """Every price-test measure for any slicing but by deal type, which makes the strata.

    Beyond the arm counts, prices, changes and verdict this carries ACV per opportunity in
    each arm and the ACV and margin gained on the control book at the test's rates.
    """
    account_keys, deal_keys = _split_by(by)
    attrs = distinct_accounts(accounts).select("account_id", *account_keys)
    totals = ex.account_totals(with_calendar(ex.experiment_rows(deals), deal_keys), deal_keys)
    if account_keys:
        totals = totals.join(attrs, "account_id", "left")
    out = _sliced_price_test(ex.cells_from_totals(totals, by), by)
    if account_keys and not deal_keys:
        # groups of accounts outside the test are shown too
        groups = attrs.select(*by).distinct().unionByName(out.select(*by)).distinct()
        out = join_null_safe(groups, out, by, "left")
    u = F.col("gm_uplift")
    verdict = (
        F.when(u.isNull(), F.lit("No experiment data in context"))
        .when(u < 0, F.lit("REJECT - margin dilutive"))
        .when(u >= F.lit(ex.ADOPT_AT), F.lit("ADOPT"))
        .otherwise(F.lit("ADOPT - marginal"))
    )
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("control_opps", "test_opps", "control_won", "test_won", "control_seats", "test_seats")}
    zero.update({c: money(F.coalesce(F.col(c), F.lit(0))) for c in ("control_acv", "test_acv", "control_gm", "test_gm")})
    return out.withColumns(zero).select(
        *by,
        "control_opps",
        "test_opps",
        "control_won",
        "test_won",
        "control_seats",
        "test_seats",
        "control_acv",
        "test_acv",
        "control_gm",
        "test_gm",
        ratio(F.col("control_acv"), F.col("control_seats")).alias("control_price_per_seat"),
        ratio(F.col("test_acv"), F.col("test_seats")).alias("test_price_per_seat"),
        "control_gm_per_opp",
        "test_gm_per_opp",
        "price_change",
        "quantity_change",
        "elasticity",
        "gm_uplift",
        ex.pooled_gap_pp().alias("win_rate_gap_pp"),
        verdict.alias("verdict"),
        "control_acv_per_opp",
        "test_acv_per_opp",
        "acv_uplift_value",
        "margin_uplift_value",
        (F.col("control_opps") + F.col("test_opps")).alias("experiment_opps"),
    )


def price_test_matrix(deals: DataFrame) -> DataFrame:
    """Per deal tier: arm opportunities, margin per opportunity per arm, stratified changes and uplift."""
    measured = _sliced_price_test(ex.cells(ex.experiment_rows(deals), ["contract_tier"]), ["contract_tier"])
    return measured.select(
        "contract_tier",
        F.col("control_opps").cast("bigint").alias("control_opps"),
        F.col("test_opps").cast("bigint").alias("test_opps"),
        "control_gm_per_opp",
        "test_gm_per_opp",
        "price_change",
        "quantity_change",
        "elasticity",
        "gm_uplift",
    )


# Recurring revenue --------------------------------------------------------------------------------


def reading_periods(deals: DataFrame, usage: DataFrame, by: list[str], chosen: dict[str, list] | None = None) -> DataFrame:
    """The periods that the calendar keys in ``by`` make, each with ``as_of_date``, the day on which it is read.

    That is the period's last day, or the latest usage date in the running one. Periods start with the
    first close date. ``chosen`` keeps only months with the given values of calendar keys.
    """
    keys, chosen = [c for c in by if c in CALENDAR], chosen or {}
    every_month = F.expr("sequence(trunc(least(_first, as_of_date), 'month'), trunc(as_of_date, 'month'), INTERVAL 1 MONTH)")
    one_row = deals.agg(F.min("close_date").alias("_first")).crossJoin(latest_usage_date(usage))
    months = with_calendar(one_row.select("as_of_date", F.explode(every_month).alias("close_date")), list({*keys, *chosen}))
    for key, values in chosen.items():
        months = months.where(F.col(key).isin(*values))
    return months.groupBy(*keys).agg(F.least(F.last_day(F.max("close_date")), F.max("as_of_date")).alias("as_of_date"))


def _account_points(deals: DataFrame, usage: DataFrame, by: list[str], periods: DataFrame | None, months_back: int) -> DataFrame:
    """Each account's MRR now and ``months_back`` earlier: at the reporting date, or in every period if ``by`` has calendar keys."""
    keys = [c for c in _split_by(by)[1] if c not in CALENDAR]
    if any(c in CALENDAR for c in by):
        return account_mrr_in_periods(deals, periods or reading_periods(deals, usage, by), months_back, keys)
    return account_mrr_points(deals, reporting_dates(usage, months_back), {"now": "d", "prior": "b"}, keys)


def _per_account_attrs(per_account: DataFrame, accounts: DataFrame, by: list[str]) -> DataFrame:
    account_keys, _ = _split_by(by)
    if not account_keys:
        return per_account
    attrs = distinct_accounts(accounts).select("account_id", *account_keys)
    return per_account.join(attrs, "account_id", "left")


def movement_sums(now: Column, prior: Column) -> list[Column]:
    """New (reactivation included), expansion, contraction and churn, signed as shown on a bridge."""

    def total(c: Column) -> Column:
        return money(F.coalesce(F.sum(c), F.lit(0)))

    return [
        total(F.when(prior == 0, now)).alias("new_mrr"),
        total(F.when((now > prior) & (prior > 0), now - prior)).alias("expansion_mrr"),
        money(-total(F.when((now > 0) & (now < prior), prior - now))).alias("contraction_mrr"),
        money(-total(F.when((prior > 0) & (now == 0), prior))).alias("churned_mrr"),
    ]


def mrr_measures(deals: DataFrame, accounts: DataFrame, usage: DataFrame, by: list[str], periods: DataFrame | None = None) -> DataFrame:
    """MRR, ARR, customers, ARPA, prior month and the four signed movements at the reporting date.

    With calendar keys in ``by`` every period is read at its own date, see ``reading_periods``.
    """
    per_account = _account_points(deals, usage, by, periods, 1)
    rows = _per_account_attrs(per_account, accounts, by)
    now, prior = F.col("now"), F.col("prior")
    agg = rows.groupBy(*by).agg(
        money(F.sum(now)).alias("active_mrr"),
        F.count_if(F.col("now_live") > 0).alias("active_customers"),
        money(F.sum(prior)).alias("prior_mrr"),
        *movement_sums(now, prior),
    )
    return agg.select(
        *by,
        "active_mrr",
        money(F.col("active_mrr") * 12).alias("active_arr"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        ratio(F.col("active_mrr"), F.col("active_customers")).alias("arpa"),
        "prior_mrr",
        money(F.col("active_mrr") - F.col("prior_mrr")).alias("net_change"),
        "new_mrr",
        "expansion_mrr",
        "contraction_mrr",
        "churned_mrr",
    )


def mrr_series(deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Total MRR, customers and signed movements at every month end up to the reporting month.

    Per account the series starts at its first contract month; earlier months hold no MRR
    and add nothing to any total. Months in the range where nothing is live still get a
    row of zeros, so the range runs from the earliest won contract start to the reporting month.
    """
    deltas = month_deltas(deals)
    rep = reporting_dates(usage).select(F.trunc("d", "month").alias("_rep"))
    first = deltas.groupBy("account_id").agg(F.min("month").alias("_first"))
    months = (
        first.crossJoin(F.broadcast(rep))
        .where(F.col("_first") <= F.col("_rep"))
        .select("account_id", F.explode(F.sequence("_first", "_rep", F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .select("account_id", F.col("month").cast("date").alias("month"))
    )
    mrr = mrr_on_months(months, deltas)
    w = Window.partitionBy("account_id").orderBy("month")
    per = mrr.withColumn("prior", F.coalesce(F.lag("mrr").over(w), F.lit(0)))
    now, prior = F.col("mrr"), F.col("prior")
    totals = per.groupBy("month").agg(
        money(F.sum(now)).alias("active_mrr"),
        F.count_if(F.col("live_deals") > 0).alias("active_customers"),
        *movement_sums(now, prior),
    )
    earliest = deals.where(F.col("deal_stage") == F.lit(WON)).agg(F.trunc(F.min("contract_start_date"), "month").alias("_lo"))
    calendar = (
        earliest.crossJoin(F.broadcast(rep))
        .where(F.col("_lo") <= F.col("_rep"))
        .select(F.explode(F.sequence("_lo", "_rep", F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .select(F.col("month").cast("date").alias("month"))
    )
    zero = money(F.lit(0))
    return (
        calendar.join(totals, "month", "left")
        .select(
            F.last_day("month").alias("month_end"),
            F.coalesce("active_mrr", zero).alias("active_mrr"),
            F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
            *[F.coalesce(c, zero).alias(c) for c in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")],
        )
        .orderBy("month_end")
    )


def retention_measures(
    deals: DataFrame, accounts: DataFrame, usage: DataFrame, by: list[str], months: int = 12, periods: DataFrame | None = None
) -> DataFrame:
    """Net, gross and logo retention against the accounts paying ``months`` before the reporting date, or before each period's own."""
    per_account = _account_points(deals, usage, by, periods, months)
    base = _per_account_attrs(per_account.where(F.col("prior") > 0), accounts, by)
    now, prior = F.col("now"), F.col("prior")
    agg = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("base_accounts"),
        F.sum(now).alias("_now"),
        F.sum(prior).alias("_prior"),
        F.sum(F.least(now, prior)).alias("_kept"),
        F.count_if(now > 0).alias("_retained"),
    )
    return agg.select(
        *by,
        F.col("base_accounts").cast("bigint").alias("base_accounts"),
        ratio(F.col("_now"), F.col("_prior")).alias("nrr"),
        ratio(F.col("_kept"), F.col("_prior")).alias("grr"),
        ratio(F.col("_retained"), F.col("base_accounts")).alias("logo_retention"),
    )


# Scorecard ----------------------------------------------------------------------------------------

PORTFOLIO = "PORTFOLIO"


def _with_portfolio(rows: DataFrame) -> DataFrame:
    """Every row under its tier and once more under the whole portfolio."""
    return rows.withColumn("contract_tier", F.explode(F.array("contract_tier", F.lit(PORTFOLIO))))


def tier_quarter_scorecard(deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Bookings, price-test volume, recurring revenue and retention per tier and quarter, with the whole portfolio.

    A quarter is read at its last day, the running one at the latest usage date. A tier sees only its own
    deals, so an account that changes tier is lost to the old one; portfolio figures come from all deals
    of an account together.
    """
    one_row = (
        deals.agg(F.min("close_date").alias("_first"))
        .crossJoin(latest_usage_date(usage))
        .withColumn("_to", F.trunc("as_of_date", "quarter"))
        .withColumn("_start", F.explode(F.expr("sequence(least(trunc(_first, 'quarter'), _to), _to, INTERVAL 3 MONTH)")))
        .withColumn("_day", F.least(F.last_day(F.add_months("_start", 2)), "as_of_date"))
        .select(F.struct("_start", "_day").alias("_quarter"))
        .agg(F.collect_list("_quarter").alias("_quarters"))
    )

    won, price = is_won(), F.col("realized_price")
    closed = deals.groupBy(F.trunc("close_date", "quarter").alias("_start"), "contract_tier").agg(
        F.count_if(won).alias("deals_won"),
        F.count_if(F.col("deal_stage") == F.lit(LOST)).alias("_lost"),
        F.sum(F.when(won, price)).alias("booked_acv"),
        F.count_if(F.col("pricing_variant").isin("control", "test")).alias("experiment_opportunities"),
    )
    sums = [F.sum(c).alias(c) for c in ("deals_won", "_lost", "booked_acv", "experiment_opportunities")]
    bookings = _with_portfolio(closed).groupBy("_start", "contract_tier").agg(*sums)

    quarters = one_row.select(F.inline("_quarters")).select("_start", F.col("_day").alias("as_of_date"))
    per_tier = account_mrr_in_periods(deals, quarters, 12, ["contract_tier"]).withColumnRenamed("now_live", "live")
    per_account = _with_portfolio(per_tier).groupBy("_start", "contract_tier", "account_id").agg(*[F.sum(c).alias(c) for c in ("now", "prior", "live")])
    now, prior = F.col("now"), F.col("prior")
    paid = prior > 0
    revenue = per_account.groupBy("_start", "contract_tier").agg(
        F.sum(now).alias("active_mrr"),
        F.count_if(F.col("live") > 0).alias("active_customers"),
        ratio(F.sum(F.when(paid, now)), F.sum(F.when(paid, prior))).alias("nrr"),
        ratio(F.sum(F.when(paid, F.least(now, prior))), F.sum(F.when(paid, prior))).alias("grr"),
        ratio(F.count_if(paid & (now > 0)), F.count_if(paid)).alias("logo_retention"),
    )

    tiers = _with_portfolio(closed.select("contract_tier")).distinct()
    grid = tiers.crossJoin(F.broadcast(one_row)).select("contract_tier", F.inline("_quarters"))
    keys = ["_start", "contract_tier"]
    rows = join_null_safe(join_null_safe(grid, bookings, keys), revenue, keys)

    def filled(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return rows.select(
        F.concat(F.lit("Q"), F.quarter("_start"), F.lit(" "), F.year("_start")).alias("quarter"),
        "contract_tier",
        F.col("_day").alias("as_of_date"),
        filled("deals_won", "bigint"),
        filled("booked_acv", "decimal(24,2)"),
        ratio(F.col("deals_won"), F.col("deals_won") + F.col("_lost")).alias("win_rate"),
        filled("experiment_opportunities", "bigint"),
        filled("active_mrr", "decimal(24,2)"),
        filled("active_customers", "bigint"),
        "nrr",
        "grr",
        "logo_retention",
    )


# Headline -----------------------------------------------------------------------------------------


def executive_kpis(deals: DataFrame, usage: DataFrame) -> DataFrame:
    """One row: booked value, unit margin, active MRR, NRR, weighted forecast, won deals, seats."""
    won = F.col("deal_stage") == F.lit(WON)
    is_open = F.col("deal_stage") == F.lit(OPEN)
    book = deals.agg(
        money(F.coalesce(F.sum(F.when(won, F.col("realized_price"))), F.lit(0))).alias("booked_acv"),
        money(F.coalesce(F.sum(F.when(won, F.col("unit_cost"))), F.lit(0))).alias("_cost"),
        F.count_if(won).alias("deals_won"),
        F.coalesce(F.sum(F.when(won, F.col("contracted_seats").cast("bigint"))), F.lit(0)).cast("bigint").alias("contracted_seats"),
        F.coalesce(F.sum(F.when(is_open, F.col("realized_price") * F.col("win_probability"))), F.lit(0))
        .cast("decimal(30,6)")
        .alias("weighted_pipeline"),
    )
    per_account = account_mrr_points(deals, reporting_dates(usage, 12), {"now": "d", "prior": "b"})
    mrr = per_account.agg(
        money(F.coalesce(F.sum("now"), F.lit(0))).alias("active_mrr"),
        ratio(F.sum(F.when(F.col("prior") > 0, F.col("now"))), F.sum(F.when(F.col("prior") > 0, F.col("prior")))).alias(
            "net_revenue_retention"
        ),
    )
    acv = F.col("booked_acv")
    return book.crossJoin(mrr).select(
        "booked_acv",
        F.coalesce(ratio(acv - F.col("_cost"), acv), F.lit(0.0)).alias("realized_unit_margin"),
        "active_mrr",
        "net_revenue_retention",
        "weighted_pipeline",
        F.col("deals_won").cast("bigint").alias("deals_won"),
        "contracted_seats",
    )


KPI_NAMES = (
    "booked_acv",
    "realized_unit_margin",
    "active_mrr",
    "net_revenue_retention",
    "weighted_pipeline",
    "deals_won",
    "contracted_seats",
)


def check_kpis(kpis: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compare headline KPIs with expected values: tolerance 0.0005 below 10, else 1; NULL fails."""
    stack = F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("actual")) for k in KPI_NAMES])
    actual = kpis.select(F.inline(stack))
    out = checkpoints.join(actual, "kpi", "left")
    allowed = F.when(F.col("expected") < 10, F.lit(0.0005)).otherwise(F.lit(1.0))
    return out.select(
        "kpi",
        "expected",
        "actual",
        allowed.alias("allowed"),
        F.coalesce(F.col("actual").isNotNull() & (F.abs(F.col("actual") - F.col("expected")) <= allowed), F.lit(False)).alias(
            "passed"
        ),
    )
