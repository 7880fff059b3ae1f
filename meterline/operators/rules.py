"""Deterministic business rules over the customer master and the ledger.

Experiment design (matched-pair arms, enrolment, what-if repricing), renewal
review selection, segment fit, account state derived from contracts, and
co-terming of add-ons with their parent contract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.columns import WON, distinct_accounts, month_number, spread_join
from meterline.operators import ordering
from meterline.sources.rulebook import Rules

ARMS = ("control", "test")


def matched_pair_assignment(accounts: DataFrame, deals: DataFrame, seed: int = 17) -> DataFrame:
    """One twin of each pair to each arm, within blocks of tier and signup month, neighbours by seats.

    Positions inside a block come from global positions minus the block's start, so a
    large block never lands in a single task. Which twin is control is a seeded hash of
    the block and pair number: repeatable, and independent of the row order.
    """
    first_won = (
        deals.where(F.col("deal_stage") == F.lit(WON))
        .groupBy("account_id")
        .agg(F.min_by(F.col("contracted_seats"), F.struct("close_date", "transaction_id")).alias("_seats"))
    )
    acc = distinct_accounts(accounts).select(
        "account_id",
        F.concat(F.col("current_tier"), F.date_format("signup_date", "yyyy-MM")).alias("block"),
    )
    base = acc.join(first_won, "account_id", "left").withColumn("seats", F.coalesce(F.col("_seats").cast("bigint"), F.lit(0)))
    pos = ordering.row_number_within(base, ["block"], [F.col("seats").asc(), F.col("account_id").asc()], "_pos")
    pair_no = ((F.col("_pos") + 1) / 2).cast("int")
    pos = pos.withColumn("pair_no", pair_no)
    size = Window.partitionBy("block", "pair_no")
    flip = (F.abs(F.xxhash64(F.col("block"), F.col("pair_no"), F.lit(seed))) % 2).cast("int")
    first_in_pair = (F.col("_pos") % 2) == 1
    arm = F.when(F.count(F.lit(1)).over(size) == 1, F.lit("control")).when(
        first_in_pair == (flip == 0), F.lit("control")
    ).otherwise(F.lit("test"))
    return pos.select("account_id", "block", "pair_no", "seats", arm.alias("arm"))


def account_arms(deals: DataFrame) -> DataFrame:
    """The one arm an account's ledger rows carry; accounts with none or both have no arm."""
    arms = deals.where(F.col("pricing_variant").isin(*ARMS)).groupBy("account_id").agg(
        F.min("pricing_variant").alias("_lo"), F.max("pricing_variant").alias("_hi")
    )
    return arms.where(F.col("_lo") == F.col("_hi")).select("account_id", F.col("_lo").alias("arm"))


def enrol_deals(deals: DataFrame, rules: Rules) -> DataFrame:
    eligible = F.col("deal_type").isin(*rules.eligible_deal_types) & F.col("close_date").between(
        F.to_date(F.lit(rules.experiment_start)), F.to_date(F.lit(rules.experiment_end))
    )
    joined = spread_join(deals, account_arms(deals), ["account_id"])
    variant = F.when(eligible & F.col("arm").isNotNull(), F.col("arm")).otherwise(F.lit("not_in_test"))
    return joined.select(
        "transaction_id",
        variant.alias("pricing_variant"),
        (~F.coalesce(variant == F.col("pricing_variant"), F.lit(False))).alias("changed"),
    )


def _cents(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(14,2)")


def reprice_deals(deals: DataFrame, tier_rules: DataFrame) -> DataFrame:
    """Control deals repriced on the test card: demand-adjusted seats, uplifted list, test discount, same cost per seat."""
    card = F.broadcast(
        tier_rules.select(
            "contract_tier",
            "annual_list_price_per_seat",
            "elasticity_coefficient",
            "test_list_uplift_pct",
            "control_discount_pct",
            "test_discount_pct",
            "discount_cap_pct",
        )
    )
    rows = deals.where((F.col("pricing_variant") == "control") & (F.col("contracted_seats") > 0)).join(card, "contract_tier")
    up = F.col("test_list_uplift_pct").cast("decimal(20,10)")
    dp = (F.lit(1) + up) * (F.lit(1) - F.col("test_discount_pct")) / (F.lit(1) - F.col("control_discount_pct")) - F.lit(1)
    demand = F.col("contracted_seats") * (F.lit(1) + F.col("elasticity_coefficient") * dp)
    new_seats = F.greatest(F.round(demand, 0), F.lit(1)).cast("int")
    discount = F.least(F.greatest(F.col("test_discount_pct"), F.lit(0)), F.col("discount_cap_pct"))
    out = rows.withColumn("new_seats", new_seats)
    new_list = F.col("new_seats") * F.col("annual_list_price_per_seat") * (F.lit(1) + F.col("test_list_uplift_pct"))
    return out.select(
        "transaction_id",
        "new_seats",
        _cents(new_list).alias("new_list_price"),
        _cents(new_list * (F.lit(1) - discount)).alias("new_realized_price"),
        _cents(F.col("new_seats") * F.col("unit_cost") / F.col("contracted_seats")).alias("new_unit_cost"),
    )


def quota_select(accounts: DataFrame, tier_rules: DataFrame) -> DataFrame:
    """An exact share of each tier's active accounts: row k is picked when floor(k r) > floor((k-1) r)."""
    rate = F.broadcast(tier_rules.select(F.col("contract_tier").alias("current_tier"), "annual_churn_rate"))
    base = (
        distinct_accounts(accounts)
        .where(F.coalesce(F.col("account_status"), F.lit("active")) == "active")
        .join(rate, "current_tier")
        .select("account_id", "current_tier", "signup_date", "annual_churn_rate")
    )
    numbered = ordering.row_number_within(
        base, ["current_tier"], [F.col("signup_date").asc(), F.col("account_id").asc()], "k"
    )
    r = F.col("annual_churn_rate")
    picked = F.floor(F.col("k") * r) > F.floor((F.col("k") - 1) * r)
    return numbered.where(picked).select("account_id", "current_tier", F.col("k").cast("bigint").alias("k"))


def tier_fit(accounts: DataFrame, tier_rules: DataFrame) -> DataFrame:
    """Per current tier: accounts whose headcount falls outside the tier's employee band."""
    card = tier_rules.select("contract_tier", "tier_rank", "band_min", "band_max")
    own = F.broadcast(card.select(F.col("contract_tier").alias("current_tier"), F.col("tier_rank").alias("_own_rank")))
    bands = F.broadcast(card.select(F.col("contract_tier").alias("band_tier"), F.col("tier_rank").alias("_band_rank"), "band_min", "band_max"))
    acc = distinct_accounts(accounts).select("account_id", "current_tier", "employee_count").join(own, "current_tier")
    fitted = acc.join(
        bands,
        (F.col("employee_count") >= F.col("band_min")) & (F.col("employee_count") <= F.col("band_max")),
        "left",
    )
    mismatched = F.col("band_tier").isNull() | (F.col("band_tier") != F.col("current_tier"))
    agg = fitted.groupBy("current_tier").agg(
        F.count_distinct("account_id").alias("accounts"),
        F.count_distinct(F.when(mismatched, F.col("account_id"))).alias("mismatched"),
        F.count_distinct(F.when(F.col("_band_rank") < F.col("_own_rank"), F.col("account_id"))).alias("below_band"),
        F.count_distinct(F.when(F.col("_band_rank") > F.col("_own_rank"), F.col("account_id"))).alias("above_band"),
    )
    return agg.select(
        "current_tier",
        F.col("accounts").cast("bigint"),
        F.col("mismatched").cast("bigint"),
        (F.col("mismatched").cast("double") / F.col("accounts").cast("double")).alias("mismatch_rate"),
        F.col("below_band").cast("bigint"),
        F.col("above_band").cast("bigint"),
    )


def account_state(deals: DataFrame, accounts: DataFrame, as_of: DataFrame) -> DataFrame:
    """Tier, status and churn date derived from won contracts, compared with the customer master."""
    contracts = deals.where(
        (F.col("deal_stage") == F.lit(WON)) & F.col("contract_start_date").isNotNull() & F.col("contract_end_date").isNotNull()
    )
    derived = contracts.groupBy("account_id").agg(
        F.max_by(F.col("contract_tier"), F.struct("contract_start_date", "close_date", "transaction_id")).alias("derived_tier"),
        F.max("contract_end_date").alias("_last_end"),
    )
    derived = derived.crossJoin(F.broadcast(as_of)).withColumns(
        {
            "derived_status": F.when(F.col("_last_end") <= F.col("as_of_date"), F.lit("churned")).otherwise(F.lit("active")),
            "derived_churn_date": F.when(F.col("_last_end") <= F.col("as_of_date"), F.col("_last_end")),
        }
    )
    master = distinct_accounts(accounts).select(
        "account_id",
        F.col("current_tier").alias("_m_tier"),
        F.coalesce(F.col("account_status"), F.lit("active")).alias("_m_status"),
        F.col("churn_date").alias("_m_churn"),
        F.lit(True).alias("_exists"),
    )
    j = derived.join(master, "account_id", "left")
    matches = (
        F.coalesce(F.col("_exists"), F.lit(False))
        & F.coalesce(F.col("_m_tier") == F.col("derived_tier"), F.lit(False))
        & F.coalesce(F.col("_m_status") == F.col("derived_status"), F.lit(False))
        & F.col("_m_churn").eqNullSafe(F.col("derived_churn_date"))
    )
    return j.select("account_id", "derived_tier", "derived_status", "derived_churn_date", matches.alias("matches_master"))


def coterm_addons(deals: DataFrame) -> DataFrame:
    """Each won expansion aligned with its parent contract: same end, term = calendar months left.

    Among the parents covering the add-on's close date (start <= close < end) the one
    with the latest end, then the highest id, wins. That is the maximum of
    (end, id) over every parent started on or before the close date, provided its
    end is after the close date: a running maximum per account in date order, with
    no pairing of add-ons and parents. The running maximum splits an account with
    very many contracts over several tasks (``ordering.prefix_max_within``).
    """
    won = deals.where(F.col("deal_stage") == F.lit(WON))
    parents = won.where(
        (F.col("deal_type") != "expansion") & F.col("contract_start_date").isNotNull() & F.col("contract_end_date").isNotNull()
    ).select(
        "account_id",
        F.col("contract_start_date").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("contract_end_date").alias("end"), F.col("transaction_id").alias("id")).alias("_parent"),
        F.lit(None).cast("bigint").alias("transaction_id"),
        F.lit(None).cast("date").alias("contract_end_date"),
        F.lit(None).cast("smallint").alias("contract_term_months"),
    )
    addons = won.where((F.col("deal_type") == "expansion") & F.col("close_date").isNotNull()).select(
        "account_id",
        F.col("close_date").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<end:date,id:bigint>").alias("_parent"),
        "transaction_id",
        "contract_end_date",
        "contract_term_months",
    )
    timeline = ordering.prefix_max_within(
        parents.unionByName(addons),
        ["account_id"],
        [F.col("_t").asc(), F.col("_kind").asc(), F.col("transaction_id").asc_nulls_first()],
        "_parent",
        "_best",
    )
    found = timeline.where((F.col("_kind") == 1) & (F.col("_best.end") > F.col("_t")))
    new_end = F.col("_best.end")
    term = F.greatest(month_number(new_end) - month_number("_t"), F.lit(1)).cast("int")
    return found.select(
        "transaction_id",
        F.col("_best.id").alias("parent_transaction_id"),
        new_end.alias("new_end_date"),
        term.alias("new_term_months"),
        (
            ~F.col("contract_end_date").eqNullSafe(new_end)
            | ~F.col("contract_term_months").cast("int").eqNullSafe(term)
        ).alias("changed"),
    )
