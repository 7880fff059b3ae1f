"""Recurring revenue rebuilt from contract windows.

MRR is never stored. A won contract is live on day d when
start <= d < end, and its MRR is its annual value / 12 rounded to cents.

Two building blocks:

* ``account_mrr_points``: each account's MRR on a few chosen days, in one
  aggregate per account (partial aggregation absorbs an account with a huge
  number of deals).
* ``month_deltas``: the month-end series without a range join. A contract is live
  at the month end of every month from its start month up to the month before
  its end month (the end is exclusive, and a month end precedes any later start).
  So it adds +mrr in its start month and -mrr in its end month; a running sum per
  account in month order is the MRR at each month end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.columns import OPEN, WON, deal_mrr, live_at, money, month_start


def latest_usage_date(usage: DataFrame) -> DataFrame:
    """One row: as_of_date = the latest usage snapshot date, never the wall clock."""
    return usage.agg(F.max("recorded_date").alias("as_of_date"))


def reporting_dates(usage: DataFrame, months_back: int | None = None) -> DataFrame:
    """One row with the reporting date ``d``, the prior month end ``p`` and optionally ``b``, months back."""
    d = F.col("as_of_date")
    cols = [d.alias("d"), F.last_day(F.add_months(d, -1)).alias("p")]
    if months_back is not None:
        cols.append(F.last_day(F.add_months(d, -months_back)).alias("b"))
    return latest_usage_date(usage).select(*cols)


def account_mrr_points(deals: DataFrame, dates: DataFrame, points: dict[str, str], keys: list[str] | None = None) -> DataFrame:
    """Per account, and per deal attribute named in ``keys``: MRR of the deals live on each named day, and how many deals are live.

    ``dates`` is a one-row frame; ``points`` maps an output name to one of its columns.
    """
    with_dates = deals.crossJoin(F.broadcast(dates))
    m = deal_mrr()
    aggs: list[Column] = []
    for name, c in points.items():
        live = live_at(F.col(c))
        aggs.append(F.coalesce(F.sum(F.when(live, m)), F.lit(0)).cast("decimal(24,2)").alias(name))
        aggs.append(F.count_if(live).alias(f"{name}_live"))
    return with_dates.groupBy("account_id", *(keys or [])).agg(*aggs)


def account_mrr_in_periods(deals: DataFrame, periods: DataFrame, months_back: int, keys: list[str] | None = None) -> DataFrame:
    """Per period, account and deal attribute in ``keys``: MRR on the period's ``as_of_date`` (``now``), ``months_back`` earlier (``prior``), and ``now_live``.

    ``periods`` has one row per period, so at most one per month. A deal adds a row for each period
    in which one of the two days falls into its contract; rows are summed per account before anything is joined.
    """
    names = [c for c in periods.columns if c != "as_of_date"]
    then = F.last_day(F.add_months("as_of_date", -months_back)).alias("_then")
    listed = periods.agg(F.collect_list(F.struct(*periods.columns, then)).alias("_periods"))

    def live(day: Column) -> Column:
        return (F.col("contract_start_date") <= day) & (F.col("contract_end_date") > day)

    either = F.filter("_periods", lambda q: live(q["as_of_date"]) | live(q["_then"]))
    rows = deals.where(F.col("deal_stage") == F.lit(WON)).crossJoin(F.broadcast(listed)).withColumn("_period", F.explode(either))
    now, prior = live(F.col("_period.as_of_date")), live(F.col("_period._then"))
    m = deal_mrr()
    return rows.groupBy(*[F.col(f"_period.{c}").alias(c) for c in names], "account_id", *(keys or [])).agg(
        F.coalesce(F.sum(F.when(now, m)), F.lit(0)).cast("decimal(24,2)").alias("now"),
        F.count_if(now).alias("now_live"),
        F.coalesce(F.sum(F.when(prior, m)), F.lit(0)).cast("decimal(24,2)").alias("prior"),
    )


def month_deltas(deals: DataFrame, keys: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """Per account (or finer ``keys``) and month: change of MRR and of the live-deal count at that month's end."""
    won = deals.where(
        (F.col("deal_stage") == F.lit(WON))
        & F.col("contract_start_date").isNotNull()
        & F.col("contract_end_date").isNotNull()
    )
    s = month_start("contract_start_date")
    e = month_start("contract_end_date")
    m = deal_mrr()
    events = won.where(e > s).select(
        *keys,
        F.inline(
            F.array(
                F.struct(s.alias("month"), m.alias("delta"), F.lit(1).alias("live_delta")),
                F.struct(e.alias("month"), (-m).alias("delta"), F.lit(-1).alias("live_delta")),
            )
        ),
    )
    return events.groupBy(*keys, "month").agg(
        F.sum("delta").cast("decimal(24,2)").alias("delta"),
        F.sum("live_delta").cast("bigint").alias("live_delta"),
    )


def mrr_on_months(months: DataFrame, deltas: DataFrame, keys: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """MRR and live-deal count of each (account_id or finer ``keys``, month) row of ``months``.

    Other columns of ``months`` are carried through. The running sum runs over the
    account's delta months and requested months only, so a window partition holds
    one row per month of one account.
    """
    extra = [c for c in months.columns if c not in (*keys, "month")]
    wanted = months.withColumn("_wanted", F.lit(True))
    moves = deltas.select(*keys, "month", "delta", "live_delta", F.lit(False).alias("_wanted"))
    # Hash-partitioning on the account alone serves both the aggregate and the
    # running-sum window, so the rows are shuffled once.
    merged = (
        wanted.unionByName(moves, allowMissingColumns=True)
        .repartition("account_id")
        .groupBy(*keys, "month")
        .agg(
            F.coalesce(F.sum("delta"), F.lit(0)).cast("decimal(24,2)").alias("delta"),
            F.coalesce(F.sum("live_delta"), F.lit(0)).cast("bigint").alias("live_delta"),
            F.max("_wanted").alias("_wanted"),
            *[F.max(c).alias(c) for c in extra],
        )
    )
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = merged.withColumns(
        {
            "mrr": F.sum("delta").over(w).cast("decimal(24,2)"),
            "live_deals": F.sum("live_delta").over(w).cast("bigint"),
        }
    )
    return running.where("_wanted").select(*keys, "month", *extra, "mrr", "live_deals")


def account_history(deals: DataFrame) -> DataFrame:
    """Every account's tier, seats and MRR as dated rows: one per unbroken run of days on which all three stay the same.

    The tier is that of the contract that started last. Contracts are first summed per account, start and end, so what is
    compared day by day within an account is bounded by the calendar and not by its number of deals.
    """
    covering = deals.where((F.col("deal_stage") == F.lit(WON)) & (F.col("contract_start_date") < F.col("contract_end_date")))
    terms = covering.groupBy("account_id", F.col("contract_start_date").alias("s"), F.col("contract_end_date").alias("e")).agg(
        F.sum(F.col("contracted_seats").cast("bigint")).alias("seats"),
        F.sum(deal_mrr()).cast("decimal(24,2)").alias("mrr"),
        F.max(F.struct("close_date", "transaction_id", "contract_tier")).alias("top"),
    )
    listed = terms.groupBy("account_id").agg(F.collect_list(F.struct("s", "top", "e", "seats", "mrr")).alias("_terms"))
    on_day = listed.selectExpr("account_id", "_terms", "explode(array_distinct(concat(_terms.s, _terms.e))) AS valid_from").selectExpr(
        "account_id", "valid_from", "filter(_terms, t -> t.s <= valid_from AND t.e > valid_from) AS _now"
    )
    state = on_day.selectExpr(
        "account_id",
        "valid_from",
        """CASE WHEN size(_now) > 0 THEN struct(
               array_max(_now).top.contract_tier AS contract_tier,
               aggregate(_now, 0L, (a, t) -> a + coalesce(t.seats, 0L)) AS contracted_seats,
               aggregate(_now, CAST(0 AS DECIMAL(24,2)), (a, t) -> CAST(a + coalesce(t.mrr, 0) AS DECIMAL(24,2))) AS mrr) END AS _state""",
    )
    days = Window.partitionBy("account_id").orderBy("valid_from")
    changes = state.withColumn("_before", F.lag("_state").over(days)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    runs = changes.withColumn("valid_to", F.lead("valid_from").over(days)).where("_state IS NOT NULL")
    return runs.select("account_id", "valid_from", "valid_to", "_state.*")


def mrr_projection(deals: DataFrame, usage: DataFrame, risks: DataFrame) -> DataFrame:
    """Recurring revenue at each of the next twelve month ends: running contracts, expected renewals and the weighted open pipeline.

    ``risks`` holds the ``renewal_risk`` of contracts by ``transaction_id``. Contracts that end without one are shown apart and
    not projected. Open renewals and upgrades would count a running contract twice, so they are left out of the pipeline.
    """
    ends = latest_usage_date(usage).selectExpr("as_of_date", "transform(sequence(1, 12), k -> last_day(add_months(as_of_date, k))) AS _ends")
    dated = deals.withColumn("_mrr", deal_mrr()).crossJoin(F.broadcast(ends))

    def by_month(rows: DataFrame, holds: str, *sums: Column) -> DataFrame:
        return rows.withColumn("month_end", F.explode(F.expr(f"filter(_ends, e -> {holds})"))).groupBy("month_end").agg(*sums)

    running = by_month(dated.where(F.col("deal_stage") == F.lit(WON)), "contract_start_date <= e AND contract_end_date > e", F.sum("_mrr").alias("_contracted"))
    live = dated.where(live_at(F.col("as_of_date"))).select("transaction_id", "contract_end_date", "_mrr", "_ends")
    renewing = by_month(
        live.join(risks.select("transaction_id", "renewal_risk"), "transaction_id", "left"),
        "contract_end_date <= e",
        F.sum(F.col("_mrr").cast("double") * (1 - F.col("renewal_risk"))).alias("_renewal"),
        F.sum(F.when(F.col("renewal_risk").isNull(), F.col("_mrr"))).alias("_unscored"),
    )
    replaces = F.coalesce(F.lower("deal_type").isin("renewal", "upgrade"), F.lit(False))
    pipeline = by_month(
        dated.where((F.col("deal_stage") == F.lit(OPEN)) & ~replaces),
        "close_date <= e AND add_months(close_date, contract_term_months) > e",
        F.sum((F.col("_mrr") * F.col("win_probability")).cast("double")).alias("_pipeline"),
    )
    months = ends.select(F.explode("_ends").alias("month_end"))
    for part in (running, renewing, pipeline):
        months = months.join(part, "month_end", "left")
    zero = F.lit(0)
    rows = months.select(
        "month_end",
        money(F.coalesce("_contracted", zero)).alias("contracted_mrr"),
        F.coalesce("_renewal", zero).cast("double").alias("renewal_mrr"),
        money(F.coalesce("_unscored", zero)).alias("unscored_mrr"),
        F.coalesce("_pipeline", zero).cast("double").alias("pipeline_mrr"),
    )
    return rows.withColumn("projected_mrr", F.col("contracted_mrr").cast("double") + F.col("renewal_mrr") + F.col("pipeline_mrr"))
