"""Ledger and master-data preparation: derived economics, defaults, keys, calendar, erasure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import distinct_accounts
from meterline.operators import ordering
from meterline.sources.rulebook import latest_document
from meterline.sources.tables import ACCOUNT_COLUMNS

CALENDAR_END = "2027-12-31"


def _scaled(value: Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` places; NULL if it does not fit the declared type."""
    return F.round(value, scale).try_cast(f"decimal({precision},{scale})")


def economics_columns() -> dict[str, Column]:
    lst, real, cost, seats = F.col("list_price"), F.col("realized_price"), F.col("unit_cost"), F.col("contracted_seats")

    def nz(c: Column) -> Column:
        return F.when(c != 0, c)

    return {
        "discount_pct": _scaled((lst - real) / nz(lst), 9, 6),
        "gross_margin": _scaled(real - cost, 14, 2),
        "gross_margin_pct": _scaled((real - cost) / nz(real), 9, 6),
        "realized_price_per_seat": _scaled(real / nz(seats), 14, 4),
        "list_price_per_seat": _scaled(lst / nz(seats), 14, 4),
        "mrr": _scaled(real / F.lit(12), 14, 2),
    }


def with_economics(deals: DataFrame) -> DataFrame:
    """The ledger with its six derived columns, computed for every row whatever its stage or validity."""
    return deals.withColumns(economics_columns())


def deal_economics(deals: DataFrame) -> DataFrame:
    return with_economics(deals).select("transaction_id", *economics_columns().keys())


def apply_defaults(accounts: DataFrame) -> DataFrame:
    """Distinct master rows with a missing status read as active."""
    return accounts.distinct().withColumn("account_status", F.coalesce(F.col("account_status"), F.lit("active"))).select(
        *ACCOUNT_COLUMNS
    )


def account_entitlements(accounts: DataFrame, tiers: DataFrame) -> DataFrame:
    card = F.broadcast(
        tiers.select(
            F.col("contract_tier").alias("current_tier"), "included_seats", "included_api_calls", "included_storage_gb"
        )
    )
    return (
        distinct_accounts(accounts)
        .select("account_id", "current_tier")
        .join(card, "current_tier", "left")
        .select("account_id", "current_tier", "included_seats", "included_api_calls", "included_storage_gb")
    )


def date_dimension(rulebook: DataFrame, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from the rulebook's data window start to ``end``, with month, quarter and year labels."""
    start = F.to_date(F.get_json_object(F.col("doc"), "$.calendar.data_window_start"))
    days = latest_document(rulebook).select(
        F.explode(F.sequence(start, F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    d = F.col("date_key")
    return days.select(
        d.cast("date").alias("date_key"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.month(d).cast("smallint").alias("month_number"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        F.date_format(d, "MMM").alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d), F.lit(" "), F.year(d)).alias("quarter_label"),
        F.year(d).cast("smallint").alias("year_number"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (d == F.last_day(d)).alias("is_month_end"),
    )


def assign_keys(deals: DataFrame) -> DataFrame:
    """Sequential load-order ids and per-close-year deal references.

    load_seq is the position in (close_date, account_id, transaction_id); the number
    within a close year is that position minus the year's start position, so no
    window is partitioned by year (a year can hold a third of all rows).
    """
    order = [F.col("close_date").asc_nulls_first(), F.col("account_id").asc_nulls_first(), F.col("transaction_id").asc_nulls_first()]
    keyed = deals.select("transaction_id", "account_id", "close_date", F.year("close_date").alias("_year"))
    seq = ordering.positions(keyed, order, row_number="load_seq").withColumn("_number", F.col("load_seq"))
    seq = ordering.from_group_start(seq, ["_year"], "_number")
    return seq.select(
        "transaction_id",
        "load_seq",
        F.concat(F.lit("DL-"), F.col("_year").cast("string"), F.lit("-"), F.format_string("%06d", F.col("_number"))).alias("deal_ref"),
    )


def insert_missing(target: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """``target`` plus the rows whose key it does not hold yet; existing rows are never touched."""
    fresh = rows.join(target.select(*key).distinct(), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def erase_accounts(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """The tables without the requested accounts; every other row, repeats included, stays."""
    erased = requests.select("account_id").distinct()
    return {name: df.join(erased, "account_id", "left_anti") for name, df in tables.items()}


def erasure_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows before, removed and after per table, counted in one aggregate per table."""
    parts = []
    for name in before:
        b = before[name].agg(F.count(F.lit(1)).alias("rows_before"))
        a = after[name].agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(
            b.crossJoin(a).select(
                F.lit(name).alias("table_name"),
                "rows_before",
                (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
                "rows_after",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Type, rows, NULLs and distinct values of every column of one table."""
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.struct(F.count(c).alias("filled"), F.count_distinct(c).alias("distinct_values")).alias(f"_{c}") for c in df.columns],
    )
    columns = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("rows").alias("row_count"),
            (F.col("rows") - F.col(f"_{f.name}.filled")).alias("nulls"),
            F.col(f"_{f.name}.distinct_values").alias("distinct_values"),
        )
        for f in df.schema.fields
    ]
    return counts.select(F.inline(F.array(*columns)))


def dataset_profile(accounts: DataFrame, deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Row counts per table, distinct and churned accounts, and ledger rows per stage."""
    acc = accounts.agg(
        F.count(F.lit(1)).alias("rows.accounts"),
        F.count_distinct("account_id").alias("accounts.distinct"),
        F.count_distinct(F.when(F.col("account_status") == "churned", F.col("account_id"))).alias("accounts.churned"),
    )
    metrics = acc.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(k).alias("metric"), F.col(f"`{k}`").cast("bigint").alias("value")) for k in acc.columns]
            )
        )
    )
    rows = deals.agg(F.count(F.lit(1)).alias("value")).select(F.lit("rows.deals").alias("metric"), "value")
    use = usage.agg(F.count(F.lit(1)).alias("value")).select(F.lit("rows.usage_snapshots").alias("metric"), "value")
    stages = deals.groupBy("deal_stage").agg(F.count(F.lit(1)).alias("value")).select(
        F.concat(F.lit("deals.stage."), F.col("deal_stage")).alias("metric"), "value"
    )
    return metrics.unionByName(rows).unionByName(use).unionByName(stages)


def trim_usage_after_churn(current: DataFrame, accounts: DataFrame) -> DataFrame:
    churn = distinct_accounts(accounts).select("account_id", "churn_date")
    kept = current.join(churn, "account_id", "left").where(
        F.col("churn_date").isNull() | (F.col("recorded_date") <= F.col("churn_date"))
    )
    return kept.select("metric_id", "account_id", "recorded_date", "active_seats", "api_calls_count", "storage_gb")
