"""Declared schemas and typed readers for the raw business tables.

Every table is read with an explicit schema, so nothing is inferred and a file
whose columns drift from the declaration fails loudly at scan time. Timestamps
are stored without a zone and are read as UTC instants.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("employee_count", T.IntegerType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("current_tier", T.StringType()),
        T.StructField("account_status", T.StringType()),
        T.StructField("churn_date", T.DateType()),
    ]
)

DEALS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("deal_id", T.StringType()),
        T.StructField("contract_tier", T.StringType()),
        T.StructField("deal_type", T.StringType()),
        T.StructField("deal_stage", T.StringType()),
        T.StructField("pricing_variant", T.StringType()),
        T.StructField("contracted_seats", T.IntegerType()),
        T.StructField("list_price", T.DecimalType(14, 2)),
        T.StructField("realized_price", T.DecimalType(14, 2)),
        T.StructField("unit_cost", T.DecimalType(14, 2)),
        T.StructField("win_probability", T.DecimalType(5, 4)),
        T.StructField("contract_term_months", T.ShortType()),
        T.StructField("contract_start_date", T.DateType()),
        T.StructField("contract_end_date", T.DateType()),
        T.StructField("close_date", T.DateType()),
    ]
)

USAGE = T.StructType(
    [
        T.StructField("metric_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("recorded_date", T.DateType()),
        T.StructField("active_seats", T.IntegerType()),
        T.StructField("api_calls_count", T.LongType()),
        T.StructField("storage_gb", T.DecimalType(12, 2)),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DEAL_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("deal_id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("crm_stage", T.StringType()),
        T.StructField("deal_type", T.StringType()),
        T.StructField("contract_tier", T.StringType()),
        T.StructField("pricing_variant", T.StringType()),
        T.StructField("contracted_seats", T.IntegerType()),
        T.StructField("list_price", T.DecimalType(14, 2)),
        T.StructField("realized_price", T.DecimalType(14, 2)),
        T.StructField("unit_cost", T.DecimalType(14, 2)),
        T.StructField("win_probability", T.DecimalType(5, 4)),
        T.StructField("contract_term_months", T.ShortType()),
        T.StructField("contract_start_date", T.DateType()),
        T.StructField("contract_end_date", T.DateType()),
        T.StructField("close_date", T.DateType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("deal_notes", T.StringType()),
    ]
)

DELETION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

DEAL_REMOVALS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("deal_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

RULEBOOK = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("effective_from", T.DateType()),
        T.StructField("doc", T.StringType()),
    ]
)

STAGE_MAP = T.StructType(
    [
        T.StructField("crm_stage", T.StringType()),
        T.StructField("deal_stage", T.StringType()),
    ]
)

KPI_CHECKPOINTS = T.StructType(
    [
        T.StructField("kpi", T.StringType()),
        T.StructField("expected", T.DoubleType()),
        T.StructField("as_of_date", T.DateType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "deals": DEALS,
    "usage_snapshots": USAGE,
    "deal_changes": DEAL_CHANGES,
    "deletion_requests": DELETION_REQUESTS,
    "deal_removals": DEAL_REMOVALS,
    "rulebook": RULEBOOK,
    "stage_map": STAGE_MAP,
    "kpi_checkpoints": KPI_CHECKPOINTS,
}

DEAL_COLUMNS = [f.name for f in DEALS.fields]
USAGE_COLUMNS = [f.name for f in USAGE.fields]
ACCOUNT_COLUMNS = [f.name for f in ACCOUNTS.fields]


def file_schema(schema: T.StructType) -> T.StructType:
    """The on-disk form of a declared schema: zone-less timestamps."""
    return T.StructType(
        [
            T.StructField(f.name, T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
            for f in schema.fields
        ]
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project a frame read with ``file_schema`` onto the declared schema.

    Only zone-less timestamps differ between the two, so only they are cast.
    """
    casts = {f.name: F.col(f.name).cast("timestamp") for f in schema.fields if isinstance(f.dataType, T.TimestampType)}
    return df.withColumns(casts) if casts else df


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Typed scan of one table stored as Parquet under ``location``."""
    schema = SCHEMAS[name]
    return conform(spark.read.schema(file_schema(schema)).parquet(table_path(location, name)), schema)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed scan of a CSV folder with a header line; empty text is NULL.

    A record that doesn't fit the declared columns and types stops the job that reads it.
    """
    rows = spark.read.schema(schema).csv(
        path, header=True, enforceSchema=False, mode="FAILFAST", multiLine=True, encoding="UTF-8", dateFormat="yyyy-MM-dd", quote='"', escape='"'
    )
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == T.StringType() else F.col(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the raw tables of one location; nothing is scanned until used.

    Each table's reader is built once per instance, so a job that uses a table in
    several branches plans one scan definition for it.
    """

    spark: SparkSession
    location: str
    _readers: dict = field(default_factory=dict, compare=False, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            readers = self.__dict__["_readers"]
            if name not in readers:
                readers[name] = read_table(self.spark, self.location, name)
            return readers[name]
        raise AttributeError(name)


def read_tables(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)


def stream_table(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream with its declared schema.

    A table stored as a folder of Parquet files is streamed as that folder; a table
    stored as one file is streamed from its parent folder, filtered to that file name.
    """
    schema = SCHEMAS[name]
    path = table_path(location, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
    reader = spark.readStream.schema(file_schema(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(path) if is_dir else reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)
    return conform(stream, schema)
