"""Jobs that write: exact round trips, counts that add up, and reruns that change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from meterline.sources.catalogue import publish
from meterline.sources.rulebook import tier_entitlements
from meterline.sources.tables import  read_csv

LOCATION = "odd"


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_csv_import_stops_at_a_record_that_does_not_fit(spark, scratch):
    spark.createDataFrame([("1", "x"), ("many", "y")], "account_id string, region string").write.csv(f"{scratch}/bad", header=True)
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        read_csv(spark, f"{scratch}/bad", T.StructType.fromDDL("account_id long, region string")).collect()


def _known_rows(spark, name):
    """The row count that the planner has for a table of the catalogue."""
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    return int(facts["Statistics"].split(", ")[1].split()[0])


def test_a_table_that_owns_its_files_is_not_replaced(spark, scratch):
    spark.range(3).createOrReplaceTempView("standing_view")
    spark.range(3).write.parquet(f"{scratch}/t")
    with pytest.raises(ValueError, match="standing_view"):
        publish(spark, "standing_view", f"{scratch}/t")
    spark.catalog.dropTempView("standing_view")
