"""Damaged and changed tables, refused writes, time zones, and a gate that holds back a whole build."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from bazaar.plans import jobs
from bazaar.plans import queries as Q
from bazaar.schemas import RAW_SCHEMAS
from bazaar.sources.published import read_published
from bazaar.sources.tables import MissingColumns


@pytest.fixture()
def landed(spark, data_dir, scratch_dir) -> str:
    """A small copy of the landed tables that a test may change."""
    raw = Q.raw_tables(spark, f"{data_dir}/sf0.001")
    for name in RAW_SCHEMAS:
        raw[name].limit(50).coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def _replace_with_noise(folder: str, name: str) -> str:
    """The landed folder with one table that no reader understands."""
    fresh = pathlib.Path(folder) / "damaged"
    fresh.mkdir()
    for table in RAW_SCHEMAS:
        target = fresh / f"{table}.parquet"
        if table == name:
            target.write_bytes(b"not a table")  # made up for the test
        else:
            target.symlink_to(pathlib.Path(folder) / f"{table}.parquet")
    return str(fresh)


def test_an_unreadable_table_counts_zero_and_keeps_its_row(spark, landed):
    folder = _replace_with_noise(landed, "sellers")
    counts = {r["table_name"]: r["row_count"] for r in Q.table_row_counts(spark, folder).collect()}
    assert counts["sellers"] == 0 and counts["products"] == 50 and len(counts) == len(RAW_SCHEMAS)
    assert "sellers" not in {r["table_name"] for r in Q.table_columns(spark, folder).collect()}


def test_a_renamed_column_is_an_error_and_is_listed_as_it_is(spark, landed):
    raw = spark.read.parquet(f"{landed}/sellers.parquet")
    raw.withColumnRenamed("seller_city", "town").withColumn("extra", F.lit(1)).write.parquet(f"{landed}/new/sellers.parquet")
    with pytest.raises(MissingColumns, match="seller_city"):
        Q.stage_sellers(spark, f"{landed}/new")
    listed = [r["column_name"] for r in Q.table_columns(spark, f"{landed}/new").collect()]
    assert "town" in listed and "extra" in listed and "seller_city" not in listed


def test_adhoc_sql_refuses_hidden_writes_and_accepts_signs_in_text(spark, landed):
    spark.sql("CREATE TABLE IF NOT EXISTS written_by_sql (a INT) USING parquet")
    with pytest.raises(ValueError):
        Q.run_sql(spark, landed, "WITH x AS (SELECT 1 AS a) INSERT INTO written_by_sql SELECT a FROM x")
    assert spark.table("written_by_sql").count() == 0
    assert Q.run_sql(spark, landed, "SELECT 'a;b' AS t -- a remark").first()["t"] == "a;b"
    assert Q.run_sql(spark, landed, "SELECT count(*) AS n FROM stg_demo_orders").first()["n"] > 0


def test_age_does_not_depend_on_the_session_time_zone(spark, landed):
    found = []
    for zone in ("UTC", "America/Sao_Paulo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(sorted(map(tuple, Q.freshness_check(spark, landed, dt.datetime(2025, 1, 1, 6)).collect())))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and found[0]


def test_a_failed_gate_publishes_no_table_of_the_build(spark, landed):
    spark.read.parquet(f"{landed}/shop_orders.parquet").limit(0).write.parquet(f"{landed}/none/shop_orders.parquet")
    for name in RAW_SCHEMAS:
        if name != "shop_orders":
            (pathlib.Path(landed) / "none" / f"{name}.parquet").symlink_to(pathlib.Path(landed) / f"{name}.parquet")
    target = f"{landed}/target"
    row = jobs.report_publish_gated(spark, f"{landed}/none", target).first()
    assert not row["published"]
    assert read_published(spark, target, "dim_customers") is None
    assert read_published(spark, target, "rpt_orders_checks").count() == 13
    log = spark.read.parquet(f"{target}/run_log").first()
    assert (log["status"], log["rows_processed"]) == ("failed", 0)
