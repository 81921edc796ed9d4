"""Plan properties: no Python in any query, pruned scans, single-pass suites."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from bazaar.operators import quality as QO
from bazaar.operators.models import build_report_models
from bazaar.operators.staging import stage_orders
from bazaar.plans import queries as Q


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


READ_ONLY = [f for name, f in inspect.getmembers(Q, inspect.isfunction)
             if f.__module__ == Q.__name__ and not name.startswith("_")
             and list(inspect.signature(f).parameters)[:2] == ["spark", "source"]
             and name not in {"raw_tables", "report_models", "current_models", "inventory_tables", "freshness_sources",
                              "register_views", "run_sql", "adhoc_sql", "table_columns"}]


@pytest.mark.parametrize("query", READ_ONLY, ids=[f.__name__ for f in READ_ONLY])
def test_no_python_evaluation_in_any_query(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_suite_without_uniqueness_scans_the_table_once(spark, data_dir):
    raw = Q.raw_tables(spark, f"{data_dir}/sf0.001")["shop_orders"]
    results = QO.validate(raw, [QO.expect_not_null("order_id"), QO.expect_in_set("order_status", ["a"]),
                                QO.expect_row_count_between(1, 10)])
    assert _plan(results).count("FileScan parquet") == 1


def test_counters_read_only_the_columns_they_use(spark, data_dir):
    raw = Q.raw_tables(spark, f"{data_dir}/sf0.001")["shop_orders"]
    from pyspark.sql import functions as F
    plan = _plan(raw.agg(F.count_if(F.col("order_status").isNull())))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "order_status" in scan and "customer_id" not in scan


def test_unused_tables_are_not_scanned(spark, data_dir):
    spark.conf.set(Q.REPORT_SOURCE_SETTING, "raw")
    plan = _plan(Q.revenue_trend(spark, f"{data_dir}/sf0.001"))
    spark.conf.unset(Q.REPORT_SOURCE_SETTING)
    assert "shop_orders.parquet" in plan
    assert "products.parquet" not in plan and "shop_customers.parquet" not in plan


def test_wide_order_rows_move_once_after_staging(spark, data_dir):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            build_report_models(Q.raw_tables(spark, f"{data_dir}/sf0.001")).rpt_orders.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", out.getvalue())
    assert sum("estimated_delivery_at#" in columns for columns in moved) == 1


def test_staging_moves_each_key_once(spark, data_dir):
    orders = stage_orders(Q.raw_tables(spark, f"{data_dir}/sf0.001")["shop_orders"])
    compared = re.search(r"partial_max\(struct\((.*?)\)\)", _plan(orders)).group(1)
    assert "order_status" in compared and "order_id" not in compared
