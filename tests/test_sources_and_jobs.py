"""Loads, publishing, logs, exports, streaming loads and gated jobs."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaar.plans import jobs, loads
from bazaar.plans import queries as Q
from bazaar.schemas import DEMO_ORDERS, SHOP_CUSTOMERS, SHOP_ORDERS
from bazaar.sources.activity import append_activity
from bazaar.sources.csv_feeds import load_csv, write_feed_csv
from bazaar.sources.published import commit_version, publish, read_published, write_version
from bazaar.streaming import loads as SL


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_csv_load_by_position_with_blank_fields(spark, scratch_dir):
    folder = _write(f"{scratch_dir}/c", "a.csv",
                    'id,unique,zip,city,st\n'
                    'c1,,01001," a ",SP\n'
                    'c2,   ,02002,"say ""hi""",\n')
    rows = {r["customer_id"]: r for r in load_csv(spark, folder, SHOP_CUSTOMERS).collect()}
    assert rows["c1"]["customer_unique_id"] is None and rows["c2"]["customer_unique_id"] is None
    assert rows["c1"]["customer_zip_code_prefix"] == "01001"
    assert rows["c1"]["customer_city"] == " a " and rows["c2"]["customer_city"] == 'say "hi"'
    assert rows["c2"]["customer_state"] is None


@pytest.mark.parametrize("line", [
    "o1,c1,delivered,2023-13-01 10:00:00,,,,",         # bad timestamp
    "o1,c1,delivered,2023-01-01 10:00:00,,,,nope",    # bad timestamp in another column
    "o1,c1,delivered,2023-01-01 03:00:00 PM,,,,",     # wrong format
])
def test_csv_load_fails_on_malformed_values(spark, scratch_dir, line):
    folder = _write(f"{scratch_dir}/o", "a.csv", "h1,h2,h3,h4,h5,h6,h7,h8\n" + line + "\n")
    with pytest.raises(Exception):
        load_csv(spark, folder, SHOP_ORDERS).collect()


def test_csv_load_fails_on_bad_integer_and_over_long_text(spark, scratch_dir):
    demo = _write(f"{scratch_dir}/d", "a.csv", "a,b,c,d,e\nx1,C1,2024-01-01 00:00:00,completed,1.00\n")
    with pytest.raises(Exception):
        load_csv(spark, demo, DEMO_ORDERS).collect()
    folder = _write(f"{scratch_dir}/c", "a.csv", "a,b,c,d,e\nc1,u1,01001,city,SPXXXX\n")
    with pytest.raises(Exception):
        load_csv(spark, folder, SHOP_CUSTOMERS, {"customer_state": 5}).collect()


def test_failed_feed_load_writes_nothing(spark, scratch_dir):
    good = _write(f"{scratch_dir}/good", "a.csv", "a,b,c,d,e\nc1,u1,01001,city,SP\n")
    bad = _write(f"{scratch_dir}/bad", "a.csv", "a,b,c,d,e,f,g\no1,x,p,s,,12.00,abc\n")
    with pytest.raises(Exception):
        loads.load_feeds(spark, {"shop_customers": good, "order_lines": bad}, f"{scratch_dir}/raw")
    assert loads.loaded_rows(spark, f"{scratch_dir}/raw", "shop_customers").count() == 0
    for _ in range(2):  # loads add up
        loads.load_feeds(spark, {"shop_customers": good}, f"{scratch_dir}/raw")
    assert loads.loaded_rows(spark, f"{scratch_dir}/raw", "shop_customers").count() == 2


def test_csv_round_trip_keeps_every_row(spark, data_dir, scratch_dir):
    src = Q.raw_tables(spark, f"{data_dir}/sf0.001")
    landed = {}
    for name in ("shop_orders", "shop_customers", "order_lines"):
        write_feed_csv(src[name].repartition(2), f"{scratch_dir}/landing/{name}")
        landed[name] = f"{scratch_dir}/landing/{name}"
    counts = {r["table_name"]: r["rows_loaded"] for r in
              loads.load_feeds(spark, landed, f"{scratch_dir}/raw").collect()}
    for name in landed:
        loaded = loads.loaded_rows(spark, f"{scratch_dir}/raw", name)
        assert counts[name] == src[name].count()
        assert loaded.exceptAll(src[name]).count() == 0 and src[name].exceptAll(loaded).count() == 0


def test_publish_keeps_previous_version_until_commit(spark, scratch_dir):
    root = f"{scratch_dir}/tables"
    publish(spark.range(3), root, "t")
    pending = write_version(spark.range(10), root, "t")
    assert read_published(spark, root, "t").count() == 3
    commit_version(spark, root, "t", pending)
    assert read_published(spark, root, "t").count() == 10
    assert read_published(spark, root, "never") is None


def test_activity_append_cuts_summaries_and_keeps_old_rows(spark, scratch_dir):
    log = f"{scratch_dir}/log"
    # Made-up monitoring notes for the test.
    first = spark.createDataFrame([("monitor", "success", "ok", None)],
                                  "agent_name string, status string, summary string, slack_channel string")
    append_activity(first, log)
    long_note = "é" * 499 + "📈" + "x" * 100
    entries = spark.createDataFrame([("quality", "warning", long_note, "#data"), ("insights", "success", None, None)],
                                    "agent_name string, status string, summary string, slack_channel string")
    out = {r["agent_name"]: r for r in append_activity(entries, log).collect()}
    assert out["quality"]["summary"] == "é" * 499 + "📈" and out["insights"]["summary"] is None
    rows = spark.read.parquet(log)
    assert rows.count() == 3 and rows.select("log_id").distinct().count() == 3
    assert rows.where(F.col("summary") == "ok").count() == 1


def test_json_records_round_trip(spark, data_dir):
    rpt = Q.report(spark, f"{data_dir}/sf0.001")
    records = jobs.report_records(rpt).collect()
    by_id = {r["order_id"]: r for r in rpt.collect()}
    assert len(records) == len(by_id)
    for rec in records[:200]:
        obj = json.loads(rec["record"])
        row = by_id[rec["order_id"]]
        assert set(obj) == set(rpt.columns)
        for col in ("total_order_value", "customer_segment", "days_to_deliver", "is_delivered"):
            value = row[col]
            if isinstance(value, Decimal):
                assert Decimal(str(obj[col])) == value
            else:
                assert obj[col] == value
        assert obj["ordered_at"] == row["ordered_at"].strftime("%Y-%m-%d %H:%M:%S")


def test_incremental_load_reads_each_file_once_across_restarts(spark, data_dir, scratch_dir):
    orders = Q.raw_tables(spark, f"{data_dir}/sf0.001")["shop_orders"]
    landing, target, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/raw", f"{scratch_dir}/ckpt"
    half = orders.where(F.year("order_purchase_timestamp") < 2023)
    rest = orders.where(F.year("order_purchase_timestamp") >= 2023)
    write_feed_csv(half.coalesce(1), f"{landing}/a")
    SL.load_order_files(spark, f"{landing}/*/*.csv", target, ckpt)
    SL.load_order_files(spark, f"{landing}/*/*.csv", target, ckpt)   # restart with nothing new
    write_feed_csv(rest.coalesce(1), f"{landing}/b")
    SL.load_order_files(spark, f"{landing}/*/*.csv", target, ckpt)
    loaded = spark.read.parquet(target).select(*orders.columns)
    assert loaded.count() == orders.count()
    assert loaded.exceptAll(orders).count() == 0 and orders.exceptAll(loaded).count() == 0
    assert SL.rows_per_file(spark, target, f"{landing}/*/*.csv").count() == 2
    _write(f"{landing}/c", "header only.csv", ",".join(orders.columns) + "\n")
    SL.load_order_files(spark, f"{landing}/*/*.csv", target, ckpt)
    per_file = {r["file_name"]: r["rows_loaded"] for r in SL.rows_per_file(spark, target, f"{landing}/*/*.csv").collect()}
    assert len(per_file) == 3 and sum(per_file.values()) == orders.count() and 0 in per_file.values()


def test_streaming_status_counts_equal_batch_counts(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    orders = Q.raw_tables(spark, folder)["shop_orders"]
    landing, updates, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/updates", f"{scratch_dir}/ckpt"
    for k, part in enumerate([orders, orders.limit(20)]):   # the second chunk repeats rows
        part.write.parquet(f"{landing}/chunk_{k}")
        SL.maintain_latest_orders(SL.parquet_stream(spark, f"{landing}/*", SHOP_ORDERS), updates, ckpt)
    got = {r["order_status"]: r["orders"] for r in SL.status_counts_from_updates(spark, updates).collect()}
    want = {r["order_status"]: r["count"] for r in
            Q.stage_orders(spark, folder).groupBy("order_status").count().collect()}
    assert got == want


def test_daily_batch_run_publishes_only_when_gate_passes(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    target = f"{scratch_dir}/demo"
    raw = Q.raw_tables(spark, folder)
    clean = {
        "demo_orders": raw["demo_orders"].where(
            F.col("order_id").isNotNull() & F.col("amount").between(0, 10000)
            & F.trim(F.lower("status")).isin("completed", "cancelled", "pending")).dropDuplicates(["order_id"]),
        "demo_customers": raw["demo_customers"].dropDuplicates(["customer_id"]),
    }
    path = jobs.demo_models(clean, target)
    facts = spark.read.parquet(path)
    commit_version(spark, target, "fct_orders", path)
    before = read_published(spark, target, "fct_orders").count()
    row = jobs.daily_batch_run(spark, folder, target).first()
    assert row["checks_total"] == 4
    if not row["published"]:
        assert row["status"] == "failed"
        assert read_published(spark, target, "fct_orders").count() == before == facts.count()
    runs = spark.read.parquet(f"{target}/run_log")
    assert runs.count() == 1 and runs.first()["status"] == row["status"]


def test_gated_report_publish_keeps_previous_report(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    target = f"{scratch_dir}/shop"
    row = jobs.report_publish_gated(spark, folder, target).first()
    assert row["checks_total"] == 13 and row["published"] is False    # far below the volume floor
    assert read_published(spark, target, "rpt_orders") is None
    assert read_published(spark, target, "rpt_orders_checks").count() == 13
    built = jobs.build_order_report(Q.raw_tables(spark, folder), target)
    assert jobs.read_report(spark, built["rpt_orders"]).count() == Q.report(spark, folder).count()


def test_adhoc_sql_is_read_only_and_parameterised(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    df = Q.run_sql(spark, folder, "SELECT count(*) AS n FROM rpt_orders WHERE customer_state = :s",
                   {"s": "S'P"})
    assert df.first()["n"] == 0
    with pytest.raises(ValueError):
        Q.run_sql(spark, folder, "DROP VIEW rpt_orders")
    with pytest.raises(ValueError):
        Q.run_sql(spark, folder, "SELECT 1; DROP VIEW rpt_orders")


def test_daily_batch_run_publishes_a_clean_build(spark, data_dir, scratch_dir):
    raw = Q.raw_tables(spark, f"{data_dir}/sf0.001")
    status = F.trim(F.lower("status"))
    clean_orders = (raw["demo_orders"].where(F.col("order_id").isNotNull() & F.col("amount").between(0, 10000)
                                             & status.isin("completed", "cancelled", "pending"))
                    .dropDuplicates(["order_id"]))
    clean_customers = raw["demo_customers"].dropDuplicates(["customer_id"])
    folder = f"{scratch_dir}/landed"
    clean_orders.write.parquet(f"{folder}/demo_orders.parquet")
    clean_customers.write.parquet(f"{folder}/demo_customers.parquet")
    target = f"{scratch_dir}/demo"
    row = jobs.daily_batch_run(spark, folder, target).first()
    assert (row["checks_passed"], row["published"], row["status"]) == (4, True, "success")
    assert row["source_rows"] == clean_orders.count()
    assert read_published(spark, target, "fct_orders").count() == Q.demo_facts(spark, folder).count()
    again = jobs.daily_batch_run(spark, folder, target).first()
    assert again.asDict() == row.asDict()
