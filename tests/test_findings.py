"""Customer matching, buyer sketches, unpaid orders, forecasts, frequent values and keys against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from bazaar.operators import buyers, profiles, seasons, timelines
from bazaar.plans import queries as Q
from bazaar.schemas import REPORT_SCHEMA, RUN_LOG
from bazaar.streaming.unpaid import report_unpaid_orders
from tests.rows import money, ts


def edits(a: str, b: str) -> int:
    """Inserted, removed and replaced characters between two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def groups_of(nodes, links) -> dict:
    """The smallest member of each node's group."""
    head = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(head[a], head[b])
            changed |= head[a] != low or head[b] != low
            head[a] = head[b] = low
    return head


def test_buyers_of_any_slice_are_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = {tuple(r)[:4]: (r["orders"], r["buyers"]) for r in Q.buyers_in_any_slice(spark, folder).collect()}
    cube = {tuple(r)[:4]: r["total_orders"] for r in Q.kpi_cube(spark, folder).collect()}
    assert {k: v[0] for k, v in found.items()} == cube
    exact = defaultdict(set)
    for row in Q.report(spark, folder).select(*buyers.SLICE_KEYS, "customer_unique_id").collect():
        for masked in range(16):
            exact[tuple("all" if masked >> i & 1 else None if v is None else str(v) for i, v in enumerate(row[:4]))].add(row[4])
    for key, (orders, persons) in found.items():
        assert persons <= orders and abs(persons - len(exact[key] - {None})) <= 0.05 * len(exact[key] - {None})


def test_unpaid_orders_are_reported_once_across_a_restart(spark, scratch_dir):
    orders, payments = "order_id string, ordered_at timestamp_ntz", "order_id string, paid_at timestamp_ntz"
    day = [f"2023-01-{d:02} 10:00" for d in range(1, 32)]
    batches = [
        ([("paid before it arrives", day[1]), ("never paid", day[0])], [("paid later", day[2])]),
        ([("paid later", day[0]), ("never paid", day[0]), ("paid at the last moment", day[1])], []),
        ([("paid too late", day[2])], [("paid before it arrives", day[1]), ("paid at the last moment", day[4]), ("paid later", day[2])]),
        ([("end", day[29])], [("paid too late", "2023-01-06 10:01"), ("end", day[29])]),
    ]
    found = []
    for k, (bought, paid) in enumerate(batches):
        spark.createDataFrame([(i, ts(t)) for i, t in bought], orders).coalesce(1).write.parquet(f"{scratch_dir}/orders/{k}")
        spark.createDataFrame([(i, ts(t)) for i, t in paid], payments).coalesce(1).write.parquet(f"{scratch_dir}/payments/{k}")
        streams = [spark.readStream.schema(s).parquet(f"{scratch_dir}/{n}/*") for n, s in (("orders", orders), ("payments", payments))]
        report_unpaid_orders(*streams, f"{scratch_dir}/unpaid", f"{scratch_dir}/checkpoint")
        found.append(sorted(map(tuple, spark.read.schema(orders + ", due_at timestamp_ntz").parquet(f"{scratch_dir}/unpaid").collect())))
    assert found[-1] == [("never paid", ts(day[0]), ts(day[3])), ("paid too late", ts(day[2]), ts(day[5]))]


def report_of(spark, days: dict):
    """A report with one order a day of the given value."""
    names = REPORT_SCHEMA.fieldNames()
    rows = [tuple({"order_id": str(d), "ordered_at": dt.datetime.combine(d, dt.time(9)), "total_order_value": money(v)}.get(n) for n in names)
            for d, v in days.items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_planted_days_stand_out_and_the_yearly_peak_does_not(spark):
    first = dt.date(2021, 1, 1)
    rng = random.Random(1)
    days = {first + dt.timedelta(n): 100 + rng.randint(0, 9) + 300 * (n % 364 in (325, 326)) for n in range(1820)}
    days[dt.date(2022, 5, 5)] = 900
    for factor in (1, 100):
        found = seasons.revenue_anomalies(report_of(spark, {d: v * factor for d, v in days.items()})).where("is_anomaly").collect()
        assert [r["order_date"] for r in found] == [dt.date(2022, 5, 5)]
    assert seasons.revenue_anomalies(report_of(spark, {})).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_forecasts_beat_the_previous_month_and_use_no_later_orders(spark, data_dir, scale):
    report = Q.report(spark, f"{data_dir}/{scale}")
    found = seasons.revenue_forecast(report).orderBy("month").collect()
    assert len(found) == 25 and found[-1]["actual_revenue"] is None and all(r["forecast_revenue"] >= 0 for r in found)
    known = report.where(F.col("total_order_value").between(0, 50_000)).groupBy(F.trunc(F.to_date("ordered_at"), "month").alias("m")).agg(F.sum("total_order_value")).orderBy("m").collect()
    naive = sum(abs(b[1] - a[1]) for a, b in zip(known[11:], known[12:]))
    assert sum(abs(r["actual_revenue"] - r["forecast_revenue"]) for r in found[:-1]) < naive
    earlier = seasons.revenue_forecast(report.where("ordered_at < '2023-01-01'")).orderBy("month").collect()
    assert [r["forecast_revenue"] for r in earlier] == [r["forecast_revenue"] for r in found[: len(earlier)]]


def test_frequent_values_and_keys_equal_plain_ones(spark):
    rng = random.Random(2)
    rows = [(i // 2, rng.choice(["a", "A", " a", None, ""]), rng.randint(0, 3), i % 2, None) for i in range(300)]
    rows = [(a, b, c, d, None if b is None else len(b), e) for a, b, c, d, e in rows] * 2
    table = spark.createDataFrame(rows, "pair int, letter string, digit int, side int, size int, nothing string")
    found = {(r["column_name"], r["value"]): r["count"] for r in profiles.frequent_values(table, "t", 10).collect()}
    counts = {(c, None if v is None else str(v)): n for i, c in enumerate(table.columns) for v, n in Counter(r[i] for r in rows).items()}
    assert found == {k: n for k, n in counts.items() if n >= 60}
    rules = profiles.keys_and_dependencies(table, first_rows=3)  # few first rows, so that most guesses prove wrong
    assert (("pair", "side"), None) in rules and (("letter",), "size") in rules
    assert not any("nothing" in given or determined == "nothing" for given, determined in rules)
    assert rules == profiles.keys_and_dependencies(table)


def test_key_checks_move_numbers_instead_of_whole_rows(spark):
    table = spark.createDataFrame([(str(i), str(i % 7), "long text " * 100 if i % 2 else None) for i in range(200)], "id string, digit string, note string")
    rules = [(("id",), None), (("digit",), "id"), (("note",), "id"), (("id",), "note")]
    groups = profiles.agreeing_groups(table, dict(enumerate(rules)))
    assert {kind for _, kind in groups.dtypes} == {"int", "bigint"}
    assert Counter(r["rule"] for r in groups.collect()) == {0: 200, 1: 7, 2: 1, 3: 100}
    found = profiles.check_rules(table, rules)
    assert found[rules[0]] == found[rules[3]] == []
    for given, determined in rules[1:3]:
        one, other = (dict(zip(table.columns, row)) for row in found[(given, determined)])
        assert one[given[0]] == other[given[0]] and one[determined] != other[determined]


def test_outages_of_a_job_that_never_succeeded_and_of_one_that_recovered(spark):
    runs = [("a", "2023-01-01 06:00", "success"), ("a", "2023-01-01 06:00", "failed"), ("a", "2023-01-02 06:00", "failed"),
            ("a", "2023-01-02 06:01", "success"), ("a", "2023-01-03 06:01", "success"), ("b", "2023-01-01 00:00", "running"),
            ("b", "2023-01-03 00:00", "failed"), ("c", "2023-01-03 05:00", "success")]
    table = spark.createDataFrame([(str(i), job, ts(t), status, None, None, None) for i, (job, t, status) in enumerate(runs)], RUN_LOG)
    assert sorted(map(tuple, timelines.run_outages(table).collect())) == [
        ("a", ts("2023-01-01 06:00"), ts("2023-01-02 06:01"), 24, 2), ("b", ts("2023-01-01 00:00"), None, 54, 1)]
