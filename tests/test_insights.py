"""The insights run gathers its findings unchanged and logs itself once."""

from __future__ import annotations

from bazaar.plans import jobs
from bazaar.plans import queries as Q


def test_findings_equal_their_queries_and_the_run_is_logged(spark, data_dir, scratch_dir):
    folder, log = f"{data_dir}/odd", f"{scratch_dir}/log"
    found = jobs.daily_insights(spark, folder, log, f"{scratch_dir}/reports").collect()
    weekdays = {(r["group_key"], r["orders"]) for r in found if r["finding"] == "weekdays"}
    assert weekdays == {(None if r[0] is None else str(r[0]), r[1]) for r in Q.busiest_weekdays(spark, folder).collect()}
    shares = {(r["group_key"], r["revenue"], r["share_pct"]) for r in found if r["finding"] == "repeat_share"}
    assert shares == set(map(tuple, Q.repeat_revenue_share(spark, folder).collect()))
    assert len({r["finding"] for r in found}) == 7
    entry = spark.read.parquet(log).collect()
    assert [(r["agent_name"], r["status"]) for r in entry] == [("insights", "success")] and entry[0]["summary"]
