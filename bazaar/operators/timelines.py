"""Questions about what happened between two events: outages of jobs, notes and the runs before them, address changes.

Rows in time order would all go to the one task that holds a job, a person or the whole log.  Here each question is first
answered within slices of time, and only one row per slice takes part in the window over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import seconds_between

MAX_GAP_HOURS = 24


def run_outages(run_log: DataFrame, max_gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """Times in which a job had no successful run for more than ``max_gap_hours``, with the failed runs in them.

    A gap reaches from one success to the next, or to the newest run of the log, with ``ended_at`` null.  For a job that
    never succeeded it starts at its first run.
    """
    # Two successes of one slice are never further apart than the gap allowed, so every gap lies between slices.
    gap = max_gap_hours * 3600
    since = seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("run_date"))
    runs = run_log.select("pipeline_name", "run_date", "status", F.floor(since / gap).alias("slice"))
    good = F.when(F.col("status") == "success", F.col("run_date"))
    slices = runs.groupBy("pipeline_name", "slice").agg(F.min(good).alias("first"), F.max(good).alias("last"),
                                                        F.min("run_date").alias("begun"))
    failed = (runs.where("status = 'failed'").join(slices.select("pipeline_name", "slice", "first", "last"), ["pipeline_name", "slice"])
              .groupBy("pipeline_name", "slice").agg(
                  F.count_if(F.col("first").isNull() | (F.col("run_date") <= F.col("first"))).alias("before"),
                  F.count_if(F.col("run_date") >= F.col("last")).alias("after")))
    job = Window.partitionBy("pipeline_name").orderBy("slice")
    past = job.rowsBetween(Window.unboundedPreceding, -1)
    seen = slices.join(failed, ["pipeline_name", "slice"], "left").withColumns({
        "before": F.coalesce("before", F.lit(0)), "after": F.coalesce("after", F.lit(0))}).withColumns({
            "started_at": F.last("last", ignorenulls=True).over(past),
            # Failures up to here: those of slices without success, and those after the last success of the others.
            "so_far": F.sum(F.col("before") + F.when(F.col("first").isNull(), 0).otherwise(F.col("after"))).over(job),
            "later": F.lead("slice").over(job)})
    base = F.when(F.col("first").isNotNull(), F.col("so_far") - F.col("after"))
    seen = seen.withColumn("base", F.last(base, ignorenulls=True).over(past))
    ended = seen.where("first is not null and started_at is not null").select(
        "pipeline_name", "started_at", F.col("first").alias("ended_at"), F.col("first").alias("until"),
        (F.col("so_far") - F.col("after") - F.col("base")).alias("failed_runs"))
    # The newest slice of a job tells since when it has had no success.
    final = seen.where("later is null").select(
        "pipeline_name", F.coalesce("last", "started_at").alias("started_at"),
        F.when(F.col("last").isNotNull(), F.col("after")).otherwise(F.col("so_far") - F.coalesce("base", F.lit(0))).alias("failed_runs"))
    begun = slices.groupBy("pipeline_name").agg(F.min("begun").alias("begun"))
    newest = run_log.agg(F.max("run_date").alias("until"))
    still = (final.join(begun, "pipeline_name").join(F.broadcast(newest)).select(
        "pipeline_name", F.coalesce("started_at", "begun").alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("ended_at"), "until", "failed_runs"))
    length = seconds_between(F.col("started_at"), F.col("until"))
    return ended.unionByName(still).where(length > gap).select(
        "pipeline_name", "started_at", "ended_at", F.floor(length / 3600).alias("gap_hours"), F.col("failed_runs").cast("long"))


def notes_with_latest_run(activity_log: DataFrame, run_log: DataFrame) -> DataFrame:
    """Each monitoring note with the newest run of any job at its time, ties to the greatest run id."""
    run = F.struct("run_date", "run_id", "pipeline_name", F.col("status").alias("run_status"))
    runs = run_log.groupBy(F.col("run_date").alias("time")).agg(F.max(run).alias("run"))
    times = activity_log.select(F.col("run_time").alias("time")).distinct()
    # One row per second at most, so a day has a bounded number of them however many notes and runs it saw.
    events = times.join(runs, "time", "full").withColumn("day", F.to_date("time"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per calendar day
    days = events.groupBy("day").agg(F.max("run").alias("run")).select("day", F.max("run").over(earlier).alias("before"))
    today = Window.partitionBy("day").orderBy("time")
    latest = (events.withColumn("newest", F.max("run").over(today)).join(days, "day")
              .select("time", F.coalesce("newest", "before").alias("run")))
    notes = activity_log.select("log_id", "agent_name", "run_time", F.col("status").alias("note_status"))
    return notes.join(latest, F.col("run_time") == F.col("time"), "left").select(
        "log_id", "agent_name", "run_time", "note_status", "run.run_id", "run.pipeline_name", "run.run_date", "run.run_status",
        F.floor(seconds_between(F.col("run.run_date"), F.col("run_time")) / 60).alias("minutes_since_run"))


ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Versions of each person's address, each valid from its first order until the first order of the next version.

    Orders are placed in time, ties by order id.  Unbroken orders with one address are one version; a return to an earlier
    address is a new one.
    """
    placed = (orders.join(customers, "customer_id").where(F.col("customer_unique_id").isNotNull())
              .select("customer_unique_id", F.struct("ordered_at", "order_id").alias("order"), F.struct(*ADDRESS).alias("address"),
                      F.date_trunc("month", F.col("ordered_at").cast("timestamp")).cast("date").alias("month")))
    person, month = Window.partitionBy("customer_unique_id"), Window.partitionBy("customer_unique_id", "month").orderBy("order")
    past = person.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = placed.groupBy("customer_unique_id", "month").agg(F.count("*").alias("n"), F.max_by("address", "order").alias("last")).select(
        "customer_unique_id", "month", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("earlier"), F.sum("n").over(person).alias("total"),
        F.lag("last").over(person.orderBy("month")).alias("last"))
    within = placed.withColumns({"nth": F.row_number().over(month), "previous": F.lag("address").over(month)})
    joined = within.join(months, [within["customer_unique_id"] == months["customer_unique_id"],
                                  within["month"].eqNullSafe(months["month"])]).drop(months["customer_unique_id"], months["month"])
    changes = joined.withColumn("at", F.col("earlier") + F.col("nth")).where(
        (F.col("at") == 1) | ~F.col("address").eqNullSafe(F.when(F.col("nth") == 1, F.col("last")).otherwise(F.col("previous"))))
    versions = person.orderBy("at")
    return changes.select(
        "customer_unique_id", F.row_number().over(versions).alias("version"), "address.*", F.col("order.ordered_at").alias("valid_from"),
        F.lead("order.ordered_at").over(versions).alias("valid_to"),
        (F.coalesce(F.lead("at").over(versions), F.col("total") + 1) - F.col("at")).alias("orders"))
