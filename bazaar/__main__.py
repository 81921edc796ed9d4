"""Command line: run one query or job over a folder of landed tables.

    spark-submit --py-files bazaar.zip -m bazaar business_kpis /data/landed/2024-06-01
    python -m bazaar order_report_build /data/landed/2024-06-01
    python -m bazaar top_states /data/landed/2024-06-01 --output /data/out/top_states

Without ``--output`` the first rows are printed; with it the full result is
written as Parquet (or JSON lines with ``--format json``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from bazaar.plans import jobs, queries


def runnable() -> dict:
    """Every query and job taking ``(spark, source)``, by name."""
    helpers = {"raw_tables", "report_models", "inventory_tables", "freshness_sources", "register_views"}
    found = {}
    for module in (queries, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == module.__name__ and [p.name for p in params[:2]] == ["spark", "source"]
                    and optional_rest and not name.startswith("_") and name not in helpers):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = runnable()
    parser = argparse.ArgumentParser(prog="bazaar", description=__doc__.splitlines()[0])
    parser.add_argument("name", choices=sorted(available))
    parser.add_argument("source", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--output", help="write the full result here instead of printing")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"bazaar-{args.name}").getOrCreate()
    result = available[args.name](spark, args.source)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
