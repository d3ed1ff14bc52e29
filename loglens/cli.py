"""Run one report over a folder of tables and write its rows.

    python -m loglens.cli ip_location.hits_by_province /data/logs /data/out/hits --format parquet

The report is ``<module>.<function>`` from ``loglens.plans``; it is called with
the session and the table folder, and its rows are written to the output path,
which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import DataFrame, SparkSession

FORMATS = ("parquet", "json", "csv")


def run_report(spark: SparkSession, report: str, data_dir: str) -> DataFrame:
    """The DataFrame of ``loglens.plans.<module>.<function>`` over ``data_dir``."""
    module_name, _, function_name = report.partition(".")
    if not function_name:
        raise ValueError("name the report as <module>.<function>, e.g. ip_location.hits_by_province")
    module = importlib.import_module(f"loglens.plans.{module_name}")
    function = getattr(module, function_name)
    return function(spark, data_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a loglens report over a folder of Parquet tables.")
    parser.add_argument("report", help="<module>.<function> in loglens.plans, e.g. orders.revenue_by_province")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="output folder; must not exist")
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    parser.add_argument("--master", default=None, help="Spark master; default: the session's own")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"loglens {args.report}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    run_report(spark, args.report, args.data_dir).write.format(args.format).mode("errorifexists").save(args.output)


if __name__ == "__main__":
    main()
