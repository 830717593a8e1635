"""Run one job from the command line.

    python -m panelkit cases_fact /data/feeds --show 20
    python -m panelkit full_refresh /data/feeds --tables /data/panel --database panel
    python -m panelkit weekly_top_countries /data/feeds --output /data/reports/top

The job reads the feeds of the input folder; ``--output`` writes its
result as Parquet, ``--show`` prints rows. Folders named here must not exist
yet, so that no run deletes what another one stored. The result
of ``full_refresh`` is its row counts: ``--tables`` says where the tables
themselves go, and ``--database`` registers the star tables for SQL.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from panelkit import jobs
from panelkit.plans.refresh import run_full_refresh
from panelkit.session import build_session
from panelkit.sources.catalog import create_typed_tables


def _require_new(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise SystemExit(f"{folder} exists already; name a new folder")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="panelkit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs.__all__))
    parser.add_argument("source_dir", help="folder holding <feed>.parquet for each feed")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]")
    parser.add_argument("--output", default=None, help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--tables", default=None, help="full_refresh only: folder for all its tables")
    parser.add_argument("--database", default=None, help="with --tables: register the star tables in this database")
    args = parser.parse_args(argv)
    if args.tables and args.job != "full_refresh":
        parser.error("--tables is for full_refresh")
    if args.database and not args.tables:
        parser.error("--database needs --tables")
    spark = build_session(args.master)
    for folder in filter(None, (args.output, args.tables)):
        _require_new(spark, folder)
    if args.tables:
        result = run_full_refresh(spark, args.source_dir, args.tables)
    else:
        result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.database:
        create_typed_tables(spark, args.database, f"{args.tables.rstrip('/')}/star")
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())


if __name__ == "__main__":
    main()
