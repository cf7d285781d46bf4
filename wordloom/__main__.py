"""Command line: run a ready-made job over a folder of tables.

    python -m wordloom list
    python -m wordloom run top_words_by_language --tables /data/tables --out /data/out/top
    python -m wordloom run language_summary --tables /data/tables --show 20
    python -m wordloom report /data/books english german --out /data/out/report

``report`` reads a directory of books and stopword lists as text files and writes
the report of the named languages.

``--out`` writes the result as Parquet (replacing what is there); ``--show``
prints the first rows instead.  Spark settings come from the usual places
(``spark-submit`` options, ``spark-defaults.conf``); ``--master`` is only a
convenience for local runs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wordloom.plans.catalog import JOBS
from wordloom.plans.directory import language_report_from_directory


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wordloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[*]")
    report = sub.add_parser("report", help="report on a directory of books")
    report.add_argument("folder", help="holds <language>/ and <language>_stopwords.txt")
    report.add_argument("languages", nargs="+", help="language names, e.g. english")
    report.add_argument("--out", help="write the report and its table here")
    report.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0

    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(f"wordloom-{args.job if args.command == 'run' else args.command}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.command == "report":
        language_report_from_directory(spark, args.folder, args.languages, out_dir=args.out).show(len(args.languages), truncate=False)
    else:
        result = JOBS[args.job](spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        if args.show or not args.out:
            result.show(args.show or 20, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
