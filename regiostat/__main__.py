"""Command line: run one job over a data folder and write its result.

    python -m regiostat list
    python -m regiostat run top_offence_communes /data/2022 /out/top --format text
    spark-submit --py-files regiostat.zip regiostat/__main__.py run vote_share_by_department \
        hdfs:///deliveries/2022 hdfs:///out/vote_share

`run` writes Parquet by default, or `;`-delimited text with a header.
"""

from __future__ import annotations

import argparse
import inspect

from regiostat import jobs
from regiostat.sources.sinks import write_parquet, write_text


def available() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
            and not name.startswith("_")}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="regiostat")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--format", choices=["parquet", "text"], default="parquet")
    args = parser.parse_args(argv)
    names = available()
    if args.command == "list":
        for name in sorted(names):
            doc = (names[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return
    if args.job not in names:
        parser.error(f"unknown job {args.job!r}; see `list`")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"regiostat-{args.job}").getOrCreate()
    df = names[args.job](spark, args.data_dir)
    (write_text if args.format == "text" else write_parquet)(df, args.out)


if __name__ == "__main__":
    main()
