"""Command line: run one job over a table folder and write its result.

    python -m storeledger JOB --data DIR [--out PATH] [--format parquet|csv|json]
                          [--param name=value ...]

(or ``spark-submit`` of this module with the package on the Python path).

Without ``--out`` the first rows are shown.  Parameters are passed to the job
as keyword arguments; integers are converted, everything else stays text
(instants as ISO text with an offset, dates as ``yyyy-MM-dd``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from storeledger import jobs
from storeledger.sinks.files import as_text


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storeledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--ui", action="store_true", help="keep the Spark web UI on (off by default)")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    builder = SparkSession.builder.appName(f"storeledger-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data, **{k: _value(v) for k, v in params.items()})
    if args.out is None:
        result.show(20, truncate=False)
        return
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        text = as_text(result, [(c, c) for c in result.columns])
        text.write.mode("overwrite").option("header", "true").csv(args.out)
    elif args.format == "json":
        writer.json(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
