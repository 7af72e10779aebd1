"""Command line: run one job over a folder of tables and write or show its result.

    python -m metascope attribute_search /data/meta --param pattern=%DIM_COUNTERPARTY%
    python -m metascope ddl_all_schemas /data/meta --output /data/out/ddl --format parquet
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from metascope.plans import jobs


def available_jobs() -> dict[str, object]:
    """Public job functions of ``metascope.plans.jobs`` that return a DataFrame."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "tables_dir"]:
            out[name] = fn
    out.pop("export_ddl", None)
    return out


def _parse_param(text: str, fn) -> tuple[str, object]:
    key, _, value = text.partition("=")
    default = inspect.signature(fn).parameters[key].default
    if isinstance(default, int):
        return key, int(value)
    if isinstance(default, tuple):
        return key, tuple(v for v in value.split(",") if v)
    return key, value


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="metascope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--output", help="write the result to this new folder instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    fn = known[args.job]
    params = dict(_parse_param(p, fn) for p in args.param)
    spark = SparkSession.builder.appName(f"metascope-{args.job}").getOrCreate()
    df = fn(spark, args.tables_dir, **params)
    if args.output:
        df.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        df.show(50, truncate=100)


if __name__ == "__main__":
    main()
