"""Command line: run one job over a landing folder or a warehouse.

    python -m ledgerline JOB FOLDER [--param NAME=VALUE ...]
        [--output PATH [--format parquet|csv|json]] [--show N]
    spark-submit --py-files ledgerline.zip ledgerline/__main__.py JOB FOLDER ...

Without --output the first rows are shown. Parameters are passed to the job as keyword
arguments; numbers are converted, everything else stays text.
"""

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerline.plans import (
    analytics_jobs,
    card_jobs,
    customer_jobs,
    etl_jobs,
    loan_jobs,
    quality_jobs,
    report_jobs,
    stream_jobs,
)

_MODULES = (etl_jobs, card_jobs, customer_jobs, loan_jobs, quality_jobs, report_jobs, analytics_jobs, stream_jobs)


def jobs() -> dict:
    """Every public job of the plan modules by name."""
    found = {}
    for module in _MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "folder"]:
                    found[name] = function
    return found


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run one job over a landing folder or a warehouse.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="landing folder holding the raw feeds as <name>.parquet or <name>.json, or a warehouse of published tables")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, metavar="N")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value)
    spark = SparkSession.builder.appName(f"ledgerline {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder, **params)
    if args.output:
        result.write.mode("errorifexists").format(args.format).option("header", True).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
