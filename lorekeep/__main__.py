"""Run one named job from the command line.

    python -m lorekeep JOB DATA_DIR [--show N] [--out PATH]

``JOB`` is the name of a job function in ``lorekeep.plans`` or ``lorekeep.streaming``;
``--out`` writes the result as Parquet, otherwise the first ``N`` rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from pyspark.sql import DataFrame, SparkSession

from lorekeep.plans import catalog_jobs, crawl_jobs, graph_jobs, index_jobs, search_jobs
from lorekeep.streaming import page_streams

MODULES = (catalog_jobs, crawl_jobs, graph_jobs, index_jobs, search_jobs, page_streams)


def jobs() -> dict:
    """Public functions taking ``(spark, data_dir, ...)`` in the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"] and returns_frame:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="lorekeep", description="Run one lorekeep job.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lorekeep").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"lorekeep-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
