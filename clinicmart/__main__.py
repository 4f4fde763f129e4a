"""Run one named job over a data folder and write its result.

    python -m clinicmart <job> <data_dir> <out_dir> [--format parquet|csv]

``<job>`` is any function name in ``clinicmart.queries`` (for example
``dim_patients`` or ``monthly_funnel``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clinicmart import queries
from clinicmart.sources.tables import write_csv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clinicmart")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)
    job = getattr(queries, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    spark = SparkSession.builder.appName(f"clinicmart-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.format == "csv":
        write_csv(result, args.out_dir)
    else:
        result.write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()
