"""Command line: ``python -m siteledger <module>.<job> <tables_dir> <output_dir>`` runs one job
over a folder of input tables and writes its result as Parquet, for example
``python -m siteledger occupancy.monthly_occupancy /data/tables /data/out/occupancy``."""

from __future__ import annotations

import argparse
import importlib

from siteledger.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="siteledger", description=__doc__)
    parser.add_argument("job", help="plans module and job, e.g. occupancy.monthly_occupancy")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output_dir", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    args = parser.parse_args(argv)
    module_name, job_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"siteledger.plans.{module_name}"), job_name)
    spark = build_session(args.master)
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
