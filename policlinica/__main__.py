"""Run one clinic job from the command line.

    python -m policlinica JOB SOURCE_DIR [--master local[8]] [--checkpoint-dir DIR] [--output DIR] [--show N] [--warehouse DIR]

Without ``--output`` the first rows are printed; with it the result is written
as Parquet into that (new) folder.
"""

from __future__ import annotations

import argparse

from policlinica import jobs
from policlinica.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="policlinica", description="Run one clinic job.")
    parser.add_argument("job", help="job name, e.g. monthly_revenue")
    parser.add_argument("source_dir", help="folder holding <table>.parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for writes and checkpoints")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--warehouse", default=None, help="folder of the lasting clinic, with its warehouse, that the job reads and changes")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = job(spark, args.source_dir, args.warehouse) if args.warehouse else job(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
