"""Run one job: ``python -m loadwright JOB DATA_DIR [--out PATH] [--show N]``.

DATA_DIR holds the input tables as <table>.parquet. The job's result is
written as Parquet to ``--out`` (replacing what is there), or its first rows
are printed. Under ``spark-submit`` the session comes from the submit
settings; otherwise a local session is created.
"""

from __future__ import annotations

import argparse
import sys

from .jobs import JOBS
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loadwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit, else local[*])")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = build_session(master=args.master or "local[*]", app_name=f"loadwright-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
