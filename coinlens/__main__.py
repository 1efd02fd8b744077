"""Run one job from the command line.

    python -m coinlens list
    python -m coinlens <job> <data_dir> [--out PATH] [--show N]

``<job>`` is a name from ``coinlens.plans.jobs`` without the ``run_`` prefix (for
example ``cluster_and_compare``); ``<data_dir>`` holds ``chain_tx``,
``ledger_lines`` and ``wallet_lists``.  With ``--out`` the result is written as
Parquet, otherwise the first rows are shown.  Uses the active Spark configuration
(``spark-submit`` settings) or a local session.
"""

from __future__ import annotations

import argparse
import sys

from coinlens.plans import jobs


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(n.removeprefix("run_") for n in dir(jobs) if n.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments and run one job."""
    parser = argparse.ArgumentParser(prog="python -m coinlens", description="Run a coinlens job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder with chain_tx, ledger_lines and wallet_lists")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    from pyspark.sql import SparkSession

    from coinlens.session import local_session

    spark = SparkSession.getActiveSession() or local_session()
    result = getattr(jobs, f"run_{args.job}")(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
