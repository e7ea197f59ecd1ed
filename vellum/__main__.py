"""Command line: run one job, or the nightly load, over a folder of tables.

    python -m vellum list
    python -m vellum run daily_sales /data/warehouse [--output /data/out/daily_sales]
    python -m vellum nightly /data/warehouse --batch-ts "2026-01-01 06:00:00" \\
        --runs-dir /shared/runs

``run`` shows the first rows or writes the whole result as Parquet; for
``quality_gate`` it then exits with status 1 if a check failed. ``nightly`` runs
the resumable nightly load into a folder of its own below ``--runs-dir`` and
starts from the tables that earlier finished runs left there. Run it again with
the same batch time to resume. It exits with status 1 when a merge or a
data-quality check failed, after every table and the check report are written.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vellum import jobs
from vellum.operators import quality


def _job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m vellum", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: session's)")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=_job_names(), metavar="JOB")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result as Parquet here")
    nightly = commands.add_parser("nightly", help="run the nightly load")
    nightly.add_argument("tables_dir")
    nightly.add_argument("--batch-ts", required=True, help="'yyyy-MM-dd HH:mm:ss'")
    nightly.add_argument("--runs-dir", required=True, help="folder of all nights' runs")
    nightly.add_argument("--clean-dimension", action="store_true",
                         help="keep one current row per customer")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0

    from vellum.session import build_session
    spark = build_session(args.master or "local[*]")
    if args.command == "run":
        result = getattr(jobs, args.job)(spark, args.tables_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(20, truncate=False)
        if args.job == "quality_gate":
            try:
                quality.enforce(result)
            except quality.QualityGateError as error:
                print(f"FAILED: {error}", file=sys.stderr)
                return 1
        return 0

    from vellum.plans.nightly import continued_state, nightly_run, run_name
    from vellum.sources.tables import Tables
    t = Tables(spark, args.tables_dir)
    runs_dir = args.runs_dir.rstrip("/")
    state = continued_state(spark, jobs.initial_state(t), runs_dir, args.batch_ts)
    outcome = nightly_run(t.stage_files, t.stage_lines, state, args.batch_ts,
                          f"{runs_dir}/{run_name(args.batch_ts)}", clean_dimension=args.clean_dimension)
    outcome.feeds.show()
    outcome.checks.show()
    for failure in outcome.failures:
        print(f"FAILED: {failure}", file=sys.stderr)
    return 1 if outcome.failures else 0


if __name__ == "__main__":
    sys.exit(main())
