"""Run a job by name: ``python -m courier <job> <tables_dir> <output_dir> [--master local[8]]``.

The job is any function of ``courier.plans.queries``; its result is written
as parquet to ``output_dir`` (replacing earlier content).  ``--list`` prints
the job names.  The job ``mail_folder_report`` reads a folder of message files
instead of tables and takes the length of each ranking.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from courier.plans import archive, queries
from courier.session import scratch_path


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courier", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir", help="shared folder, used only when the cluster names none")
    for ranking, n in (("direct", 3), ("broadcast", 3), ("responses", 5)):
        parser.add_argument(f"--n-{ranking}", type=int, default=n, help="for mail_folder_report")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join([*job_names(), "mail_folder_report"]))
        return 0
    if args.job not in [*job_names(), "mail_folder_report"] or not (args.tables_dir and args.output_dir):
        parser.error("give a job from --list, a tables folder and an output folder")

    from courier.session import build_session

    spark = build_session(args.master)
    if spark.sparkContext.getCheckpointDir() is None and not spark.conf.get("spark.checkpoint.dir", None):
        if not args.checkpoint_dir:
            parser.error("the session names no spark.checkpoint.dir; pass --checkpoint-dir")
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.job == "mail_folder_report":
        lengths = (args.n_direct, args.n_broadcast, args.n_responses)
        report = archive.mail_folder_report(spark, args.tables_dir, scratch_path(spark, "folder-report"), *lengths)
        report.write.mode("overwrite").parquet(args.output_dir)
        return 0
    getattr(queries, args.job)(spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
