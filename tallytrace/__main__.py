"""Command-line entry point: ``python -m tallytrace <job> <data folder> [--output <folder>]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from tallytrace.config import Thresholds
from tallytrace.distributed.filesystem import get_safe_output_path
from tallytrace.plans.catalog import all_jobs
from tallytrace.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows, or write the full result as Parquet if ``--output`` is set."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallytrace").setLevel(logging.INFO)

    job = all_jobs()[args.job]
    limits = {
        field.name: getattr(args, field.name)
        for field in fields(Thresholds)
        if field.name in args
    }
    all_kwargs = {
        "output_dir": args.output,
        "limits": Thresholds(**limits),
        "features": vars(args).get("features"),
    }
    job_kwargs = {
        name: value
        for name, value in all_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(
            get_safe_output_path(spark, args.output, f"{args.job}.parquet")
        )
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallytrace", description="Fraud analytics for accounting ledgers."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.add_argument(
            "data_dir", help="folder that holds the input tables as <name>.parquet"
        )
        subparser.add_argument(
            "--output", help="folder for the job's files and its result"
        )
        subparser.add_argument(
            "--master", help="Spark master, such as local[8]; spark-submit sets its own"
        )
        if "features" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--features",
                help="stored feature table to learn from, in place of the ledger",
            )
        if "limits" in inspect.signature(job).parameters:
            for field in fields(Thresholds):
                flag = f"--{field.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=field.type,
                    default=field.default,
                    help="default: %(default)s",
                )
    return parser


if __name__ == "__main__":
    main()
