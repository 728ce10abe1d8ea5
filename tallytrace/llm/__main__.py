"""Command-line entry point: ``python -m tallytrace.llm <job> <data folder> [--output <folder>]``."""

import argparse
import inspect
from collections.abc import Sequence

from tallytrace.llm import jobs
from tallytrace.session import build_session

JOBS = (
    jobs.rule_verdicts,
    jobs.quality_scores,
    jobs.pseudo_likelihoods,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.deduplicated_lines,
    jobs.source_mix,
    jobs.token_lengths,
    jobs.byte_pair_digests,
    jobs.token_file_index,
    jobs.similar_embeddings,
    jobs.token_alignments,
    jobs.ranked_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job and either show the first rows or write the full result to Parquet."""
    parser = argparse.ArgumentParser(
        prog="tallytrace.llm", description="Prepare documents for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder that holds documents.parquet and the other tables"
        )
        subparser.add_argument("--output", help="new Parquet folder for the result")
        subparser.add_argument(
            "--master", help="Spark master, such as local[8]; spark-submit sets its own"
        )
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--files",
                dest="output_dir",
                help="folder in which the job keeps its own files",
            )

    options = vars(parser.parse_args(argv))
    job, output, master = map(options.pop, ("job", "output", "master"))
    result = job(build_session(master), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


if __name__ == "__main__":
    main()
