"""Command-line interface: ``python -m casemart.llm JOB DATASET OUTPUT``."""

import argparse
from collections.abc import Sequence

from casemart.llm import queries
from casemart.session import build_session

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.near_duplicate_components,
    queries.without_repeated_lines,
    queries.repeated_string_report,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.token_record_report,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="casemart.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(job.__name__, help=job.__doc__)
        command.add_argument(
            "dataset", help="a folder of Parquet tables, or the one table to read"
        )
        command.add_argument("output", help="a new folder for the result, as Parquet")
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.dataset).write.parquet(options.output)


if __name__ == "__main__":
    main()
