"""Run one training-data job on a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence
from functools import partial

from strata.llm import queries
from strata.llm.storage import publish_atomically
from strata.session import start_session

JOBS = {
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "languages": queries.document_languages,
    "urls": queries.url_verdicts,
    "similar": queries.similar_documents,
    "passages": queries.repeated_passages,
    "mix": queries.source_mixture,
    "pack": queries.packed_sequences,
    "neighbours": queries.nearest_neighbours,
    "top-scores": queries.exact_top_scores,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m strata.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.add_argument("folder", help="holds each table as <table>.parquet")
        subparser.add_argument("target", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job. If the target already exists, leave it unchanged and exit with status 1."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = start_session(f"strata-{args.job}")
    try:
        publish_atomically(
            spark, args.target, partial(JOBS[args.job], spark, args.folder)
        )
    except FileExistsError as error:
        parser.exit(1, f"{error}\n")
