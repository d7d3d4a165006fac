"""Command-line interface for the corpus operators: ``python -m tripmill.llm QUERY DATA OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tripmill.llm import queries
from tripmill.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.document_fingerprints,
        queries.document_languages,
        queries.quality_resample,
        queries.archived_pages,
        queries.source_mix,
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.document_secrets,
        queries.toxicity_scores,
        queries.near_duplicate_groups,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tripmill.llm", description="Run a corpus operator with standard settings."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument("data", help="the folder of the corpus tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
