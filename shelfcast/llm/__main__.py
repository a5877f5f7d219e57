"""Run a corpus query from the command line and write its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfcast.llm import queries
from shelfcast.session import build_session
from shelfcast.sources.tables import write_table

_QUERIES = (
    queries.quality_scores,
    queries.url_verdicts,
    queries.language_model_scores,
    queries.exact_copy_groups,
    queries.near_duplicate_groups,
    queries.texts_without_repeats,
    queries.nearest_vectors,
    queries.rendered_conversations,
    queries.token_digests,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query selected by the command-line arguments."""
    parser = ArgumentParser(
        prog="shelfcast.llm", description="Prepare a corpus for training."
    )
    parser.add_argument(
        "--master", help="the Spark master (default: that of spark-submit)"
    )
    subcommands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subcommands.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--corpus", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--save", required=True, help="path of the resulting Parquet table"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_table(args.query(spark or build_session(args.master), args.corpus), args.save)


if __name__ == "__main__":
    main()
