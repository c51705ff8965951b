"""CLI entry point: `python -m nichescout.llm <query> <corpus folder> <new output folder>`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from nichescout.llm import queries
from nichescout.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.text_duplicates,
        queries.embedding_duplicates,
        queries.license_report,
        queries.archived_pages,
        queries.pseudonymised_documents,
        queries.packed_pieces,
        queries.secret_report,
        queries.source_mix,
        queries.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "nichescout.llm",
        description="\n".join(
            f"{name:25}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument("source", help="folder with the corpus tables")
    parser.add_argument(
        "target", help="folder for the result, which must not exist yet"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    result = QUERIES[args.query](spark or build_session(args.master), args.source)
    result.write.parquet(args.target)


if __name__ == "__main__":
    main()
