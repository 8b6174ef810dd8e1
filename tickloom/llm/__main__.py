"""Run one of the corpus queries on a data folder and save its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import queries
from tickloom.session import create_session

QUERIES = [
    queries.toxicity_scores,
    queries.similar_documents,
    queries.secret_findings,
    queries.repeated_strings,
    queries.nearest_vectors,
    queries.document_shards,
    queries.token_round_trip,
    queries.repeated_lines,
    queries.edit_fingerprints,
    queries.packed_documents,
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI, reusing the ``spark`` session if one is given."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="holds documents, labels and embeddings as NAME.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args(argv)
    queries_by_name[args.query](spark or create_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
