"""Run one of the corpus queries on a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from medialytics.llm import queries
from medialytics.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.quality_scores,
        queries.deduplicated_lines,
        queries.shingle_components,
        queries.source_mix,
        queries.packed_pieces,
        queries.stored_tokens,
        queries.token_totals,
        queries.nearest_embeddings,
        queries.top_inner_products,
        queries.embedding_clusters,
        queries.infilling_examples,
        queries.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="medialytics.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, dest="query", metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder with the tables as NAME.parquet"
        )
        subparser.add_argument(
            "--save", required=True, help="new folder for the result"
        )
    for name, file_type in (("stored_tokens", "token"), ("archived_pages", "WARC")):
        subparsers.choices[name].add_argument(
            "--out", required=True, help=f"new folder for the {file_type} files"
        )
    subparsers.choices["token_totals"].add_argument(
        "--out", help="folder of the ledger; reuse it for later deliveries"
    )
    options = vars(parser.parse_args(argv))
    query, master, data_dir, result_dir = (
        options.pop(name) for name in ("query", "master", "data", "save")
    )
    QUERIES[query](build_session(master), data_dir, **options).write.parquet(result_dir)


if __name__ == "__main__":
    main()
