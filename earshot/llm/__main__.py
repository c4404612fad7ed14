"""Run a corpus operator with its production settings over a folder of Parquet tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from earshot.llm import queries
from earshot.session import build_session

COMMANDS = (
    queries.url_verdicts,
    queries.page_texts,
    queries.toxicity_scores,
    queries.line_dedup,
    queries.jaccard_groups,
    queries.document_fingerprints,
    queries.bm25_search,
    queries.source_mix,
    queries.sequence_packing,
    queries.orc_token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid arguments print the usage message without starting Spark."""
    parser = ArgumentParser(prog="python -m earshot.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("folder", help="folder of the Parquet tables")
        subparser.add_argument("result", help="new Parquet folder for the result")
        if query is queries.orc_token_files:
            subparser.add_argument("output", help="new folder for the token files")
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    result_path = options.pop("result")
    query(build_session(), **options).write.parquet(result_path)


if __name__ == "__main__":
    main()
