"""Run one corpus query: `python -m fundwatch.llm QUERY --input FOLDER [--save FOLDER]`."""

import argparse
import inspect

from fundwatch.llm import queries
from fundwatch.session import build_session

QUERIES = (
    queries.archived_pages,
    queries.shared_lines,
    queries.packed_pieces,
    queries.token_round_trip,
    queries.exact_copies,
    queries.licence_matches,
    queries.nearest_vectors,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.near_copies,
    queries.word_forms,
    queries.compressed_vectors,
    queries.quality_verdicts,
)


def main() -> None:
    """Run the selected query and either save its result or print the first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m fundwatch.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        command.add_argument(
            "--input", required=True, help="folder of the corpus tables"
        )
        command.add_argument(
            "--save", help="write the whole result as Parquet to this new folder"
        )
        if "model_file" in inspect.signature(query).parameters:
            command.add_argument(
                "--model",
                help="JSON file of the model: used if it exists, else learnt and saved",
            )
        command.set_defaults(query=query, model=None)
    args = parser.parse_args()
    result = args.query(
        build_session(),
        args.input,
        **({"model_file": args.model} if args.model else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
