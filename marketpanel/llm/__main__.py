"""Apply one text operator to a directory of tables and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from marketpanel.llm import queries
from marketpanel.runtime.session import build_session

JOBS = (
    queries.page_texts,
    queries.stated_licenses,
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.nearest_neighbours,
    queries.sentence_piece_ids,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m marketpanel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
