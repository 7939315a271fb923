"""Run a corpus report from the command line: ``python -m orderflow.llm REPORT DATA_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from orderflow.llm.queries import REPORTS
from orderflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report named in ``argv`` (default: ``sys.argv[1:]``) and show or save the result."""
    parser = argparse.ArgumentParser(
        prog="orderflow.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        subparser.set_defaults(report=report)
        subparser.add_argument("data_dir", help="a folder with documents.parquet")
        subparser.add_argument(
            "--output", metavar="PATH", help="new Parquet folder; default: show rows"
        )
    args = parser.parse_args(argv)
    result = args.report(build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
