"""Command-line interface for the text operators: `python -m tickscale.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from tickscale.llm import queries
from tickscale.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m tickscale.llm",
        description="Apply one text operator to the documents of a data folder.",
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB", help="one of those below")
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", help="new folder for the result; else some rows are shown"
    )
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(f"tickscale-{args.job}"), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
