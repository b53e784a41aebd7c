"""Run a corpus report and save its result: ``python -m halfstar.llm <report> <data> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from halfstar.llm import queries
from halfstar.session import build_session
from halfstar.sources.store import publish_table

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Publish the report specified in ``argv`` and show its first rows."""
    parser = argparse.ArgumentParser(
        prog="halfstar.llm", description="Reports on a text corpus."
    )
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and the other tables"
    )
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    publish_table(
        REPORTS[args.report](spark, args.data), args.output, args.report
    ).show()


if __name__ == "__main__":
    main()
