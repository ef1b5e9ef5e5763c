"""Command-line interface for the corpus reports: ``python -m cohorts.llm REPORT --data FOLDER --out FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohorts.llm import queries
from cohorts.session import build_session
from cohorts.workspace import scratch_space

REPORTS = (
    queries.secret_spans,
    queries.warc_round_trip,
    queries.word_piece_counts,
    queries.source_mixture,
    queries.language_predictions,
    queries.shard_assignments,
    queries.simhash_components,
    queries.packed_sequences,
    queries.quality_verdicts,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report and write it as Parquet."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder of input tables")
    common.add_argument("--out", required=True, help="new folder for the report")
    common.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    parser = argparse.ArgumentParser(
        prog="cohorts.llm", description="Apply a corpus operator to a whole table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        summary = inspect.getdoc(report).splitlines()[0]
        subparsers.add_parser(
            report.__name__, parents=[common], help=summary
        ).set_defaults(report=report)

    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    with scratch_space():
        arguments.report(spark, arguments.data).write.parquet(arguments.out)


if __name__ == "__main__":
    main()
