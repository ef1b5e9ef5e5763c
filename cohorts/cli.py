"""Command-line interface: ``python -m cohorts JOB --data FOLDER --out FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import SparkSession

from cohorts.operators.scaling import METHODS as SCALING_METHODS
from cohorts.options import DEFAULTS, Options
from cohorts.plans import (
    accounts,
    evaluation,
    features,
    history,
    ingest,
    log,
    matrix,
    models,
    recommendations,
    runs,
    streams,
)
from cohorts.session import build_session
from cohorts.sources.store import Store
from cohorts.streaming.batches import run_available_now
from cohorts.streaming.history import compact_history
from cohorts.workspace import scratch_space


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _print_superseded_parts(store: Store) -> None:
    """Print the folders of an output folder that no current table needs. Nothing is removed."""
    for folder in store.superseded_parts():
        print(folder)


BATCH_JOBS = _discover_jobs(
    runs,
    ingest,
    log,
    matrix,
    features,
    models,
    evaluation,
    recommendations,
    history,
    accounts,
)
STREAM_JOBS = _discover_jobs(streams)
STORE_JOBS = {
    "superseded_parts": _print_superseded_parts,
    "compact_history": compact_history,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("cohorts").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    if arguments.job in STORE_JOBS:
        STORE_JOBS[arguments.job](Store(spark, arguments.out_dir))
        return
    options = Options(
        **{field.name: getattr(arguments, field.name) for field in fields(Options)}
    )
    run_job = _run_batch if arguments.job in BATCH_JOBS else _run_stream
    with scratch_space():
        run_job(spark, arguments, options)


def _run_batch(
    spark: SparkSession, arguments: argparse.Namespace, options: Options
) -> None:
    """Run a batch job and publish its result under the job name, unless the job already wrote it."""
    store = Store(spark, options.out_dir)
    initial_snapshot = store.snapshot()
    result_df = BATCH_JOBS[arguments.job](spark, arguments.data, options)
    snapshot = store.snapshot()
    written_tables = snapshot.changed_since(initial_snapshot)
    # A no-op run writes no tables and returns one written by an earlier run.
    candidate_tables = written_tables or snapshot.manifest["tables"]
    if arguments.job not in written_tables and not any(
        result_df.sameSemantics(snapshot.read(name)) for name in candidate_tables
    ):
        result_df = store.put(arguments.job, result_df)
    result_df.show(arguments.show, truncate=40)
    final_snapshot = store.snapshot()
    for name in final_snapshot.changed_since(initial_snapshot):
        print(f"{name}: {final_snapshot.folders(name)[-1]}")


def _run_stream(
    spark: SparkSession, arguments: argparse.Namespace, options: Options
) -> None:
    reader_options = (
        {"maxFilesPerTrigger": arguments.files_per_batch}
        if arguments.files_per_batch
        else {}
    )
    writer = STREAM_JOBS[arguments.job](
        spark, arguments.data, arguments.inbox, options, **reader_options
    )
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--out",
        dest="out_dir",
        required=True,
        help="folder that results are published to",
    )
    session.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )

    common = argparse.ArgumentParser(add_help=False, parents=[session])
    common.set_defaults(**vars(DEFAULTS))
    common.add_argument("--data", required=True, help="folder of input tables")
    common.add_argument(
        "--results",
        dest="results_dir",
        help="earlier results to take labels and models from",
    )
    common.add_argument(
        "--min-artist-plays",
        type=int,
        help="drop artists with fewer plays (%(default)s)",
    )
    common.add_argument(
        "--min-user-plays",
        type=int,
        help="then drop users with fewer plays (%(default)s)",
    )
    common.add_argument(
        "--k", type=int, help="number of k-means clusters (%(default)s)"
    )
    common.add_argument(
        "--biclusters", type=int, help="number of biclusters (%(default)s)"
    )
    common.add_argument(
        "--seed", type=int, help="seed of every random draw (%(default)s)"
    )
    common.add_argument(
        "--row-limit", type=int, help="trial run: use only this many rows of the log"
    )
    common.add_argument(
        "--user-sample", type=int, help="trial run: use only this many random users"
    )
    common.add_argument(
        "--skip-k-search",
        dest="search_k",
        action="store_false",
        help="do not score other k",
    )
    common.add_argument(
        "--k-range",
        type=int,
        nargs=2,
        metavar=("FROM", "TO"),
        help="the k to score (3 10)",
    )
    common.add_argument(
        "--scaling",
        choices=SCALING_METHODS,
        help="how features are scaled (%(default)s)",
    )
    common.add_argument(
        "--mini-batch",
        action="store_true",
        help="train centres on small random batches",
    )
    common.add_argument(
        "--epochs", type=int, help="number of mini-batches (%(default)s)"
    )
    common.add_argument(
        "--batch-size", type=int, help="users in a mini-batch (%(default)s)"
    )
    common.add_argument(
        "--components",
        type=int,
        help="principal components to project on (%(default)s)",
    )
    common.add_argument(
        "--top-artists", type=int, help="length of artist lists (%(default)s)"
    )
    common.add_argument(
        "--recommendations", type=int, help="songs per account (%(default)s)"
    )
    common.add_argument(
        "--silhouette-tolerance",
        type=float,
        help="allowed error; 0 is exact (%(default)s)",
    )

    batch = argparse.ArgumentParser(add_help=False, parents=[common])
    batch.add_argument(
        "--show",
        type=int,
        default=10,
        help="number of result rows to print (%(default)s)",
    )
    stream = argparse.ArgumentParser(add_help=False, parents=[common])
    stream.add_argument("--inbox", required=True, help="folder in which files arrive")
    stream.add_argument(
        "--files-per-batch", type=int, help="take at most this many files in one batch"
    )
    stream.add_argument(
        "--every",
        help="keep running with this interval, like '1 minute'; else catch up and stop",
    )

    parser = argparse.ArgumentParser(
        prog="cohorts", description="Segment listeners and recommend songs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for jobs, parent in (
        (BATCH_JOBS, batch),
        (STREAM_JOBS, stream),
        (STORE_JOBS, session),
    ):
        for name, job in jobs.items():
            docstring = inspect.getdoc(job)
            subparsers.add_parser(
                name,
                parents=[parent],
                help=docstring.splitlines()[0],
                description=docstring,
            )
    return parser
