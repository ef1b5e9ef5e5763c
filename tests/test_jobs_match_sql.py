"""Check that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from cohorts.cli import BATCH_JOBS
from cohorts.sources.schemas import TABLE_SCHEMAS
from tests import awkward_data
from tests.support import NO_BROADCAST, assert_matches_sql, settings, write_inputs

# Jobs must also be correct with Spark's defaults for the settings that ``build_session`` overrides.
SPARK_DEFAULTS = {
    "spark.sql.unionOutputPartitioning": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
}


def get_job_sql(job_name: str) -> str | None:
    module = f"{BATCH_JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job_name.upper(), None
    )


@pytest.fixture(scope="module")
def cases(spark, medium_data, tmp_path_factory):
    """Map each case to a session and data directory. Broadcast joins are disabled for the edge-case data."""
    edge_case_tables = awkward_data.tables()
    empty_tables = {
        **dict.fromkeys(TABLE_SCHEMAS, ()),
        "saved_model": edge_case_tables["saved_model"],
    }
    no_broadcast_session = spark.newSession()
    with settings(no_broadcast_session, NO_BROADCAST | SPARK_DEFAULTS):
        yield {
            "samples": (spark, medium_data),
            "awkward": (
                no_broadcast_session,
                write_inputs(
                    spark, tmp_path_factory.mktemp("awkward"), **edge_case_tables
                ),
            ),
            "empty": (
                spark,
                write_inputs(spark, tmp_path_factory.mktemp("empty"), **empty_tables),
            ),
        }


@pytest.fixture(scope="module")
def comparisons(request, cases):
    """Map each selected test to a future. Comparisons run concurrently because each leaves most cores idle."""

    def compare(case: str, name: str) -> None:
        session, data_dir = cases[case]
        assert_matches_sql(
            BATCH_JOBS[name](session, data_dir), get_job_sql(name), data_dir
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (params["case"], params["name"]): pool.submit(compare, **params)
            for params in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in BATCH_JOBS if get_job_sql(name)])
@pytest.mark.parametrize("case", ["samples", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, case, name):
    comparisons[case, name].result()
