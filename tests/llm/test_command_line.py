"""Test that the CLI writes the requested report."""

from cohorts.llm.__main__ import main
from cohorts.llm.queries import quality_verdicts
from tests.support import assert_rows


def test_writes_report_as_parquet(spark, small_data, tmp_path):
    main(["quality_verdicts", "--data", small_data, "--out", str(tmp_path / "report")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "report")),
        quality_verdicts(spark, small_data),
    )
