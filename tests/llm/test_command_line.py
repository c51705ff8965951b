"""Tests for the corpus command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from nichescout.llm.__main__ import main
from nichescout.llm.queries import license_report
from tests.llm.corpus_helpers import collect_row_counts


def test_writes_result_and_fails_if_output_path_exists(spark, small_sample, tmp_path):
    args = ["license_report", small_sample, str(tmp_path / "report")]
    main(args, spark)
    output_df = spark.read.parquet(args[-1])
    assert collect_row_counts(output_df) == collect_row_counts(
        license_report(spark, small_sample)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(args, spark)
