"""Test running a query from the command line."""

from weekone.llm.__main__ import main


def test_writes_query_result_to_output_path(spark, sample_dir, tmp_path):
    main(
        [
            "quality_verdicts",
            f"--data-dir={sample_dir}",
            f"--output={tmp_path}/verdicts",
        ]
    )

    assert spark.read.parquet(f"{tmp_path}/verdicts").where("kept").count() > 0
