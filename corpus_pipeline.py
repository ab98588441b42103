"""Five-stage pipeline that cleans raw documents and encodes them as token IDs."""

from pyspark.sql import DataFrame, SparkSession

from weekone.llm import pipeline

STAGES = [
    ("toxicity", pipeline.drop_toxic),
    ("line_dedup", pipeline.drop_boilerplate),
    ("near_dedup", pipeline.drop_near_duplicates),
    ("decontamination", pipeline.drop_contaminated),
    ("byte_bpe", pipeline.tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Set ``work_dir`` to make the run resumable."""
    return pipeline.run_stages(spark, STAGES, sf_dir, work_dir)
