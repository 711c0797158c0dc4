"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack."""

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.llm import stages

STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("line_dedup", stages.delete_copied_lines),
    ("near_duplicates", stages.keep_one_of_each_class),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents`, `labels` and `benchmark` tables in `sf_dir` and return the packed output."""
    return stages.run_stages(spark, [stage_fn for _, stage_fn in STAGES], sf_dir)
