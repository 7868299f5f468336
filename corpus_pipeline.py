"""From crawled documents to token ids: filter, deduplicate, decontaminate and encode a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridgap.llm import bpe, decontaminate, quality_model, quality_rules, simhash, tables

# Each stage takes (spark, docs, base_dir); all but the last return the columns of their input.
STAGES = [
    ("quality_classifier", quality_model.keep_good),
    ("quality_rules", quality_rules.keep_by_rules),
    ("near_duplicates", simhash.keep_one_copy),
    ("benchmark_leaks", decontaminate.drop_leaking),
    ("token_ids", bpe.add_token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the landed documents; each result is written and read back before the next."""
    docs = tables.documents(spark, base_dir)
    for name, stage in STAGES:
        docs = tables.written(stage(spark, docs, base_dir), name)
    return docs
