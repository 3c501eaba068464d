"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the documents schema. The first stage
filters out null, empty and very short texts; see the individual operators for how later stages would handle them.
"""

from pyspark.sql import DataFrame, SparkSession

from trackmill.llm.corpus import read_table
from trackmill.llm.decontamination import drop_contaminated
from trackmill.llm.line_dedup import remove_repeated_lines
from trackmill.llm.near_dedup import drop_near_duplicates
from trackmill.llm.quality import drop_low_quality
from trackmill.llm.queries import build_training_pieces
from trackmill.sources.storage import materialize, release_scratch_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the per-language threshold derived from the labels table."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line passages, keeping the first occurrence, and drop documents left empty."""
    return remove_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 4096-token sequences, returning one row per piece with its position and token IDs."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_scratch_tables(input_df)
    return docs
