"""From raw documents to token ids: the corpus pipeline.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps of
``docs``; the next stage reads that from Parquet. All but the last return the
columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import byte_pairs, decontaminate, exact_copies, quality, simhash
from tripyard.llm.jobs import table
from tripyard.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.drop_poor(docs, table(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents in which a benchmark passage stands."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def add_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids and their number."""
    return byte_pairs.encode(docs, byte_pairs.ranks_in()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("simhash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level bpe", add_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the folder's documents; every stage's result is kept as Parquet."""
    docs, target = table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        kept = f"{target}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
