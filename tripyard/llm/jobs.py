"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, folder)``, reads whole tables and returns one row per
document or page. The operators return texts, spans, ids and files; the jobs
reduce them to counts and digests that are easy to compare between runs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import (
    byte_pairs,
    centroids,
    context_mixing,
    decontaminate,
    exact_copies,
    infill,
    licenses,
    main_text,
    quality,
    repeats,
    similar_sets,
    simhash,
    warc,
)
from tripyard.llm.batches import crc_remainder
from tripyard.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text, over all documents."""
    return exact_copies.find_copies(table(spark, folder, "documents"))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    groups = simhash.near_groups(table(spark, folder, "documents"))
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def byte_level_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of its decoded bytes."""
    return byte_pairs.round_trip_digests(table(spark, folder, "documents"), byte_pairs.ranks_in())


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands verbatim in the benchmark, and in which items."""
    documents, items = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    found = decontaminate.with_matches(documents.select("doc_id", "text"), items)
    n_hit = F.aggregate(
        "matches.spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + F.lit(1).cast("long")
    )
    return found.select(
        "doc_id",
        F.col("matches.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"),
        (F.size("matches.items") > 0).alias("contaminated"),
        F.col("matches.longest").alias("longest_match"),
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    trees = quality.train(documents, table(spark, folder, "labels").where(~quality.held_out()))
    return quality.with_scores(documents, trees).select(
        "doc_id",
        quality.held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"),
    )


def license_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document and where plain licence phrases stand."""
    found = licenses.with_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    every = F.col("licenses.detections")
    phrases, kept = F.filter(every, lambda d: d["phrase"]), F.filter(every, lambda d: d["kept"])

    def labels(detections):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return found.select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda d: d["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda d: d["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(kept).alias("labels"),
        # How sure the strongest detection is.
        F.coalesce(F.array_max(F.transform(kept, lambda d: d["strength"])) / 10, F.lit(0.0)).alias("score"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list the records that are read back."""
    archives = run_folder(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives, payloads=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = crc_remainder("doc_id", 7) == 2
    scored = context_mixing.with_scores(table(spark, folder, "documents"), ~held_out)
    return scored.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("token_score").alias("base_score"),
        (-F.col("bits") * F.log10(F.lit(2.0))).alias("score"),
        (F.col("bits") / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.with_main_text(table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand anywhere earlier."""
    cut = repeats.without_repeats(table(spark, folder, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-middle training, and rebuilt from that."""
    made = infill.with_infill(table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("infill.n_units").alias("n"),
        "infill.form",
        "infill.prefix_chars",
        "infill.middle_chars",
        F.sha2("infill.output", 256).alias("output_sha256"),
        F.sha2(infill.restored(), 256).alias("restored_sha256"),
    )


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable vector, how far it lies from the centroid, and the inertia."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    members, found = centroids.clusters(vectors)
    digests = [F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in found]
    digest = F.array(*digests)[F.col("cluster")] if digests else F.lit(None).cast("string")
    placed = centroids.with_inertia(members.select("vec_id", "cluster", "distance"))
    return placed.withColumn("centroid_sha256", digest)


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word shingles of every document, and its group of documents that share most of them."""
    groups = similar_sets.similar_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", F.col("component").alias("component_id"))
