"""Corpus jobs by name: each takes the session and the folder of tables.

The folder holds one Parquet dataset per table: documents, pages, benchmark
and labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.clustering import cluster_vectors
from bazaar.llm.decontamination import contamination
from bazaar.llm.html_text import extract_main_text
from bazaar.llm.language import identify_language, language_profiles
from bazaar.llm.licenses import scan_licenses
from bazaar.llm.line_dedup import without_repeated_lines
from bazaar.llm.mixing import mix_sources
from bazaar.llm.ngram_lm import score_texts
from bazaar.llm.quality import MEASURES, judge_quality
from bazaar.llm.resampling import resample
from bazaar.llm.sharding import shard_of, shuffle_into_shards
from bazaar.llm.simhash import near_duplicates
from bazaar.llm.toxicity import learn_toxicity, score_toxicity
from bazaar.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold from 0 of each row, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 3:1:2 mix of one and a half times the corpus takes from each document."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document after a full shuffle into 16 written shards."""
    seed = 23
    written = shuffle_into_shards(_table(spark, folder, "documents"), fresh_dir(spark, "shards"), shards=16, seed=seed)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), 17, seed).alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the certified rules keep it."""
    judged = judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page."""
    texts = extract_main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold of four is kept out of the profiles."""
    docs = _table(spark, folder, "documents")
    found = identify_language(docs, language_profiles(docs.filter(_fold("doc_id", 4) != 2)))
    return found.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = scan_licenses(_table(spark, folder, "documents"))
    both = F.array_sort(F.array_distinct(F.concat("phrase_labels", "notice_labels")))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(both, ",").alias("labels"),
        "score",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that match an earlier line, and those lines' numbers."""
    return without_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "removed_lines", "text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; one fold of five is kept out of the training."""
    fold = _fold("doc_id", 5)
    scored = score_texts(_table(spark, folder, "documents"), fold != 1)
    return scored.select("doc_id", (fold == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document for the benchmark's vocabulary, and the ranks of the tenth that is drawn."""
    drawn = resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10, least_words=20)
    return drawn.select(F.col("doc_id").cast("long").alias("doc_id"), "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every usable embedding among eight, with exact distances and the centroid's hash."""
    found = cluster_vectors(_table(spark, folder, "embeddings"), clusters=8, rounds=10)
    name = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", name.alias("centroid_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; one fold of four is kept out of the lexicon."""
    docs = _table(spark, folder, "documents")
    model = learn_toxicity(docs.filter(_fold("doc_id", 4) != 2), _table(spark, folder, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
