"""Corpus jobs: each reads the tables under a folder and returns the result for all their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.fertility import judge_fertility
from meterline.llm.inner_product import largest_inner_products
from meterline.llm.jaccard import similar_documents
from meterline.llm.language import identify_language
from meterline.llm.line_dedup import remove_repeated_lines
from meterline.llm.mixing import mix_sources
from meterline.llm.packing import pack_documents
from meterline.llm.personal_data import find_personal_data
from meterline.llm.ranking import rank_documents
from meterline.llm.repetition import collapse_repetition
from meterline.llm.sampling import held_out
from meterline.llm.toxicity import score_toxicity
from meterline.llm.vectors import near_duplicate_vectors


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, by source weights 1, 2, 3 in turn."""
    return mix_sources(_documents(spark, sf_dir)).select("doc_id", "size", "source_size", "target", "taken")


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.95 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def shingle_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return similar_documents(_documents(spark, sf_dir), width=3, percent=90)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers of every document."""
    return find_personal_data(_documents(spark, sf_dir))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones; a fixed quarter is held out from training."""
    docs = _documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, labels).withColumn("held_out", held_out(F.col("doc_id")))


def fertility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and repetition counts, tokenizer measures and the verdict on every document, with bands by language."""
    return judge_fertility(_documents(spark, sf_dir), group=F.col("lang"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier passages of three lines or more."""
    return remove_repeated_lines(_documents(spark, sf_dir))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return pack_documents(_documents(spark, sf_dir), with_ids=False)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from labelled ones; a fixed quarter is held out from training."""
    docs = _documents(spark, sf_dir)
    return identify_language(docs, docs.where(~held_out(F.col("doc_id")))).withColumn("held_out", held_out(F.col("doc_id")))


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth one."""
    return largest_inner_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest one, and checksums of all runs and of the text without repetition."""
    found = collapse_repetition(docs)
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS length, r.start AS start, r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.length")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
