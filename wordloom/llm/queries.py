"""The operators over a folder of tables, with production parameters.

Every function takes the session and the folder and returns the whole result.
Token ranks come from the folder that the environment variable TOKENIZER_DIR
names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import decontaminate, infill, lines, manifest, passages, quality, simhash, tokenize, toxicity, vectors


def _ranks(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digest of
    the ids and digest of the decoded text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = docs.select("doc_id", tokenize.round_trip(F.col("text"), _ranks(ranks_path)).alias("both")).select("doc_id", "both.*")
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Documents and tokens within every context limit, over all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return tokenize.context_limits(docs.select(tokenize.count(F.col("text"), _ranks(ranks_path)).alias("n_tokens")))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of four-word shingles of every document, and its group of
    documents within four bits."""
    groups = simhash.near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links of every embedding at a cosine of 0.95 or more, and its group."""
    return vectors.near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), threshold=0.95)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of the benchmark that stands in a document, up to a twentieth of it edited."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return decontaminate.find_leaks(docs, benchmark)


def _fold(folds: int) -> Column:
    """A fixed number from 0 to ``folds`` - 1 for each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    weights, offset = quality.learn(docs, labels.where(_fold(5) != 0), threshold=0.3)
    return docs.select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), quality.score(F.col("text"), weights, offset).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document with the examples that speak for it; a third
    of the labels is held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.learn(docs, labels.where(_fold(3) != 1))
    judged = docs.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), toxicity.judge(F.col("text"), model).alias("judged"))
    return judged.select("doc_id", "held_out", "judged.score", (F.col("judged.score") >= 0.7).cast("int").alias("predicted"), "judged.evidence")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with passages that an earlier one has too: where they
    stand, and the documents that keep them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return passages.merged_passages(passages.repeated_passages(docs)).drop("text_hash")


def infilling_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut at line ends for filling in its middle, and digests of
    the output and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    cut = docs.select("doc_id", infill.fill_in_middle(F.col("text"), F.col("doc_id"), seed=7).alias("cut")).select("doc_id", "cut.*")
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its lines counted, before and after those went that an
    earlier document has, and a digest of what is left."""
    docs = lines.drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Merkle root of the documents, the proof of each and whether it still
    holds once half of the documents have lost their line breaks."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaf, claimed = (manifest.digest_of(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text) for text in (F.col("text"), changed))
    proved = manifest.prove(docs.select("doc_id", "source", leaf.alias("leaf"), claimed.alias("claimed")))
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"), "folded_root", "verified")
