"""From raw documents to token ids for training, in five stages.

Each stage gets the documents that the one before it kept and is written as
Parquet before the next one starts.  With a folder for the stages, a run that
failed goes on after the last stage that is complete there.

    python corpus_pipeline.py /data/tables [/data/stages]

reads ``documents``, ``labels`` and ``benchmark`` below that folder and the
token ranks from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import storage
from wordloom.llm import decontaminate, passages, quality, simhash, tokenize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches 0.3; null texts count as empty."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    weights, offset = quality.learn(docs, labels, threshold=0.3)
    return docs.where(quality.score(docs["text"], weights, offset) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.
    Documents without an id stay.  Rows that repeat an id are judged each by its
    own text, so none goes whose text no other row keeps."""
    text_hash = F.xxhash64("text")
    groups = simhash.near_duplicates(docs.select("doc_id", "text", text_hash.alias("text_hash")), words=4, max_bits=4, keep=("text_hash",))
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("copy_id"), "text_hash").alias("copies")
    same = (docs["doc_id"] == F.col("copies.copy_id")) & (F.xxhash64(docs["text"]) == F.col("copies.text_hash"))
    return docs.join(copies, same, "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has."""
    return passages.remove_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.remove_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every document."""
    return tokenize.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """The result of the last stage.

    Stages are written to ``folder``, and those already complete there are used
    as they are; by default it is a new one below ``spark.checkpoint.dir``.  A
    stage that this run has written is removed when the next one is complete."""
    folder = folder or storage.shared_path(spark, "corpus", uuid.uuid4().hex)
    paths = [spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}") for name, _ in STAGES]
    files = paths[0].getFileSystem(spark._jsc.hadoopConfiguration())
    complete = [n for n, path in enumerate(paths, 1) if files.exists(path.suffix("/_SUCCESS"))]
    done = max(complete, default=0)
    docs = spark.read.parquet(paths[done - 1].toString() if done else f"{sf_dir}/documents.parquet")
    for n in range(done, len(STAGES)):
        STAGES[n][1](spark, docs, sf_dir).write.mode("overwrite").parquet(paths[n].toString())
        docs = spark.read.parquet(paths[n].toString())
        if n > done:
            files.delete(paths[n - 1], True)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    result = run(session, *sys.argv[1:])
    print(f"{result.count()} documents in {result.inputFiles()[0].rsplit('/', 1)[0]}")
