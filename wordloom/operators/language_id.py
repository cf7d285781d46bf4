"""Language identification of lines.

Two methods:

* ``detect_by_stopwords`` counts, for each line, the words that equal an
  entry of each language's stopword list and picks the language with the
  most hits (none on a tie).  It is one broadcast join and two aggregates.
* ``train_classifier`` fits a multinomial naive Bayes model on hashed word
  counts with Spark MLlib; the fit is a distributed aggregate and
  prediction is a map over the lines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import words_array


def detect_by_stopwords(lines: DataFrame, stopwords: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Per line: detected_lang (most stopword hits; null on no hits or a
    tie) and hits (that maximum, 0 if none).  ``stopwords`` holds
    (lang_code, word) for every candidate language."""
    words = lines.select(id_col, F.explode_outer(words_array("text")).alias("word"))
    stop = stopwords.select(F.col("lang_code").alias("_lang"), "word").distinct()
    hits = (
        words.join(stop, "word", "left")
        .groupBy(id_col, "_lang")
        .agg(F.count(F.lit(1)).alias("_hits"))
    )
    ranked = hits.groupBy(id_col).agg(
        F.sort_array(
            F.collect_list(F.when(F.col("_lang").isNotNull(), F.struct("_hits", "_lang"))), asc=False
        ).alias("_r")
    )
    top = F.try_element_at("_r", F.lit(1))
    second = F.try_element_at("_r", F.lit(2))
    tie = second.isNotNull() & (second["_hits"] == top["_hits"])
    return ranked.select(
        id_col,
        F.when(top.isNull() | tie, F.lit(None).cast("string")).otherwise(top["_lang"]).alias("detected_lang"),
        F.coalesce(top["_hits"], F.lit(0)).cast("long").alias("hits"),
    )


def with_words(lines: DataFrame) -> DataFrame:
    """``lines`` plus ``words``: the line's words as an array, empty for a null text."""
    return lines.withColumn("words", F.coalesce(words_array("text"), F.array().cast("array<string>")))


def train_classifier(labelled: DataFrame, num_features: int = 1 << 16, smoothing: float = 1.0) -> PipelineModel:
    """Fit a language model on lines with ``words`` and ``lang_code``."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="lang_code", outputCol="label", handleInvalid="error"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
            NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        ]
    )
    return pipeline.fit(labelled.where(F.size("words") > 0))


def predict(model: PipelineModel, lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Per line: predicted_lang, or null when the line has no words."""
    labels = model.stages[0].labels
    hashing = model.stages[1]
    bayes = model.stages[2]
    scored = bayes.transform(hashing.transform(lines))
    named = IndexToString(inputCol="prediction", outputCol="_pred", labels=labels).transform(scored)
    return named.select(
        id_col,
        F.when(F.size("words") > 0, F.col("_pred")).alias("predicted_lang"),
    )
