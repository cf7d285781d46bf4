"""Toxicity by the nearest labelled examples.

Examples and documents are TF-IDF vectors over terms that tell toxic from other
examples, and one more term for the length of the text, as a term that stands
once in a long text says less than one that fills a short one.  The nearest
examples by exact cosine vote with their closeness as weight; they are also the
evidence for the score.  How votes turn into a probability is learnt from the
examples, each judged by the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+").findall
#: The term that counts all words of a text, and its weight.
LENGTH, LENGTH_WEIGHT = "", 2.0


def terms(text: str, wanted: Set[str] | None = None) -> dict[str, int]:
    """Lower-case words of ``text`` and their first four and five letters
    (marked with a star), with the number of times each occurs, and the number of
    all words under ``LENGTH``.  With ``wanted``, only terms in there count, and a
    text that has none of them gives nothing."""
    words = WORDS(text.lower())
    distinct = set(words)
    starts = {word[:size] + "*" for size in (4, 5) for word in distinct if len(word) > size}
    if wanted is not None:
        distinct, starts = distinct & wanted, starts & wanted
        if not distinct and not starts:
            return {}
    counts = Counter(words)
    found = {word: counts[word] for word in distinct} | {LENGTH: len(words)}
    for word, n in counts.items() if starts else ():
        for size in (4, 5):
            if len(word) > size and (start := word[:size] + "*") in starts:
                found[start] = found.get(start, 0) + n
    return found


def telling_terms(examples: DataFrame, least: float = 10.0, odds: float = 5.0) -> list[str]:
    """Terms whose presence goes with the label: a log-likelihood ratio of at
    least ``least`` and odds that differ by a factor of ``odds`` or more.
    ``examples`` has ``toxic`` and ``terms``, an array without repeats."""
    sizes = examples.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")).first()
    n1, n0 = float(sizes["toxic"]), float(sizes["other"])
    counts = examples.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(F.count_if("toxic").cast("double").alias("a"), F.count_if(~F.col("toxic")).cast("double").alias("b"))
    a, b, share = F.col("a"), F.col("b"), n1 / max(1.0, n1 + n0)
    ratio = (a + 0.5) * (n0 - b + 0.5) / ((b + 0.5) * (n1 - a + 0.5))
    gain = sum(F.when(x > 0, x * F.ln(x / ((a + b) * part))).otherwise(0.0) for x, part in ((a, share), (b, 1 - share)))
    chosen = counts.where(((ratio >= odds) | (ratio <= 1 / odds)) & (2 * gain >= least))
    return sorted(row["term"] for row in chosen.select("term").collect())


class Index:
    """Inverted lists of unit vectors in blocks of examples.

    For every term and block the largest weight is known, so the sum over a
    document's terms bounds the cosine with any example of the block.  Blocks
    are visited from the highest bound on, and the search ends, with the exact
    nearest examples, when no bound exceeds the last of those found.
    """

    def __init__(self, ids: list[int], labels: list[bool], vectors: list[dict[str, float]], block: int = 512):
        self.ids, self.labels = np.array(ids, np.int64), np.array(labels, float)
        self.block, self.blocks = block, -(-len(ids) // block)
        lists: dict[str, list[tuple[int, float]]] = {}
        for row, vector in enumerate(vectors):
            for term, weight in vector.items():
                lists.setdefault(term, []).append((row, weight))
        self.lists = {}
        for term, entries in lists.items():
            rows, weights = np.array([r for r, _ in entries]), np.array([w for _, w in entries])
            bounds = np.zeros(self.blocks)
            np.maximum.at(bounds, rows // self.block, weights)
            self.lists[term] = rows, weights, np.searchsorted(rows, np.arange(self.blocks + 1) * self.block), bounds

    def nearest(self, vector: dict[str, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest examples that share a term."""
        lists = [(weight, *self.lists[term]) for term, weight in vector.items() if term in self.lists]
        bounds = sum((weight * most for weight, _, _, _, most in lists), np.zeros(self.blocks))
        rows, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= (cosines[-1] if len(cosines) == k else 0):
                break
            sums = np.zeros(self.block)
            for weight, at, weights, cuts, _ in lists:
                part = slice(cuts[block], cuts[block + 1])
                sums[at[part] - block * self.block] += weight * weights[part]
            hit = np.flatnonzero(sums)
            rows, cosines = np.append(rows, hit + block * self.block), np.append(cosines, sums[hit])
            best = np.lexsort((rows, -cosines))[:k]
            rows, cosines = rows[best], cosines[best]
        return rows, cosines


class Model:
    """Scores texts by the ``k`` nearest of ``examples`` (id, term counts, label).
    ``scale`` turns the log-odds of votes into those of the score."""

    def __init__(self, examples: list[tuple[int, dict[str, int], bool]], idf: dict[str, float], scale: tuple[float, float] = (1.0, 0.0), k: int = 15):
        self.idf, self.scale, self.k = idf, scale, k
        # Examples with the same strongest term, often of one language, share a block.
        full = [(self._unit(found), i, label) for i, found, label in examples if found]
        full.sort(key=lambda example: (example[2], max((w, t) for t, w in example[0].items() if t != LENGTH)[1]))
        self.vectors = [vector for vector, _, _ in full]
        self.index = Index([i for _, i, _ in full], [label for _, _, label in full], self.vectors)
        rest = [label for _, found, label in examples if not found]
        self.base = (sum(rest) + 0.1) / (len(rest) + 1)

    def _unit(self, counts: dict[str, int]) -> dict[str, float]:
        weights = {t: (1 + np.log(n)) * self.idf[t] for t, n in counts.items() if t in self.idf}
        norm = np.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()} if norm else {}

    def _votes(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Log-odds of the share of toxic examples, weighted by closeness."""
        prior = 0.8
        share = (cosines @ self.index.labels[rows] + prior * self.base) / (cosines.sum() + prior)
        return float(np.log(share / (1 - share)))

    def judge(self, text: str) -> tuple[float, list[int]]:
        """Score between 0 and 1 and the ids of the nearest examples."""
        vector = self._unit(terms(text, self.idf.keys()))
        if not vector:
            return self.base, []
        rows, cosines = self.index.nearest(vector, self.k)
        slope, offset = self.scale
        return float(1 / (1 + np.exp(-slope * self._votes(rows, cosines) - offset))), self.index.ids[rows].tolist()

    def calibrate(self) -> tuple[float, float]:
        """The ``scale`` that fits the examples' labels best when each is judged by
        the others: a logistic regression, held near (1, 0) where examples are few."""
        votes = []
        for row, vector in enumerate(self.vectors):
            rows, cosines = self.index.nearest(vector, self.k + 1)
            others = np.flatnonzero(rows != row)[: self.k]
            votes.append((self._votes(rows[others], cosines[others]), 1.0))
        x, start = np.array(votes).reshape(-1, 2), np.array([1.0, 0.0])
        scale = start
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ scale))
            slope = x.T @ (p - self.index.labels) + 0.1 * (scale - start)
            scale = scale - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        return float(scale[0]), float(scale[1])


@lru_cache(maxsize=1)
def _model(key: tuple) -> Model:
    examples, idf, scale = key
    return Model([(i, dict(found), label) for i, found, label in examples], dict(idf), scale)


def document_shares(docs: DataFrame, chosen: list[str]) -> dict[str, float]:
    """Inverse document frequency of each chosen term over all of ``docs``."""
    wanted = frozenset(chosen)

    def count(batches):
        found, n = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                found.update(terms(text.as_py() or "", wanted).keys())
            n += batch.num_rows
        found[None] = n
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {row["term"]: row["n"] for row in rows}
    return {t: float(np.log((1 + found.get(None, 0)) / (1 + found.get(t, 0))) + 1) for t in chosen}


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> tuple:
    """A model from ``labels`` (``doc_id`` and ``toxic``) of at most
    ``max_rows`` documents, taken by hash; term frequencies cover all ``docs``.

    Of documents that repeat an id, the text with the lowest hash is the example,
    and a document with different labels counts as toxic.  Without labels every
    text gets the same score."""
    some = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(some), "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.min_by("text", F.xxhash64("text")).alias("text")).checkpoint()

    def counts(wanted: Set[str] | None):
        def of(batches):
            for batch in batches:
                found = [terms(text.as_py(), wanted) for text in batch["text"]]
                kept = [list(f.keys() - {LENGTH}) if wanted is None else list(f) for f in found]
                numbers = [[f[t] for t in names] for f, names in zip(found, kept)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].cast(pa.int64()), batch["toxic"], pa.array(kept, pa.list_(pa.string())), pa.array(numbers, pa.list_(pa.int64()))],
                    ["doc_id", "toxic", "terms", "counts"],
                )

        return texts.mapInArrow(of, "doc_id bigint, toxic boolean, terms array<string>, counts array<bigint>")

    chosen = telling_terms(counts(None))
    idf = document_shares(docs, chosen) | {LENGTH: LENGTH_WEIGHT} if chosen else {}
    rows = sorted(counts(frozenset(chosen)).collect())
    examples = tuple((row["doc_id"], tuple(sorted(zip(row["terms"], row["counts"]))), row["toxic"]) for row in rows)
    return examples, tuple(idf.items()), _model((examples, tuple(idf.items()), (1.0, 0.0))).calibrate()


def judge(text: Column, model: tuple) -> Column:
    """``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) of each
    text.  A text without telling terms, an empty or null one too, gets the
    share of toxic examples among those that have none either."""

    def of(texts: pa.Array) -> pa.Array:
        known = _model(model)
        scores, evidence = zip(*(known.judge(t.as_py() or "") for t in texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return F.arrow_udf(of, "struct<score: double, evidence: array<bigint>>").asNondeterministic()(text)
