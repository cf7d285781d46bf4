"""Statistics, sketches and language identification against brute force."""

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from conftest import sf_dir
from wordloom.operators import language_id, sketches, stats
from wordloom.plans import analysis
from wordloom.plans import lines as lines_jobs


def _zipf_brute(counts):
    c = np.array(sorted(counts, reverse=True), dtype=float)
    r = np.arange(1, len(c) + 1, dtype=float)
    a = float((c * np.log(r)).sum())
    n = c.sum()
    grid = np.arange(0.01, 5.0 + 1e-12, 1e-4)
    ll = [-s * a - n * math.log(float((r ** -s).sum())) for s in grid]
    return float(grid[int(np.argmax(ll))])


def test_zipf_exponent_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for lang, size, skew in (("aa", 30, 1.1), ("bb", 400, 0.7), ("cc", 2, 1.0)):
        for i in range(size):
            rows.append((lang, f"w{i}", max(1, int(1000 / (i + 1) ** skew) + rnd.randrange(3))))
    rows.append(("dd", "alone", 5))
    counts = spark.createDataFrame(rows, "lang_code string, word string, freq long")
    got = {r.lang_code: r for r in stats.zipf_exponent(counts).collect()}
    assert "dd" not in got
    for lang in ("aa", "bb", "cc"):
        want = _zipf_brute([f for g, _, f in rows if g == lang])
        assert abs(got[lang].s - want) <= 1e-3 * want + 1e-4, (lang, got[lang].s, want)
        assert got[lang].vocabulary == sum(1 for g, _, _ in rows if g == lang)


def test_misra_gries_bounds_on_skewed_partitions(spark):
    rnd = random.Random(11)
    words = []
    for _ in range(20000):
        k = int(rnd.paretovariate(1.1))
        words.append(("xx", f"w{k}"))
    df = spark.createDataFrame(words, "lang_code string, word string").repartition(7)
    capacity = 50
    # Small folds: every task prunes many times.
    est = {r.word: r.freq_estimate for r in sketches.approx_top_words(df, 10, capacity=capacity, fold_rows=300).collect()}
    exact = {}
    for _, w in words:
        exact[w] = exact.get(w, 0) + 1
    n = len(words)
    bound = n / (capacity + 1)
    for w, e in est.items():
        assert exact[w] <= e <= exact[w] + bound
    tenth = sorted(exact.values(), reverse=True)[9]
    for w, f in exact.items():
        if f > tenth + 2 * bound:
            assert w in est


def test_approx_top_words_within_stated_bounds(spark, medium):
    got = analysis.approx_top_words_by_language(spark, medium).collect()
    counts = lines_jobs.language_counts(spark, medium)
    exact = {(r.lang_code, r.word): r.freq for r in counts.collect()}
    totals = {}
    for (lang, _), f in exact.items():
        totals[lang] = totals.get(lang, 0) + f
    for r in got:
        f = exact[(r.lang_code, r.word)]
        assert f <= r.freq_estimate <= f + 0.001 * totals[r.lang_code]


def test_approx_distinct_within_five_percent(spark, medium):
    got = {r.lang_code: r.distinct_words_estimate for r in analysis.approx_vocabulary_size_by_language(spark, medium).collect()}
    exact = {r.lang_code: r.distinct_words for r in analysis.vocabulary_size_by_language(spark, medium).collect()}
    assert got.keys() == exact.keys()
    for lang, n in exact.items():
        assert abs(got[lang] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, medium):
    got = {r.lang_code: r for r in analysis.approx_word_frequency_quantiles_by_language(spark, medium).collect()}
    by_lang = {}
    for r in lines_jobs.language_counts(spark, medium).collect():
        by_lang.setdefault(r.lang_code, []).append(r.freq)
    for lang, values in by_lang.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = getattr(got[lang], name)
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right") - 1
            target = q * (n - 1)
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.01 * n + 1, (lang, name)


def test_detect_by_stopwords_tie_and_no_hits(spark):
    lines = spark.createDataFrame(
        [(1, "the le the"), (2, "the le"), (3, "nothing here"), (4, "")], "line_id long, text string"
    )
    stop = spark.createDataFrame([("en", "the"), ("fr", "le"), ("fr", "la")], "lang_code string, word string")
    got = {r.line_id: (r.detected_lang, r.hits) for r in language_id.detect_by_stopwords(lines, stop).collect()}
    assert got == {1: ("en", 2), 2: (None, 1), 3: (None, 0), 4: (None, 0)}


def test_classifier_held_out_accuracy(spark, medium):
    predicted = analysis.predict_missing_languages(spark, medium)
    lines = spark.read.parquet(os.path.join(medium, "text_lines.parquet"))
    truth = lines.select("line_id", F.lower(F.trim("lang")).alias("truth"), F.size(
        F.filter(F.split(F.regexp_replace(F.lower("text"), r"[\t\x0B\f0-9+\p{P}]", ""), "[ \r\n]"), lambda w: w != "")
    ).alias("n"))
    held = predicted.join(truth, "line_id").where((F.col("line_id") % 10 == 0) & (F.col("n") >= 5))
    agg = held.agg(F.avg((F.col("predicted_lang") == F.col("truth")).cast("double")).alias("acc"), F.count("*").alias("n")).collect()[0]
    assert agg.n > 0 and agg.acc >= 0.95


def test_vocabulary_statistics_are_consistent(spark):
    root = sf_dir("sf0.001")
    vocab = {r.lang_code: r for r in analysis.vocabulary_size_by_language(spark, root).collect()}
    spectrum = analysis.frequency_spectrum_by_language(spark, root).collect()
    totals = {}
    for r in spectrum:
        totals[r.lang_code] = totals.get(r.lang_code, 0) + r.freq * r.words
    assert totals == {k: v.total_words for k, v in vocab.items()}


def test_distinctive_words_match_brute_force(spark):
    rows = [("en", "fox", 9), ("en", "the", 20), ("de", "the", 18), ("de", "katze", 7), ("en", "owl", 1), ("de", "fox", 1)]
    counts = spark.createDataFrame(rows, "lang_code string, word string, freq long")
    got = {(r.lang_code, r.word): r.z for r in stats.distinctive_words(counts, k=10).collect()}
    n = sum(f for _, _, f in rows)
    for (lang, word), z in got.items():
        y = {(g, w): f for g, w, f in rows}
        yi = y.get((lang, word), 0)
        yw = sum(f for g, w, f in rows if w == word)
        ni = sum(f for g, _, f in rows if g == lang)
        yo, no = yw - yi, n - ni
        delta = math.log((yi + yw) / (ni + n - yi - yw)) - math.log((yo + yw) / (no + n - yo - yw))
        assert abs(z - delta / math.sqrt(1 / (yi + yw) + 1 / (yo + yw))) < 1e-9
    top_en = [w for (g, w), _ in sorted(got.items(), key=lambda kv: -kv[1]) if g == "en"]
    assert top_en[0] == "fox"
