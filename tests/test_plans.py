"""Properties of the physical plans and of the per-language jobs."""

from pyspark.sql import functions as F

from wordloom.operators import frequency as freq
from wordloom.plans import lines as jobs


def _executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_stopwords_are_removed_by_a_broadcast_anti_join(spark, small):
    plan = _executed(jobs.word_counts_by_language(spark, small))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_no_python_in_the_word_pipeline(spark, small):
    for df in (jobs.word_counts_by_language(spark, small), jobs.language_summary(spark, small)):
        plan = _executed(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_ranking_never_moves_a_vocabulary_into_one_partition(spark, small):
    plan = _executed(jobs.sort_by_frequency(spark, small))
    assert "SinglePartition" not in plan


def test_top_words_limit_each_group_before_the_shuffle(spark, small):
    plan = _executed(jobs.top_words_by_language(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_language_summary_equals_one_corpus_summary_per_language(spark, small):
    per_language = {r.lang_code: (r.top_words, r.total_words) for r in jobs.language_summary(spark, small).collect()}
    for lang, (top, total) in per_language.items():
        one = jobs.corpus_summary(spark, small, lang=lang).collect()[0]
        assert (one.top_words, one.total_words) == (top, total), lang


def test_total_equals_number_of_content_words(spark, small):
    total = jobs.total_words(spark, small).collect()[0].total_words
    assert total == jobs.remove_stopwords(spark, small).count()


def test_results_do_not_depend_on_partitioning(spark, small):
    counts = jobs.language_counts(spark, small)
    want = sorted(freq.summarize(counts, 10).collect())
    for n in (1, 5):
        got = sorted(freq.summarize(counts.repartition(n), 10).collect())
        assert got == want


def test_ranks_are_one_to_n_per_language(spark, small):
    ranked = jobs.sort_by_frequency(spark, small)
    stats = ranked.groupBy("lang_code").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.count("*").alias("n"))
    for r in stats.collect():
        assert r.lo == 1 and r.hi == r.n


def test_every_job_with_reference_sql_is_in_the_catalog():
    from wordloom.plans.catalog import JOBS
    from wordloom.plans.sql import reference_sql

    assert set(reference_sql()) <= set(JOBS)
