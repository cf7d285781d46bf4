"""The corpus pipeline on small made-up tables.  It stands at the top of the repository."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n, seed):
    """Made-up words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abdeiklmnoprstu") for _ in range(pick.randint(2, 9))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)


def left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_no_text_goes_that_no_other_row_keeps(spark):
    x, y = prose(80, 1), prose(80, 2)
    docs = frame(spark, [(3, y), (5, x), (5, y), (9, x), (None, x), (7, None), (8, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert left(kept) == sorted([(3, y), (5, x), (None, x), (7, None)], key=repr)


def test_passages_are_cut_only_from_the_row_that_has_them(spark):
    shared, own, other = prose(70, 3), prose(40, 4), prose(150, 5)
    kept = corpus_pipeline.cut_repeated_passages(spark, frame(spark, [(1, shared), (2, f"{own} {shared}"), (2, other)]), "")
    assert [(i, t.strip()) for i, t in left(kept)] == sorted([(1, shared), (2, own), (2, other)])


def test_a_stopped_run_goes_on_after_its_last_stage(spark, tmp_path, monkeypatch):
    frame(spark, [(1, "one"), (2, "two")]).write.parquet(f"{tmp_path}/documents.parquet")
    calls = []

    def stage(name, fails=False):
        def run(spark, docs, sf_dir):
            calls.append(name)
            if fails:
                raise RuntimeError("lost")
            return docs.where(f"doc_id > {len(calls) - 2}")

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c")])
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages").count() == 0
    assert calls == ["a", "b", "c", "c"]


def test_whole_pipeline_also_on_empty_tables(spark, tmp_path):
    docs = frame(spark, [(n, prose(60, n)) for n in range(30)])
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(20)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, prose(20, 99))], "item_id long, text string")
    for name, empty in (("some", False), ("none", True)):
        for table, rows in {"documents": docs, "labels": labels, "benchmark": benchmark}.items():
            (rows.limit(0) if empty else rows).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        result = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert result.columns == ["doc_id", "tokens"] and result.count() <= (0 if empty else 30)
