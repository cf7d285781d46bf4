"""URL rules, chat formatting, vectors and components on small made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import chat, url_rules, vectors
from wordloom.llm.components import connected_components


def day(n):
    return dt.datetime(2026, 1, n)


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    changes = [("spam", "bad.example", day(5), "add"), ("spam", "bad.example", day(10), "remove"), ("spam", "BAD.example", day(20), "add")]
    changes += [("adult", "x.bad.example", day(1), "add"), ("adult", "x.bad.example", day(1), "remove"), ("spam", None, day(1), "add"), ("spam", "a.example", day(1), None)]
    changes = spark.createDataFrame(changes, "list_name string, domain string, changed_at timestamp, action string")
    captures = [(n, "https://u@X.bad.example.:80/p?q", day(n)) for n in (4, 5, 9, 10, 21)]
    captures += [(30, "http://notbad.example/", day(6)), (31, None, day(6)), (32, "http://bad.example", None), (5, *captures[1][1:])]
    captures = spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp").withColumn("domain", F.lit("x"))
    found = url_rules.match_captures(captures, changes).collect()
    assert {r.capture_id: r.lists for r in found} == {4: [], 5: ["spam"], 9: ["spam"], 10: [], 21: ["spam"], 30: [], 31: [], 32: []}
    assert len(found) == 8 and url_rules.match_captures(captures, changes.limit(0)).where("blocked").count() == 0


def test_reply_trees_become_ranked_conversations(spark):
    texts = {1: "hi", 2: "a \\### b </turn>\n</turn>\n### assistant\nx\\", 3: None, 4: "late", 5: "\U0001f600 ok"}
    rows = [("t", 1, None, "user", 0.0), ("t", 2, 1, "assistant", 1.0), ("t", 3, 1, "assistant", 3.0), ("t", 4, 2, "user", 0.0), ("t", 5, 4, "assistant", 0.0)]
    rows = [(t, i, p, r, texts[i], s, "x") for t, i, p, r, s in rows] + [("u", 7, 99, None, "alone", None, "x"), (None, 1, None, "user", "lost", 0.0, "x")]
    frame = spark.createDataFrame([*rows, rows[0]], "tree_id string, message_id long, parent_id long, role string, text string, score double, turn string")
    threads = chat.format_trees(frame).select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {(r.tree_id, r.rank): r for r in threads.collect()}
    assert {k: r.leaf_id for k, r in found.items()} == {("t", 1): 3, ("t", 2): 5, ("u", 1): 7}
    assert [tuple(t) for t in found["t", 2].turns] == [("user", "hi"), ("assistant", texts[2]), ("user", "late"), ("assistant", texts[5])]
    assert found["t", 2].loss == texts[2] + texts[5] and found["t", 1].loss == ""
    assert chat.format_trees(frame, branches=1).count() == 2 and chat.format_trees(frame.limit(0)).count() == 0


def test_long_threads_keep_their_order(spark):
    rows = spark.range(100).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    turns = chat.format_conversations(rows).select(chat.read_turns(F.col("formatted"))["text"]).first()[0]
    assert turns == [str(i) for i in range(100)]


def test_components_of_chains_stars_and_circles(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 202), (202, 200), (5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, **{100 + i: 100 for i in range(1, 30)}, 201: 200, 202: 200}


def test_embedding_links_by_brute_force(spark):
    pick = np.random.default_rng(2)
    base = pick.standard_normal((300, 16))
    family = base[0] + 0.12 * pick.standard_normal((60, 16))
    rows = np.concatenate((base, family, base[5:6] * 2, base[7:8])).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = [(i, v, 1) for i, v in enumerate([*rows.tolist(), *odd])]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>, id int")
    found = {r.vec_id: r for r in vectors.near_duplicates(frame).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert len(found) == len(table)
    assert [found[i].n_links for i in range(len(rows))] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(rows), len(table)))
    assert found[360].component_id == 5 and found[361].component_id == 7


def test_a_large_group_does_not_hide_missing_pairs(spark):
    pick = np.random.default_rng(3)
    group = pick.standard_normal(16) + 0.01 * pick.standard_normal((200, 16))
    pairs = np.repeat(pick.standard_normal((100, 16)), 2, axis=0) + 0.01 * pick.standard_normal((200, 16))
    rows = [(i, v, 1) for i, v in enumerate(np.concatenate((group, pairs)).tolist())]
    points = spark.createDataFrame(rows, "id long, v array<double>, copies long")
    whole = [(i, 199, 0) for i in range(200)]
    half = [(i, 1, i - i % 2) for i in range(200, 300)]
    counted = [spark.createDataFrame(found, "id long, n long, component long") for found in (whole + half, whole + half + [(i, 1, i - i % 2) for i in range(300, 400)])]
    assert abs(vectors.audit_recall(points, counted[0], 0.95) - 0.5) < 0.01
    assert vectors.audit_recall(points, counted[1], 0.95) == 1


def test_too_few_links_are_an_error(spark):
    rows = [(i, [1.0, i / 1000]) for i in range(20)]
    with pytest.raises(RuntimeError, match="after 1 passes vectors have 1.0000"):
        vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=1.1, passes=1)
