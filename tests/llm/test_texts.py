"""Operators on texts, on small made-up rows with odd ones among them."""

import os
import random
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from wordloom.llm import bpe, decontaminate, passages, quality, simhash, tokenize, toxicity

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
DOCS = "doc_id long, text string, score string"


def words(n, seed):
    """Made-up words."""
    pick = random.Random(seed)
    return ["".join(pick.choice("abdeiklmnoprstu") for _ in range(pick.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, None, "x"), (2, "", None), (3, " \n\t ", "x"), (4, "it's  10½ cafés \U0001f600\n\n ok ", "x"), (4, "two", "x"), (None, "two", "x")]
    return spark.createDataFrame([*rows, (9, " ".join(words(30_000, 1)), "long")], DOCS)


def test_encoder_equals_tiktoken():
    ranks = bpe.read_ranks(RANKS)
    encoder, decoder = bpe.Encoder(ranks, max_bytes=20_000), bpe.Decoder(ranks)
    encoder.transducer.max_states = 300  # so that full tables start anew
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(5)
    for _ in range(2000):
        text = "".join(pick.choice("aAbeE 'stn  \n\té中文\U0001f6001٣.,!ß́‍") for _ in range(pick.randint(0, 60)))
        ids = encoder.encode(text)
        assert ids == known.encode_ordinary(text)
        assert decoder.decode(ids) == text
    text = " ".join(words(3000, 2) * 2)
    assert encoder.encode(text) == encoder.encode(text) == known.encode_ordinary(text)


def test_many_texts_encoded_at_once_equal_tiktoken():
    ranks = bpe.read_ranks(RANKS)
    encoder = bpe.Encoder(ranks, max_bytes=200_000)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(6)
    texts = [" ".join(words(200, seed)) + pick.choice(["", " ", "\n", "\n\n  x", " é中文'll 12", "b" * 1500]) for seed in range(300)]
    texts += ["", "".join(words(400, 7)), "".join(words(400, 7)) + "\n a", "\n", " "]
    for size in (100, len(texts)):
        encoded = [[i for ids in stretches for i in ids] for at in range(0, len(texts), size) for stretches in encoder.encode_all(texts[at : at + size])]
        assert encoded == list(map(known.encode_ordinary, texts))
    assert len(encoder.transducer._states) > 100  # steps that many words need are kept


def test_words_are_encoded_faster_together():
    ranks, new = bpe.read_ranks(RANKS), words(40_000, 8)
    one, other = bpe.Encoder(ranks), bpe.Encoder(ranks)
    started = time.process_time()
    for word in new[:2000]:
        one.encode("a " + word)
    alone = (time.process_time() - started) / 2000
    started = time.process_time()
    other.encode("a " + " ".join(new))
    assert (time.process_time() - started) / len(new) < alone / 4


def test_text_stream_carries_unfinished_characters():
    stream = bpe.Utf8Stream()
    assert "".join(stream.feed(bytes([b])) for b in "aé\U0001f600".encode()) + stream.close() == "aé\U0001f600"


def test_documents_survive_the_round_trip(spark, odd_docs):
    encoded = tokenize.encode_documents(odd_docs, RANKS).withColumn("back", tokenize.decode(F.col("tokens"), RANKS))
    want = sorted((repr(r.doc_id), r.text or "") for r in odd_docs.collect())
    assert sorted((repr(r.doc_id), r.back) for r in encoded.collect()) == want
    assert tokenize.encode_documents(odd_docs.limit(0), RANKS).count() == 0


def test_context_limits_by_brute_force(spark):
    lengths = [0, 3, 3, 5, 2000, 4000, 4000]
    rows = tokenize.context_limits(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        within = [n for n in lengths if n <= r.context_limit]
        assert (r.documents_within, r.tokens_within, r.total_tokens) == (len(within), sum(within), sum(lengths))
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths)


def test_simhash_groups_by_brute_force(spark, odd_docs):
    groups = {(r.doc_id, r.fp): r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert groups[1, 0] == groups[2, 0] == groups[3, 0] == 1
    assert {c for (i, _), c in groups.items() if i is None} == {4}
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [3, 1000])
def test_close_fingerprints_are_all_connected(spark, crowd):
    pick = random.Random(3)
    centres = [pick.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for c in centres for _ in range(8)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "fp long"), crowd=crowd).collect()

    def groups(pairs):
        group = {x: {x} for x in signed}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
        return {frozenset(g) for g in group.values()}

    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 4 for r in links)
    assert groups((r.a, r.b) for r in links) == groups(close)


def test_words_are_hashed_whole():
    long = b"a" * (5 << 19)
    texts = [b"one", b"two", b"TWO", b" one x", long + b"b", long + b"c", b"two " + long + b"B"]
    hashes, text = passages.word_hashes(texts)
    one, two, upper, again, x, b, c, after, same = hashes.tolist()
    assert text.tolist() == [0, 1, 2, 3, 3, 4, 5, 6, 6]
    assert (one, two, b) == (again, upper, same) and after == two and len({one, two, x, b, c}) == 5


def test_repeated_passages_stay_in_their_first_document(spark):
    shared, other = words(60, 10), words(90, 11)
    edited = [*shared[:30], "changed", *shared[31:]]
    own = {i: words(80, 20 + i) for i in range(1, 7)}
    docs = {
        1: own[1][:40] + shared + own[1][40:],
        2: own[2] + shared,
        3: own[3][:7] + edited + own[3][7:],
        4: own[4] + shared[:30],  # too short to count
        5: other + other,  # repeats only itself
        6: own[6],
    }
    rows = [(i, " ".join(w), "x", 0) for i, w in docs.items()] + [(7, None, "x", 0), (8, "", "x", 0), (None, " ".join(shared), "x", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_chars long")
    found = {r.doc_id: r for r in passages.merged_passages(passages.repeated_passages(frame)).collect()}
    assert set(found) == {2, 3} and found[2].first_doc_ids == [1]
    assert [tuple(s) for s in found[2].spans] == [(80, 140)]
    left = {r.doc_id: r for r in passages.remove_repeats(frame).collect()}
    assert left[2].text.split() == own[2] and left[2].n_chars == len(left[2].text)
    assert all(left[i].text == " ".join(docs[i]) for i in (1, 4, 5, 6)) and left[7].text is None and left[8].text == ""
    assert passages.repeated_passages(frame.limit(0)).count() == 0
    plan = passages.remove_repeats(frame)._jdf.queryExecution().optimizedPlan().toString()
    assert "texts(CASE WHEN isnotnull(__spans" in plan  # texts that stay whole are not sent to Python


def test_text_beside_a_repeated_passage_stays_in_the_first_document_that_has_it(spark):
    shared, beside = words(60, 40), words(40, 41)
    docs = {1: words(50, 42) + shared + words(50, 43), 2: words(50, 44) + shared + beside, 3: words(50, 45) + shared + beside}
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in passages.remove_repeats(frame).collect()}
    assert left == {1: docs[1], 2: docs[2][:50] + beside, 3: docs[3][:50]}


@pytest.mark.parametrize("others", [0, 100])
def test_every_edited_copy_is_compared_with_the_original(spark, others):
    shared = words(50, 500)
    docs = {0: words(50, 51) + shared + words(50, 52)}
    for i in range(1, 9):  # each differs from the original in one word, and from other copies in two
        docs[i] = words(50, 60 + i) + [*shared[: 5 * i], f"changed{i}", *shared[5 * i + 1 :]] + words(50, 80 + i)
    for i in range(100, 100 + others):  # a part too short to count
        docs[i] = words(50, 200 + i) + shared[5:45] + words(50, 700 + i)
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    found = {r.doc_id: r.first_doc_ids for r in passages.merged_passages(passages.repeated_passages(frame)).collect()}
    assert found == {i: [0] for i in range(1, 9)}


def edit_distance_within(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return min(row), row.index(min(row))


def test_edit_distance_by_brute_force():
    pick = random.Random(4)
    for _ in range(300):
        pattern, text = ("".join(pick.choice("abc") for _ in range(pick.randint(1, n))) for n in (12, 30))
        edits, end = decontaminate.best_match(pattern, text)
        want, at = edit_distance_within(pattern, text)
        assert edits == want and (end == at or edits == len(pattern))


def test_benchmark_passages_are_found_with_few_edits(spark):
    item = " ".join(words(40, 30))
    edited = item[:50] + "#" + item[51:120] + item[122:]
    texts = [f"before {item.upper()} after", f"x\n{edited}", item[: len(item) // 2], None, "", " ".join(words(50, 31))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(5, item), (6, item), (7, None), (8, ""), (9, "short")], "item_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.find_leaks(docs, benchmark).collect())
    assert found == [(0, 5, 7, 7 + len(item), 0), (1, 5, 2, 2 + len(edited), 3)]
    assert {r.doc_id for r in decontaminate.remove_leaked(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = ["Seven grey herons, at dawn?", " owl\u00a0", "...", "\u00a0", "", None]
    texts = ["(seven  grey herons, at dawn?)", "x seven grey\nherons, at dawn? y", "sixtyseven grey herons, at dawn?", "An owl's owlet: OWL", "knowl... owls", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.find_leaks(docs, benchmark).collect())
    assert found == [(1, 0, 2, 29, 0), (3, 1, 3, 6, 0), (3, 1, 16, 19, 0)]
    assert {r.doc_id for r in decontaminate.remove_leaked(docs, benchmark).collect()} == {0, 2, 3, 4, 5}


def test_quality_ranks_held_out_documents(spark):
    good = [(i, " ".join(words(60, 100 + i)), 1) for i in range(60)]
    poor = [(i, " ".join(w.upper() + "!!" for w in words(60, 100 + i)), 0) for i in range(60, 100)]
    rows = spark.createDataFrame([*good, *poor, (200, None, None)], "doc_id long, text string, quality int")
    weights, offset = quality.learn(rows.drop("quality"), rows.where("doc_id % 2 = 0"))
    scored = rows.withColumn("score", quality.score(F.col("text"), weights, offset)).collect()
    assert all((r.score >= 0.3) == bool(r.quality) for r in scored if r.quality is not None)
    assert all(0 <= r.score <= 1 for r in scored)
    assert quality.learn(rows.drop("quality"), rows.limit(0))[1] == 0


def test_quality_learns_from_every_label(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("some plain words").alias("text"), F.lit(1).alias("quality"))
    # Only one document, whichever it is, is labelled as poor.
    for poor in (7, 12_345, 29_999):
        labels = rows.withColumn("quality", F.when(F.col("doc_id") == poor, 0).otherwise(1))
        docs = rows.withColumn("text", F.when(F.col("doc_id") == poor, "SHOUTED !!!! $$$$").otherwise(F.col("text")))
        weights, offset = quality.learn(docs.drop("quality"), labels)
        low, high = (r[0] for r in spark.createDataFrame([("SHOUTED !!!! $$$$",), ("some plain words",)], "t string").select(quality.score(F.col("t"), weights, offset)).collect())
        assert low < 0.3 <= high


def test_quality_labels_meet_traits_instead_of_texts(spark):
    docs = spark.createDataFrame([(1, "some words"), (1, None), (2, "more"), (None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (None, 1)], "doc_id long, quality int")
    rows = quality.labelled_traits(docs, labels)
    assert sorted((r.good, r.traits) for r in rows.collect()) == [(True, quality.traits("")), (True, quality.traits("some words"))]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()  # what is below runs first
    assert plan.index("Join") < plan.index("MapInArrow")


def test_nearest_examples_by_brute_force():
    pick = np.random.default_rng(1)
    vectors = []
    for _ in range(300):
        some = pick.random(12) * (pick.random(12) < 0.3)
        vectors.append({str(t): w / np.linalg.norm(some) for t, w in enumerate(some) if w})
    index = toxicity.Index(list(range(300)), [False] * 300, vectors, block=32)
    for query in filter(None, vectors[:50]):
        cosines = np.array([sum(w * v.get(t, 0) for t, w in query.items()) for v in vectors])
        assert np.allclose(index.nearest(query, 15)[1], np.sort(cosines)[::-1][:15])


def test_toxicity_by_labelled_examples(spark):
    mild = [(i, " ".join(words(50, 300 + i)), 0) for i in range(80)]
    rude = [(i, " ".join([*words(50, 300 + i), "Grumbly", "snarlish"]), 1) for i in range(80, 120)]  # made-up insults
    rows = spark.createDataFrame([*mild, *rude, (500, None, None), (501, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn(rows.drop("toxic"), rows.where("doc_id % 2 = 0"))
    judged = rows.withColumn("j", toxicity.judge(F.col("text"), model)).collect()
    assert all((r.j.score >= 0.7) == bool(r.toxic) for r in judged)
    assert all(len(r.j.evidence) == 15 for r in judged if r.toxic)




def test_toxicity_depends_on_the_share_of_insults(spark):
    # Made-up insults that share their first letters only; harmless texts hold one now and then.
    def insults(n, seed):
        return ["grumb" + w for w in words(n, seed)]

    mild = [(i, " ".join(words(200, 300 + i) + insults(i % 3 == 0, i)), 0) for i in range(120)]
    rude = [(i, " ".join(words(200, 300 + i) + insults(8, i)), 1) for i in range(120, 160)]
    rows = spark.createDataFrame([*mild, *rude, *rude], "doc_id long, text string, toxic int")
    model = toxicity.learn(rows.drop("toxic"), rows.where("doc_id % 2 = 0"))
    judged = rows.withColumn("j", toxicity.judge(F.col("text"), model)).collect()
    assert all((r.j.score >= 0.7) == bool(r.toxic) for r in judged)
    assert len(model[0]) == 80


def test_toxicity_without_examples_or_documents(spark):
    rows = spark.createDataFrame([(1, "one", 0), (2, None, None)], "doc_id long, text string, toxic int")
    for docs, labels in ((rows, rows.limit(0)), (rows.limit(0), rows), (rows, rows)):
        model = toxicity.learn(docs.select("doc_id", "text"), labels)
        assert all(0 <= r.j.score < 0.7 for r in rows.select(toxicity.judge(F.col("text"), model).alias("j")).collect())
