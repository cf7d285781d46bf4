"""Infilling texts, repeated lines and the Merkle manifest, against plain loops."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import infill, lines, manifest

# Made-up rows: nulls, empty texts, repeated ids, markers inside a text, characters of one to four bytes.
ROWS = [
    (1, "b", "Menu | Home\nfirst text é中\U0001f600\nlast"),
    (2, "a", " menu | HOME\t\nsecond\nsecond\n\n"),
    (2, "a", "twice the same id\nMenu | Home"),
    (3, None, None),
    (4, "a", ""),
    (5, "a", "\n"),
    (None, "b", "Menu | Home\nno id"),
    (6, "b", "holds <M> itself\n" * 3),
    (7, "a", "Menu | home"),
    (8, "é", "\r\nüber \n" * 4000),
    *((n, "a", f"row {n}\nof many rows\n") for n in range(20, 45)),
]
SCHEMA = "doc_id long, source string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("n_lines", F.lit("clashing name"))


def test_wide_characters_convert_every_cut():
    text = "aé中\U0001f600 b\n中"
    wide = infill.WideCharacters(np.frombuffer(text.encode(), np.uint8))
    cuts = [len(text[:n].encode()) for n in range(len(text) + 1)]
    assert wide.to_bytes(np.arange(len(text) + 1)).tolist() == cuts
    assert wide.to_chars(np.array(cuts)).tolist() == list(range(len(text) + 1))


@pytest.mark.parametrize("by_line", [True, False])
def test_infilling_by_plain_loop(docs, by_line):
    cut = docs.select("doc_id", "text", infill.fill_in_middle(F.col("text"), F.col("doc_id"), seed=7, percent=80, lines=by_line).alias("c"))
    rows = cut.select("doc_id", "text", "c.*", infill.restore(F.col("c.output"), F.col("c.form")).alias("restored")).collect()
    forms = set()
    for r in rows:
        text = r.text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text) if by_line else list(text)
        digest = sha(f"7:{'' if r.doc_id is None else r.doc_id}")
        draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        plain = not text or "<M>" in text or draws[2] % 100 >= 80
        start, end = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:start], units[start:end], units[end:]))
        form = "plain" if plain else "spm" if draws[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if plain else (len(prefix), len(middle))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) == (len(units), form, *sizes, output, text)
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_perfect_hash_numbers_every_key_once():
    pick = np.random.default_rng(3)
    keys = np.unique(pick.integers(0, 1 << 63, (5000, 2), np.uint64).view(lines.HASH).ravel())
    keys["low"][:100] = 7  # keys that differ in one half only
    place = lines.PerfectHash(keys)
    assert sorted(place(keys)) == list(range(len(keys)))
    arrays = lines.LineArrays(keys, np.arange(len(keys)), np.arange(len(keys)) + 9)
    documents, first = arrays.look_up(keys)
    assert documents.tolist() == list(range(len(keys))) and first.tolist() == [n + 9 for n in range(len(keys))]
    others = pick.integers(0, 1 << 63, (5000, 2), np.uint64).view(lines.HASH).ravel()
    assert not arrays.look_up(others)[0].any()


@pytest.mark.parametrize("shards", [1, 5])
def test_repeated_lines_by_plain_loop(docs, shards):
    def key(line):
        return line.strip(" \t\n\v\f\r").encode().lower()

    holders = {}
    for doc_id, _, text in ROWS:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(line.strip(" \t\n\v\f\r")) >= 10:
                holders.setdefault(key(line), set()).add(doc_id)
    want = []
    for doc_id, _, text in ROWS:
        whole = (text or "").split("\n")
        kept = [x for x in whole if doc_id is None or doc_id == min(holders.get(key(x), {doc_id}))]
        want.append((doc_id, "\n".join(kept), len(whole), len(whole) - len(kept)))
    got = lines.drop_repeated_lines(docs, shards=shards)
    assert got.columns == ["doc_id", "source", "text", "n_lines", "n_dropped"]
    assert sorted(map(repr, map(tuple, got.drop("source").collect()))) == sorted(map(repr, want))
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def root_and_ways(digests):
    """The root of a run-of-three tree, and each leaf's (place, run) on every level."""
    ways, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 3] for i in range(0, len(digests), 3)]
        for leaf, pos in enumerate(at):
            ways[leaf].append((pos % 3, runs[pos // 3]))
            at[leaf] = pos // 3
        digests = [sha("".join(run)) for run in runs]
    return digests[0], ways


@pytest.mark.parametrize("broadcast", [0, 5, 50_000])
def test_manifest_by_plain_loop(docs, monkeypatch, broadcast):
    monkeypatch.setattr(manifest, "BROADCAST_NODES", broadcast)
    changed = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    leaf, claimed = (manifest.digest_of(F.col("doc_id"), F.col("source"), t) for t in (F.col("text"), changed))
    got = manifest.prove(docs.select("doc_id", "source", leaf.alias("leaf"), claimed.alias("claimed"))).collect()

    def digest(*values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for doc_id, source, text in ROWS:
        now = text + "!" if text is not None and doc_id is not None and doc_id % 2 == 0 else text
        groups.setdefault(source, []).append((doc_id is not None, doc_id, digest(doc_id, source, text), digest(doc_id, source, now)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: root_and_ways([r[2] for r in sorted(groups[s])]) for s in order}
    root, upper = root_and_ways([trees[s][0] for s in order])
    want = []
    for source, above in zip(order, upper):
        for (_, doc_id, leaf, folded), way in zip(sorted(groups[source]), trees[source][1]):
            proof = []
            for place, run in way + above:
                proof += run[:place] + run[place + 1 :]
                folded = sha("".join([*run[:place], folded, *run[place + 1 :]]))
            want.append((doc_id, leaf, trees[source][0], root, "".join(proof), folded, folded == root))
    rows = [(*r[:4], r.proof.hex(), *r[5:]) for r in got]
    assert sorted(map(repr, rows)) == sorted(map(repr, want))
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_one_row_and_of_none(spark):
    leaf = manifest.digest_of(F.lit(1), F.lit(None))
    one = spark.range(1).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("source"), leaf.alias("leaf"), leaf.alias("claimed"))
    (row,) = manifest.prove(one).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == sha("1:1-") and row.proof == b"" and row.verified
    assert manifest.prove(one.limit(0)).collect() == []
