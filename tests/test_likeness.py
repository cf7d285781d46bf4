"""Likeness, phrase search, period vocabularies and mixed lines, against plain loops."""

import datetime as dt
import itertools
import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from wordloom.operators.neighbours import nearest
from wordloom.plans import mixed, periods

LINES = "line_id long, book string, lang string, line_no long, text string, loaded_at timestamp"


@pytest.fixture
def save(spark, tmp_path):
    """Writes tables with the given lines: (book, lang, text), optionally with a time."""

    def write(lines, stopwords=()):
        noon = dt.datetime(2026, 3, 16, 12)
        rows = [(i * 7, line[0], line[1], i, line[2], line[3] if len(line) > 3 else noon) for i, line in enumerate(lines)]
        tables = {
            "text_lines": (rows, LINES),
            "languages": ([("en",), ("de",)], "lang_code string"),
            "stopword_entries": ([("en", w) for w in stopwords], "lang_code string, entry string"),
        }
        for name, (data, schema) in tables.items():
            spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def made_up(n, pick, letters="abcd", longest=6):
    return ["".join(pick.choice(letters) for _ in range(pick.randint(1, longest))) for _ in range(n)]


@pytest.mark.parametrize("block", [3, 500])
def test_nearest_by_brute_force(spark, block):
    pick = random.Random(1)
    vectors = {f"{g}{n}": (g, [float(pick.randint(0, 2)) for _ in range(3)]) for g in "xy" for n in range(17)} | {"alone": ("z", [1.0] * 3)}
    items = spark.createDataFrame([(g, n, v) for n, (g, v) in vectors.items()], "lang_code string, name string, vector array<double>")
    want = set()
    for name, (group, vector) in vectors.items():
        apart = [(round(float(np.mean(np.abs(np.subtract(vector, v)))), 6), n) for n, (g, v) in vectors.items() if g == group and n != name]
        want |= {(group, name, rank, n, d) for rank, (d, n) in enumerate(sorted(apart)[:5], 1)}
    got = nearest(items, 5, block=block).collect()
    assert {(r.lang_code, r.name, r["rank"], r.neighbour, round(r.distance, 6)) for r in got} == want


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_any_range_of_days_within_five_percent(spark, save, tmp_path):
    pick, first = random.Random(5), dt.datetime(2026, 2, 20, 23, 59)
    days = [{f"w{'abcdefghij'[d % 10]}{''.join(pick.choice('klmnopqrst') for _ in range(4))}" for _ in range(400)} for d in range(30)]
    root = save([("B", "en", " ".join(sorted(words)), first + dt.timedelta(days=d)) for d, words in enumerate(days)])
    got = {(r.period, r.first_day): r.distinct_words_estimate for r in periods.vocabulary_size_by_period(spark, root, f"{tmp_path}/store").collect()}
    exact = {}
    for d, words in enumerate(days):
        day = (first + dt.timedelta(days=d)).date()
        for key in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            exact[key] = exact.get(key, set()) | words
    assert got.keys() == exact.keys()
    assert all(abs(got[k] / len(exact[k]) - 1) < 0.05 for k in exact)
    for _ in range(10):
        low, high = sorted(pick.choices(range(30), k=2))
        (row,) = periods.vocabulary_size_between(spark, f"{tmp_path}/store", *((first + dt.timedelta(days=d)).date() for d in (low, high))).collect()
        assert abs(row.distinct_words_estimate / len(set().union(*days[low : high + 1])) - 1) < 0.05
    periods.store_daily_vocabulary(spark, root, f"{tmp_path}/store", (first.date(), first.date()))
    assert spark.read.parquet(f"{tmp_path}/store").count() == 30


def test_language_switches_by_all_labelings(spark, save):
    pick = random.Random(6)
    known = {"en": "the cat sat the cat ran", "de": "die katze sass die katze lief die"}
    some = "the cat sat die katze lief new".split()
    lines = [" ".join(pick.choice(some) for _ in range(pick.randint(0, 8))) for _ in range(25)] + ["the cat the cat the cat die katze die katze die katze die katze"[:60]]
    root = save([("B", "EN", known["en"]), ("B", "de", known["de"]), *(("B", None, x) for x in lines), ("B", None, None)])
    counts = {c: Counter(t.split()) for c, t in known.items()}
    distinct = len(set().union(*counts.values()))

    def cost(words, labels):
        each = (math.log((sum(counts[c].values()) + distinct) / (counts[c][w] + 1)) for w, c in zip(words, labels))
        return sum(each) + 1.5 * sum(a != b for a, b in zip(labels, labels[1:]))

    found = {}
    for r in mixed.language_switches_in_lines(spark, root, switch_cost=1.5).collect():
        found.setdefault(r.line_id, []).append((r.start_pos, r.lang_code, r.words))
    switched = 0
    for i, text in enumerate([*known.values(), *lines]):
        words, stretches = text.split(), sorted(found.pop(i * 7, []))
        labels = [code for _, code, n in stretches for _ in range(n)]
        assert len(labels) == len(words) and all(a[0] + a[2] == b[0] and a[1] != b[1] for a, b in zip(stretches, stretches[1:]))
        if len(words) <= 12 and words:
            assert cost(words, labels) <= min(cost(words, x) for x in itertools.product(counts, repeat=len(words))) + 1e-9
        switched += len(stretches) > 1
    assert not found and switched


def test_cheapest_stretches_of_many_lines_at_once():
    pick = np.random.default_rng(9)
    sizes = np.append(pick.integers(1, 12, 100_000), 50_000)
    pos, cost = np.concatenate([np.arange(n) + 1 for n in sizes]), pick.random((sizes.sum(), 8)) * 3
    started = time.process_time()
    begins, language = mixed.cheapest_stretches(sizes, pos, cost, 1.0)
    assert time.process_time() - started < 30
    first = np.cumsum(sizes) - sizes
    assert begins[first].all() and ((language[1:] != language[:-1]) | (pos[1:] == 1) == begins[1:]).all()
    for line in [*range(200), len(sizes) - 1]:
        rows = slice(first[line], first[line] + sizes[line])
        ways = np.zeros(8)
        for word, row in enumerate(cost[rows]):
            ways = np.minimum(ways, ways.min() + 1.0 * (word > 0)) + row
        chosen = cost[rows][np.arange(sizes[line]), language[rows]].sum() + begins[rows].sum() - 1
        assert math.isclose(chosen, ways.min(), rel_tol=1e-9)
