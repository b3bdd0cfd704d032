"""Hard negatives, nearest neighbours and source divergence against brute force on made-up rows."""

import random
import re
from collections import Counter, defaultdict
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from firnline.llm import divergence, hard_negatives, vantage, vectors
from tests.llm.odd_texts import odd_texts

DDL = "vec_id long, label int, embedding array<float>, rank string"


def odd_vectors(n=600, clusters=5, seed=3):
    """Clustered vectors with copies, ties, short, zero, null and non-finite ones, and a repeated row."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, 6))
    rows = [(i, i % 4, (centres[i % clusters] + rng.normal(size=6) * .2).round(1).tolist(), "x") for i in range(n)]
    for i in range(100, 250):  # many copies
        rows[i] = (i, i % 3, [1.0, 0.5, 0.0, 0.0, -1.0, 2.0], "x")
    for i, vector in enumerate([None, [], [0.0] * 6, [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] * 6,
                                [1.0, 2.0], [3000.0] * 6, [-3000.0] * 6]):
        rows += [(n + i, 1, vector, None), (1000 + 50 * i, 1, vector, None)]
    return rows + [(2000, None, [1.0] * 6, "x"), rows[7], rows[50]]


def usable(rows):
    ok = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    pad = lambda v: np.array([*v, *[0.0] * (6 - len(v))], np.float32).astype(float)
    return [(i, label, pad(v)) for i, label, v, _ in rows if ok(v)]


def brute_negatives(rows):
    rows = [(i, label, [floor(256 * x) for x in v]) for i, label, v in usable(rows) if label is not None]
    got = set()
    for anchor, label, a in {r[0]: r for r in rows if r[0] % 50 == 0}.values():
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            got |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return got


@pytest.mark.parametrize("slice_rows,block_rows", [(1024, 16_384), (16, 5)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, slice_rows, block_rows):
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rows = odd_vectors()
    table = spark.createDataFrame(rows, DDL)
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 50 == 0).collect()]
    want = brute_negatives(rows)
    assert set(got) == want and len(want) > 50
    assert hard_negatives.mine(table.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.mine(table, F.lit(None).cast("boolean")).count() == 0


def test_angles_enclose_scores():
    rng = np.random.default_rng(1)
    x, a, directions = (np.floor(rng.normal(size=(n, 5)) * 256) for n in (400, 50, 4))
    x[3] = 0
    search = hard_negatives.Search(None, None, a, hard_negatives._angles(a, directions), True, None, None, 1)
    for start in range(0, 400, 8):
        part = x[start:start + 8]
        least, most = search.score_bounds(hard_negatives._angles(part, directions), np.linalg.norm(part, axis=1))
        scores = a @ part.T
        assert (least <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most).all()


@pytest.mark.parametrize("shard_rows,leaf_rows,block_rows", [(32_768, 512, 16_384), (90, 8, 4)])
def test_nearest_neighbours_equal_brute_force(spark, monkeypatch, shard_rows, leaf_rows, block_rows):
    monkeypatch.setattr(vantage, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vantage, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rows = odd_vectors()
    table = spark.createDataFrame(rows, DDL)
    points = [(i, v) for i, _, v in usable(rows) if v.any()]
    want = set()
    for query, q in {i: (i, v) for i, v in points if i % 25 == 0}.values():
        away = sorted((np.sqrt(((q - v) ** 2).sum()), i) for i, v in points if i != query)[:10]
        want |= {(query, rank, i, d) for rank, (d, i) in enumerate(away, 1)}
    assert {tuple(r) for r in vantage.nearest(table, F.col("vec_id") % 25 == 0).collect()} == want
    some = {tuple(r)[::2] for r in vantage.nearest(table, F.col("vec_id") % 25 == 0, factor=3.0).collect()}
    assert len(some & {w[::2] for w in want}) > 0.5 * len(want)
    assert vantage.nearest(table.where("vec_id < 4"), F.lit(True)).count() == 12
    assert vantage.nearest(table.where("false"), F.lit(True)).count() == 0


def test_skyband_keeps_rows_with_few_dominators():
    rng = np.random.default_rng(2)
    n, lang_n, place = rng.integers(1, 9, 400), rng.integers(1, 30, 400), rng.permutation(400)
    dominators = [((n >= n[i]) & (lang_n <= lang_n[i]) & (place < place[i])).sum() for i in range(400)]
    assert sorted(divergence.skyband(n, lang_n, place, 7)) == [i for i in range(400) if dominators[i] < 7]
    assert len(divergence.skyband(n[:0], lang_n[:0], place[:0], 7)) == 0


def brute_divergence(rows, k):
    docs = [tuple(x or "" for x in row[:3]) for row in rows]
    words = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    held, count = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        held[lang].update(set(words(text)))
        count[lang, source].update(words(text))
        count[lang, None].update(words(text))
    got = set()
    for lang in held.keys() | {lang for _, lang, _ in docs}:
        terms = [t for t, n in held[lang].items() if n >= 3]
        share = {s: {t: 1 + 10 ** 9 * (c[t] + 1) // (sum(c[u] for u in terms) + len(terms)) for t in terms}
                 for (owner, s), c in count.items() if owner == lang}
        f = lambda p, q: (p - q) ** 2 // q
        for source in share.keys() - {None}:
            p = share[source]
            pairs = [(-sum(f(p[t], share[s][t]) for t in terms), s) for s in share.keys() - {None, source}]
            apart = [(-f(p[t], share[None][t]), t) for t in terms if count[lang, source][t] and p[t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(apart, key=lambda x: (x[0], x[1].encode()))[:k])):
                got |= {(lang, source, part, item, -v, rank) for rank, (v, item) in enumerate(found, 1)}
    return got


@pytest.mark.parametrize("held", [8192, 3])
def test_source_divergence_equals_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    monkeypatch.setattr(divergence, "TALLY_TERMS", 40)
    rng = random.Random(5)
    names = "ab cd Ef gh ij éa z漢 kl mn op qr st uv wx".split()
    texts = odd_texts() + [" ".join(rng.choices(names, range(1, 15), k=rng.randrange(40))) for _ in range(200)]
    rows = [(t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "b", "b", "ç", None]), 1) for t in texts]
    rows += [("one two", "fr", "a", 1), ("", "fr", "b", 1), (None, "it", "a", 1)] + rows[:3]
    table = spark.createDataFrame(rows, "text string, lang string, source string, value int")
    got = [tuple(r) for r in divergence.audit(table, k=5).collect()]
    assert set(got) == brute_divergence(rows, 5) and len(got) == len(set(got))
    assert divergence.audit(table.where("false")).count() == 0


def test_terms_of_sources_are_shuffled_once(spark, monkeypatch):
    plans = []

    def noted(df, name):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(divergence, "stored", noted)
    rows = [("en", source, "snow on the ridge") for source in "aabbc"]
    divergence.audit(spark.createDataFrame(rows, "lang string, source string, text string"))
    final = plans[0].split("Initial Plan")[0]
    assert len(plans) == 1 and final.count("Exchange hashpartitioning") == 1
