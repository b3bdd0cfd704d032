"""Toxicity and domain models: held-out accuracy on made-up texts, laws of the probabilities."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from firnline.llm import domain_score, ngrams, toxicity
from firnline.llm.texts import plain_words
from tests.llm.odd_texts import odd_texts, table

SYLLABLES = "ba do ki lu me no ra su ti ve".split()


def made_up_documents(n, seed):
    """Texts of random words; a third contains invented insults, which all begin with 'grump'."""
    rng = random.Random(seed)
    word = lambda k: "".join(rng.choice(SYLLABLES) for _ in range(k))
    for i in range(n):
        words = [word(rng.choice([1, 1, 2, 3])) for _ in range(rng.randrange(30, 200))]
        toxic = i % 3 == 0
        for _ in range(len(words) // 25 + 1 if toxic else 0):
            words.insert(rng.randrange(len(words)), "grump" + word(2))
        yield i, " ".join(words), int(toxic)


def test_toxicity_on_held_out_documents(spark):
    rows = list(made_up_documents(900, 4))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4 != 2] + [(1, None)], "doc_id long, toxic int")
    sample = toxicity.labelled_sample(docs, labels, "toxic")
    assert sample.count() == sum(i % 4 != 2 for i, *_ in rows)
    scorer = toxicity.fit(sample, calibrate=F.col("key") % 4 == 3)
    got = {r.doc_id: r.toxicity for r in toxicity.score(docs, scorer).collect()}
    held = [(got[i] >= toxicity.CUT, bool(y)) for i, _, y in rows if i % 4 == 2]
    assert np.mean([a == b for a, b in held]) > 0.95
    odd = [r.toxicity for r in toxicity.score(table(spark, odd_texts()), scorer).collect()]
    assert all(0 <= s <= 1 for s in odd) and odd[0] == odd[2] < toxicity.CUT


def test_toxicity_without_labels(spark):
    docs = table(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scorer = toxicity.fit(toxicity.labelled_sample(docs, none, "toxic"), calibrate=F.col("key") % 4 == 3)
    assert all(r.toxicity < toxicity.CUT for r in toxicity.score(docs, scorer).collect())


def test_counts_equal_plain_counting(spark):
    docs = table(spark, odd_texts())
    words = [plain_words((t or "").encode()) for t in odd_texts()]
    keys = ngrams.WordKeys()
    expected = {}
    for i, ws in enumerate(words):
        for item in [(keys[w], None) for w in ws] + [(keys[u], keys[w]) for u, w in zip(ws, ws[1:])]:
            n, flagged = expected.get(item, (0, 0))
            expected[item] = n + 1, flagged + (i % 3 == 0)
    got = ngrams.corpus_counts(docs, F.col("doc_id") % 3 == 0).collect()
    assert {(r["first"], r.second): (r.n, r.n_flagged) for r in got} == expected and len(got) == len(expected)


def test_domain_models(spark):
    docs = table(spark, odd_texts() + ["the ridge holds deep snow and wind slab today"] * 30)
    models = domain_score.fit(docs, F.col("text").contains("snow"))
    weights = {r.key: np.array(r[1:]) for r in models.weights.collect()}
    unknown = np.array([models.unknown["target"], models.unknown["corpus"]])
    every = {w for t in odd_texts() + ["the ridge holds deep snow and wind slab today"] for w in plain_words((t or "").encode())}
    keys = ngrams.WordKeys()
    words = np.array([keys[w] for w in every if keys[w] in weights])
    word = np.array([weights[w][:2] for w in words])
    assert np.exp(unknown) + np.exp(word + unknown).sum(0) == pytest.approx([1, 1])
    none = np.zeros(4)
    for u in words:  # the followers of every word have probability 1 in all
        gains = np.array([weights.get(k, none)[:2] for k in ngrams.pair_keys(np.full(len(words), u), words).tolist()])
        chance = np.exp(weights[u][2:]) * (np.exp(unknown) + np.exp(word + unknown + gains).sum(0))
        assert chance == pytest.approx([1, 1], abs=2e-2)
    got = domain_score.score(docs, models).collect()
    snow = [r.domain.difference for r in got if r.text and "snow" in r.text]
    other = [r.domain.difference for r in got if r.text and "snow" not in r.text and r.domain.n_words > 9]
    assert max(snow) < min(other)
    assert got[0].domain.n_words == 0 and got[0].domain.difference is None


def test_rare_words_of_a_large_corpus_are_modelled(spark):
    docs = table(spark, ["common " * 400_000, "a rare pair", "a rare pair", "a rare pair"])
    models = domain_score.fit(docs, F.col("doc_id") > 0)
    a, rare = ngrams.WordKeys().of(b"a rare")
    keys = {r.key for r in models.weights.collect()}
    assert {int(rare), int(ngrams.pair_keys(np.array([a]), rare)[0])} <= keys
    got = domain_score.score(docs, models).orderBy("doc_id").collect()
    assert [r.domain.n_words for r in got] == [400_000, 3, 3, 3]
    assert got[1].domain == got[2].domain and got[1].domain.difference < 0 < got[0].domain.difference


def test_every_target_document_is_marked(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("snow").alias("text"))
    assert domain_score.mark_targets(docs, docs.where("doc_id >= 5000")).where("target").count() == 25_000


def test_scoring_leaves_no_counts_in_shuffle_files(spark):
    docs = spark.createDataFrame([(i, t) for i, t, _ in made_up_documents(300, 5)], "doc_id long, text string")
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {f.getName(): f.length() for f in map(files.apply, range(files.size())) if f.getName().endswith(".data")}

    before = shuffled()
    scores = domain_score.score(docs, domain_score.fit(docs, F.col("doc_id") % 3 == 0))
    assert sum(size for name, size in shuffled().items() if name not in before) < 10_000
    assert scores.where("domain.n_words > 0").count() == 300


def test_domain_models_of_an_empty_corpus(spark):
    docs = table(spark, ["x"])
    models = domain_score.fit(docs.where("doc_id < 0"), F.lit(True))
    assert domain_score.score(docs, models).first().domain.difference == pytest.approx(0)


def test_domain_models_of_texts_without_words(spark):
    docs = table(spark, [None, "", " - "]).coalesce(1)
    got = domain_score.score(docs, domain_score.fit(docs, F.lit(True))).collect()
    assert [(r.domain.n_words, r.domain.difference) for r in got] == [(0, None)] * 3
