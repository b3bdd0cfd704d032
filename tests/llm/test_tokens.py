"""Byte-level BPE against the tiktoken library, and the pipeline as a whole."""

import os
import random

import pytest
import tiktoken

import corpus_pipeline
from firnline.llm import byte_pairs, jobs
from tests.llm.odd_texts import odd_texts, table


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, special_tokens={},
                             mergeable_ranks=byte_pairs.read_ranks(jobs.default_ranks()))


@pytest.mark.parametrize("leaf", [3, 7, 1024])
def test_tree_equals_encoding_the_whole_text(library, monkeypatch, leaf):
    monkeypatch.setattr(byte_pairs, "LEAF_CHARS", leaf)
    monkeypatch.setattr(byte_pairs, "WINDOW_CHARS", 2)
    encoder = byte_pairs.Encoder(byte_pairs.read_ranks(jobs.default_ranks()))
    rng = random.Random(leaf)
    parts = ["a", " ", "  ", "\n", "\t", "\x1c", " ", "é", "漢", "the", "'s", "'", "=", "1", "²", "😀", "_"]
    for _ in range(3000):
        some = rng.sample(parts, rng.choice([1, 2, 4, len(parts)]))
        text = "".join(rng.choice(some) for _ in range(rng.choice([1, 9, 60])))
        ids = encoder.encode(text)
        assert ids == library.encode_ordinary(text), repr(text)
        assert encoder.decode(ids) == text.encode()


def test_token_column(spark, library):
    texts = odd_texts()
    for r in byte_pairs.encode(table(spark, texts), jobs.default_ranks()).collect():
        assert r.token_ids == library.encode_ordinary(r.text or "")


def test_pipeline_keeps_clean_documents_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.run(spark, folder).collect()
    assert 0.3 * docs.count() < len(left) == len({r.doc_id for r in left})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.withColumn("quality", docs.lang), folder).columns == [*docs.columns, "quality"], name
        assert stage(spark, docs.where("false"), folder).count() == 0
