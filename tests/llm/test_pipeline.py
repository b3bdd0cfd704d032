"""The stages from documents to tokens on a small made-up table."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.odd_texts import odd_texts, table


def test_stages_keep_clean_documents_and_clashing_columns(spark):
    clean = [" ".join(f"{w}{i}{w * k}" for k, w in enumerate("abcdefghijklmnopqrstuvwxyz")) for i in range(4)]
    texts = [*clean, clean[0], clean[1] + " password=made4Up2test", "too short", None]
    docs = (table(spark, texts).withColumn("quality", F.lit("a")).withColumn("leaks", F.lit("b"))
            .withColumn("secrets", F.lit("c")).withColumn("row", F.lit("d")))
    good = corpus_pipeline.keep_good(spark, docs, "")
    assert sorted(r.doc_id for r in good.collect()) == [0, 1, 2, 3, 4, 5]
    single = corpus_pipeline.keep_one_of_each_group(spark, good, "")
    assert {0, 1, 2, 3} <= {r.doc_id for r in single.collect()} <= {0, 1, 2, 3, 5}
    masked = corpus_pipeline.mask_secrets(spark, good, "").collect()
    assert {r.doc_id: r.text for r in masked} == {
        **{i: texts[i] for i in range(5)}, 5: clean[1] + " [secret]"}
    assert all(r.n_chars == len(r.text) and (r.quality, r.leaks, r.secrets, r.row) == ("a", "b", "c", "d")
               for r in masked)


def test_stages_accept_odd_and_empty_tables(spark):
    docs = table(spark, odd_texts())
    for rows in (docs, docs.where("false")):
        for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_one_of_each_group,
                      corpus_pipeline.mask_secrets):
            assert stage(spark, rows, "").columns == docs.columns
            assert stage(spark, rows, "").count() <= rows.count()
