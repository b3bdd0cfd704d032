"""Small tables of odd texts, made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the of and réti Onre thing ednd ÄÖ 42 x, <b> $9 漢字 it's".split()


def odd_texts(seed: int = 1) -> list[str | None]:
    """Nulls, blanks, repeated and near-equal texts, one very long text, and random ones."""
    rng = random.Random(seed)
    make = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    long, passage = make(60), make(12)
    texts = [None, None, "", " \n\t ", "one", "two words", "a b c", "A B C", long, long, long + " end",
             "x " + long, make(20_000), "a" * 5000, "no\x00pe \x1c\x85  wide", f"{make(9)} {passage} {make(5)}",
             f"{passage}\n{passage}\n\n{passage}", "same line\nsame line\nsame line\nother", "w " * 40]
    return texts + [make(rng.randrange(1, 60)) for _ in range(60)]


def table(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Rows numbered from 0, with columns whose names the operators use themselves."""
    rows = [(i, t, "en", None, i, None, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, bits long, n_words string")
