"""How the vocabulary of each source differs from the other sources of its language.

Shares of terms are whole billionths, with one added to every count, and the divergence of a share
``p`` from a share ``q`` is ``(p - q) ** 2 // q``. All of it is exact.

The terms that set a source apart most are found by dominance: a term that occurs no less often in
the source, no more often in the language, and comes earlier in UTF-8, ranks before another whatever
the totals are. Each task keeps only terms that fewer than ``k`` others dominate (the k-skyband), so
the first ``k`` terms of every source are among the few that are ranked in the end.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnline.llm.scratch import stored

# A term that fewer documents of a language hold is left out there.
MIN_DOCS = 3

UNIT = 10 ** 9

# Terms that a task counts, and terms of a source that it holds, before it passes on or thins them.
TALLY_TERMS = 500_000
HELD_TERMS = 8192

# Letters and non-ASCII characters, A-Z in lower case; all else parts terms.
_LETTERS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, source, term, n, docs)``: occurrences and documents, added up over many texts."""
    tallies: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    held = 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in tallies.items():
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(n)), pa.repeat(source, len(n)), pa.array(list(n), pa.binary()).cast(pa.string()),
                 pa.array(list(n.values())), pa.array(list(docs.values()))],
                ["lang", "source", "term", "n", "docs"])
        tallies.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = terms_of(text)
            if words:
                n, docs = tallies[lang, source]
                held -= len(n)
                n.update(words)
                docs.update(iter(dict.fromkeys(words)))  # in the order of their first occurrence, as in n
                held += len(n)
            if held > TALLY_TERMS:
                yield from passed_on()
                held = 0
    yield from passed_on()


@dataclass
class Groups:
    """The sources of every language with their totals; their pairs are returned, so they are few."""

    sources: dict[str, list[str]]
    totals: dict[tuple[str, str | None], int]  # by language and source; source None: whole language
    vocabulary: dict[str, int]

    def shares(self, lang: str, source: str | None, counts: np.ndarray) -> np.ndarray:
        """Billionths of the group's terms; Python's whole numbers don't overflow."""
        total = self.totals[lang, source] + self.vocabulary[lang]
        values, place = np.unique(counts, return_inverse=True)
        return np.array([1 + UNIT * (n + 1) // total for n in values.tolist()], np.int64)[place]


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def skyband(n: np.ndarray, lang_n: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Positions of the rows that fewer than ``k`` others dominate.

    A row dominates another if its ``n`` is no less, its ``lang_n`` no greater and its ``place``
    smaller. Whoever dominates a row comes before it in the order below, and rows that ``k`` others
    dominate need not be counted: then the row that they dominate has ``k`` other dominators.
    """
    order = np.lexsort((place, lang_n, -n))
    same_as_last = (np.diff(n[order]) == 0) & (np.diff(lang_n[order]) == 0)
    kept = order[:0]
    for same in np.split(order, np.nonzero(~same_as_last)[0] + 1) if len(order) else ():  # equal counts, by place
        before = place[kept[lang_n[kept] <= lang_n[same[0]]]]
        if len(before) >= k:
            before = np.partition(before, k - 1)[:k]
        dominators = np.searchsorted(np.sort(before), place[same]) + np.arange(len(same))
        kept = np.concatenate([kept, same[dominators < k]])
    return kept


def _groups(docs: DataFrame, kept: DataFrame) -> Groups:
    cells = kept.select("lang", F.explode("cells").alias("cell"))
    of_source = docs.select("lang", "source").distinct().join(
        cells.groupBy("lang", "cell.source").agg(F.sum("cell.n").alias("n")), ["lang", "source"], "left")
    of_lang = kept.groupBy("lang").agg(F.sum("lang_n").alias("n"), F.count("*").alias("terms"))
    sources, totals, vocabulary = defaultdict(list), {}, {}
    for lang, source, n in sorted(tuple(row) for row in of_source.fillna(0, "n").collect()):
        sources[lang].append(source)
        totals[lang, source] = n
    for lang, n, terms in of_lang.collect():
        totals[lang, None], vocabulary[lang] = n, terms
    return Groups(dict(sources), totals, vocabulary)


def _pair_values(kept: DataFrame, groups: Groups) -> DataFrame:
    """``(lang, source, item, value)``: divergence of every source from every other, over all terms.

    Most terms share their counts in all sources with many others, and such terms are added up once.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = defaultdict(int)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                rows, names = batch.filter(pc.equal(batch["lang"], lang)), groups.sources[lang]
                cells = rows["cells"].flatten()
                counts = np.zeros((rows.num_rows, len(names)), np.int64)
                at = (np.repeat(np.arange(rows.num_rows), rows["cells"].value_lengths().to_numpy()),
                      pc.index_in(cells.field("source"), pa.array(names)).to_numpy())
                counts[at] = cells.field("n").to_numpy()
                shares = np.stack([groups.shares(lang, name, counts[:, i]) for i, name in enumerate(names)], axis=1)
                terms = rows["terms"].to_numpy()
                values[lang] += np.stack([terms @ divergence(p[:, None], shares) for p in shares.T])
        for lang, sums in values.items():
            names = groups.sources[lang]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * sums.size), pa.array(np.repeat(names, len(names)).tolist()),
                 pa.array(names * len(names)), pa.array(sums.ravel())], ["lang", "source", "item", "value"])

    alike = kept.groupBy("lang", "cells").agg(F.count("*").alias("terms"))
    sums = alike.mapInArrow(add_up, "lang string, source string, item string, value long")
    listed = kept.sparkSession.createDataFrame(list(groups.sources.items()), "lang string, sources array<string>")
    pairs = listed.select("lang", F.explode("sources").alias("source"), "sources").select(
        "lang", "source", F.explode("sources").alias("item"), F.lit(0).cast("long").alias("value"))
    return sums.union(pairs).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _term_values(kept: DataFrame, groups: Groups, k: int) -> DataFrame:
    """``(lang, source, item, value)``: terms with a greater share in the source than in its language,
    the first ``k`` of each source and few others."""
    def thin(lang: str, source: str, held: list[pa.RecordBatch]) -> pa.Table:
        rows = pa.Table.from_batches(held).combine_chunks()
        n, lang_n = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
        more = np.nonzero(groups.shares(lang, source, n) > groups.shares(lang, None, lang_n))[0]
        place = np.empty(len(n), np.int64)
        place[pc.sort_indices(rows["term"].cast(pa.binary())).to_numpy()] = np.arange(len(n))
        return rows.take(more[skyband(n[more], lang_n[more], place[more], k)])

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes = defaultdict(list), Counter()
        for batch in batches:
            keys = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            number = keys[0].indices.to_numpy() * len(keys[1].dictionary) + keys[1].indices.to_numpy()
            order = number.argsort(kind="stable")
            for rows in np.split(order, np.nonzero(np.diff(number[order]))[0] + 1) if len(order) else ():
                key = batch["lang"][rows[0]].as_py(), batch["source"][rows[0]].as_py()
                held[key].append(batch.take(pa.array(rows)))
                sizes[key] += len(rows)
                if sizes[key] > HELD_TERMS:
                    held[key] = thin(*key, held[key]).to_batches()
                    sizes[key] = sum(len(rows) for rows in held[key]) // 2  # a large skyband waits for more
        for key, batches_ in held.items():
            rows = thin(*key, batches_)
            value = divergence(groups.shares(*key, rows["n"].to_numpy()),
                               groups.shares(key[0], None, rows["lang_n"].to_numpy()))
            for some in rows.select(["lang", "source", "term"]).append_column("value", pa.array(value)).to_batches():
                yield some.rename_columns(["lang", "source", "item", "value"])

    rows = kept.select("lang", "term", "lang_n", F.explode("cells").alias("cell")).select(
        "lang", "cell.source", "term", "cell.n", "lang_n")
    return rows.mapInArrow(values, "lang string, source string, item string, value long")


def audit(docs: DataFrame, k: int = 200, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``(lang, source, part, item, value, rank)``.

    Part ``pair`` lists every other source of the language with the divergence of ``source`` from it,
    summed over all terms that at least ``MIN_DOCS`` documents of the language hold. Part ``term``
    lists the ``k`` terms that set ``source`` apart most from its whole language. Ranks follow the
    value, greatest first, then the UTF-8 of the item.

    Null texts, languages and sources count as empty ones. A language without such terms has pairs of
    value 0 and no terms, one with a single source no pairs. Repeated rows count one by one.
    """
    filled = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias)
                           for name, alias in ((lang, "lang"), (source, "source"), (text, "text"))])
    # tasks add up most of their rows, so these are shuffled as they are, once for both groupings
    counted = (filled.select("lang", "source", F.col("text").cast("binary"))
               .mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
               .repartition("lang", "term")
               .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    # as many cells as the language has sources, whose pairs are all returned
    kept = stored(counted.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"),
        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("cells")).where(F.col("docs") >= MIN_DOCS), "terms")
    groups = _groups(filled, kept)
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_values(kept, groups).withColumn("rank", F.row_number().over(ranked))
    terms = _term_values(kept, groups, k).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(*columns("pair")).union(terms.select(*columns("term")))
