"""Secrets in texts: fixed patterns, and formats learned from the credentials they find.

The learned formats are probabilistic automata. Example credentials of one kind form a prefix
tree; states whose onward behaviour does not differ statistically are merged, which turns the
tree into a small automaton. Candidate strings are scored by how much likelier an automaton
writes them than ordinary text does.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.llm.scratch import stored
from firnline.llm.texts import lower_ascii, per_text

# Kinds in the order in which spans with the same start are listed, with the shortest match
# (for assignments: the shortest value). Shorter matches are dropped after matching.
KINDS = {
    "assign": (re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          rb"""([A-Za-z0-9+/_.=-]+)""", re.I), 2, 6),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(rb"[0-9a-f]{24,}"), 0, 24),
}
LEARNED = "format"

# Texts without any of these (in lower case) hold no assignment.
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"apikey", b"api_key")

CANDIDATE = re.compile(rb"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=-])")

# How surely two states must differ to stay apart, and how much likelier, in nats per
# character, a format must make a candidate than ordinary text does.
MERGE_RISK = 0.05
MARGIN = 1.0

# Examples are read from about this much text, and about so many of a kind are learned from.
SAMPLE_BYTES = 64 << 20
EXAMPLES = 1000

# Longer examples are learned from in pieces of this length, which bounds the prefix tree.
PIECE_BYTES = 128


def find_fixed(text: bytes) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` byte spans of the fixed patterns, by start, then kind."""
    spans = []
    for number, (name, (pattern, group, least)) in enumerate(KINDS.items()):
        if name == "assign" and not any(map(lower_ascii(text).__contains__, ASSIGN_HINTS)):
            continue
        spans += [(m.start(), number, m.end()) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return sorted(spans)


@dataclass
class State:
    n: int = 0
    ends: int = 0
    to: dict[int, int] = field(default_factory=dict)
    counts: Counter = field(default_factory=Counter)


class Automaton:
    """A probabilistic automaton inferred from example strings."""

    def __init__(self, examples: list[bytes], risk: float = MERGE_RISK):
        self.spread = math.sqrt(0.5 * math.log(2 / risk))
        self.states = [State()]
        for example in examples:
            self.add(example)
        kept = [0]
        parents = {state: (0, symbol) for symbol, state in self.states[0].to.items()}
        while parents:
            state = max(parents, key=lambda s: (self.states[s].n, -s))
            parent, symbol = parents.pop(state)
            same = next((k for k in kept if self.alike(k, state)), None)
            if same is None:
                kept.append(state)
            else:
                self.states[parent].to[symbol] = same
                self.fold(same, state)
            parents |= {s: (k, c) for k in kept for c, s in self.states[k].to.items()
                        if s not in kept and s not in parents}
        self.kept = kept

    def add(self, example: bytes) -> None:
        state = self.states[0]
        state.n += 1
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.to:
                state.to[symbol] = len(self.states)
                self.states.append(State())
            state = self.states[state.to[symbol]]
            state.n += 1
        state.ends += 1

    def differ(self, x: int, n: int, y: int, m: int) -> bool:
        """True if the shares x/n and y/m are further apart than chance explains."""
        return abs(x / n - y / m) > self.spread * (n ** -0.5 + m ** -0.5)

    def alike(self, a: int, b: int) -> bool:
        """True if two states, and all states that both lead to, go on alike."""
        pairs = [(a, b)]
        while pairs:
            x, y = (self.states[s] for s in pairs.pop())
            if self.differ(x.ends, x.n, y.ends, y.n) or any(
                    self.differ(x.counts[c], x.n, y.counts[c], y.n) for c in {*x.to, *y.to}):
                return False
            pairs += [(x.to[c], y.to[c]) for c in x.to if c in y.to]
        return True

    def fold(self, a: int, b: int) -> None:
        """Add the counts of the tree below ``b`` to ``a`` and the states that follow it."""
        pairs = [(a, b)]
        while pairs:
            x, y = (self.states[s] for s in pairs.pop())
            x.n += y.n
            x.ends += y.ends
            x.counts.update(y.counts)
            for symbol, state in y.to.items():
                if symbol in x.to:
                    pairs.append((x.to[symbol], state))
                else:
                    x.to[symbol] = state

    def log_likelihood(self, text: bytes) -> float:
        state, total = self.states[0], 0.0
        for symbol in text:
            if symbol not in state.to:
                return -math.inf
            total += math.log(state.counts[symbol] / state.n)
            state = self.states[state.to[symbol]]
        return total + (math.log(state.ends / state.n) if state.ends else -math.inf)


class Formats:
    """Automata of the known credential kinds against the letter pairs of ordinary strings."""

    def __init__(self, examples: dict[str, list[bytes]], ordinary: list[bytes]):
        self.automata = {kind: Automaton(texts) for kind, texts in sorted(examples.items()) if texts}
        self.pairs = Counter(pair for text in ordinary for pair in zip(text, text[1:]))
        self.firsts = Counter(symbol for text in ordinary for symbol in text[:-1])

    def ordinary(self, text: bytes) -> float:
        """Log-likelihood under letter pairs, with one more count for each printable successor."""
        return math.log(1 / 95) + sum(math.log((self.pairs[p] + 1) / (self.firsts[p[0]] + 95))
                                      for p in zip(text, text[1:]))

    def score(self, text: bytes) -> float:
        """Nats per character by which the best format beats ordinary text."""
        best = max((a.log_likelihood(text) for a in self.automata.values()), default=-math.inf)
        return (best - self.ordinary(text)) / len(text)

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """Fixed spans and, outside them, candidates that look like a learned format."""
        fixed = find_fixed(text)
        if not self.automata:
            return fixed
        more = [(m.start(), len(KINDS), m.end()) for m in CANDIDATE.finditer(text)
                if all(m.end() <= start or m.start() >= end for start, _, end in fixed)
                and self.score(m[0]) >= MARGIN]
        return sorted(fixed + more)


def _examples(text: bytes) -> tuple[list[dict]]:
    """The different credentials in a text by kind, and its other strings of 8 or more characters as
    kind ''; in pieces, if they are long."""
    fixed = find_fixed(text)
    names, found, rest, read = list(KINDS), set(), [], 0
    for start, number, end in fixed:
        pattern, group, _ = KINDS[names[number]]
        found.add((names[number], pattern.match(text, start, end)[group]))
        rest.append(text[read:start])
        read = max(read, end)
    others = set(re.findall(rb"[A-Za-z0-9+/_=-]{8,}", b" ".join([*rest, text[read:]])))
    found.update(("", value) for value in others.difference(value for _, value in found))
    return ([{"kind": kind, "value": value[at:at + PIECE_BYTES]}
             for kind, value in sorted(found) for at in range(0, len(value), PIECE_BYTES)],)


def learn_formats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Formats:
    """Formats of the credentials that the fixed patterns label in a sample of ``docs``.

    The sample is taken by a hash of the key and holds about :data:`SAMPLE_BYTES` of text. Of the
    different examples of each kind, and of ordinary strings, about :data:`EXAMPLES` are learned
    from (all, if there are fewer), taken by their own hash.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    part = F.lit(1_000_000)
    sample = docs.where(F.pmod(F.xxhash64(key), part) < int(min(1.0, SAMPLE_BYTES / max(size, 1)) * 1_000_000))
    read = per_text("found array<struct<kind: string, value: binary>>", lambda: _examples)
    rows = stored(sample.select(F.explode(read(F.col(text)).getField("found")).alias("e")).select("e.*").distinct(),
                  "examples")
    sizes = {row["kind"]: row["count"] for row in rows.groupBy("kind").count().collect()}
    chosen = [(F.col("kind") == kind) & (F.pmod(F.xxhash64("value"), part) < int(min(1.0, EXAMPLES / n) * 1_000_000))
              for kind, n in sizes.items()]
    examples: dict[str, list[bytes]] = defaultdict(list)
    for row in rows.where(reduce(Column.__or__, chosen, F.lit(False))).orderBy("kind", "value").collect():
        examples[row["kind"]].append(bytes(row["value"]))
    ordinary = examples.pop("", [])
    return Formats(examples, ordinary)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", to: str = "secrets") -> DataFrame:
    """``docs`` with an array ``to`` of found secrets: ``kind``, ``start`` and ``stop``.

    Positions count code points, stop exclusive; spans are listed by start, then by kind. A
    null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_formats(docs, key, text))
    names = [*KINDS, LEARNED]

    def prepare():
        find = shared.value.find

        def spans(value: bytes) -> tuple:
            rows, chars, byte = [], 0, 0
            for start, kind, end in find(value):
                chars += len(value[byte:start].decode())
                byte = start
                rows.append({"kind": names[kind], "start": chars, "stop": chars + end - start})
            return (rows,)

        return spans

    found = per_text("spans array<struct<kind: string, start: int, stop: int>>", prepare)
    return docs.withColumn(to, found(F.col(text)).getField("spans"))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span of :func:`scan` replaced by ``mask``; touching spans give one."""
    nothing = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(spans, nothing, lambda done, s: F.struct(
        F.when(s["stop"] <= done["at"], done["out"])
        .when(s["start"] < done["at"], done["out"])
        .otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                            F.lit(mask))).alias("out"),
        F.greatest(done["at"], s["stop"]).alias("at")),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
