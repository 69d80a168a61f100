"""Find licence notices in documents with a generalised suffix automaton of licence texts.

The automaton holds every run of words that occurs in any template. Reading a document word by word, it
tells at each word the longest run up to it that occurs in a template (matching statistics). Long runs
of one template are chained in order, across small gaps, and a template whose words are mostly covered
names the licence. Short phrases count only where all their words stand consecutively.

Letters A-Z are lower-cased; null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.words import ALPHANUMERIC, Words, portions
from footfall.sources.raw import read_raw

#: Phrases that name a licence family, and the family's label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices as licensors ask users to write them, and the label of that very licence.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation the"
    " rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit-text",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted provided that the above copyright notice and this permission notice appear in all copies": "isc-text",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd-text",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public"
    " license as published by the free software foundation": "gpl-text",
}

FOUND = ("struct<n_words: bigint, phrases: array<struct<label: string, first: bigint>>, "
         "spans: array<struct<label: string, first: bigint, last: bigint, covered: double>>>")
KIND = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))),
                  ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                                                ("covered", pa.float64())])))])


class Template(NamedTuple):
    label: str
    size: int
    phrase: bool


class Automaton:
    """States are sets of runs of words that end at the same places of the templates."""

    def __init__(self, templates: dict[str, str], phrases: dict[str, str]):
        self.templates = [Template(label, len(text.split()), text in phrases) for text, label in [*phrases.items(), *templates.items()]]
        texts = [text.split() for text in [*phrases, *templates]]
        self.words = sorted({w for t in texts for w in t})
        number = {w: k for k, w in enumerate(self.words)}
        self.step, self.link, self.size = [{}], [-1], [0]
        #: Where a state's runs end, as (template, words up to there), for every place.
        self.ends: list[set[tuple[int, int]]] = [set()]
        for t, text in enumerate(texts):
            last = 0
            for at, word in enumerate(text):
                last = self._extend(last, number[word])
                self.ends[last].add((t, at + 1))
        for state in sorted(range(1, len(self.size)), key=lambda s: -self.size[s]):
            if self.link[state]:
                self.ends[self.link[state]] |= self.ends[state]
        #: Phrases that end where a state's runs end, as (phrase, number of words).
        self.phrases: list[tuple[tuple[int, int], ...]] = [()] * len(self.size)
        for t, text in enumerate(texts[:len(phrases)]):
            state = 0
            for word in text:
                state = self.step[state][number[word]]
            self.phrases[state] += ((t, len(text)),)
        for state in sorted(range(1, len(self.size)), key=lambda s: self.size[s]):
            self.phrases[state] += self.phrases[self.link[state]]

    def _state(self, size: int, step: dict[int, int], link: int) -> int:
        self.size.append(size)
        self.step.append(step)
        self.link.append(link)
        self.ends.append(set())
        return len(self.size) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of the run ``before`` + ``word``, cut off from longer runs where they share one."""
        full = self.step[before][word]
        if self.size[full] == self.size[before] + 1:
            return full
        part = self._state(self.size[before] + 1, dict(self.step[full]), self.link[full])
        self.link[full] = part
        while before >= 0 and self.step[before].get(word) == full:
            self.step[before][word] = part
            before = self.link[before]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new, at = self._state(self.size[last] + 1, {}, 0), last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def matches(self, numbers: list[int]) -> Iterator[tuple[int, int, int]]:
        """(words read, state, length) of the longest run that ends at each word."""
        state = length = 0
        for at, word in enumerate(numbers, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.size[state]
            state = self.step[state].get(word, 0)
            length = length + 1 if state else 0
            yield at, state, length


class Scanner:
    """Looks for licences in many texts at once; only runs of words that templates have reach the automaton."""

    def __init__(self, automaton: Automaton, least_run: int = 3, gap: int = 8, covered: float = 0.8):
        self.automaton, self.least_run, self.gap, self.covered = automaton, least_run, gap, covered
        words = Words(pa.array([" ".join(automaton.words)]), ALPHANUMERIC)
        self.order = np.argsort(words.hashes())
        self.hashes = words.hashes()[self.order]

    def find(self, texts: pa.Array) -> list[dict]:
        words = Words(texts, ALPHANUMERIC)
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[at] == hashes)
        found = [{"n_words": int(n), "phrases": [], "spans": []} for n in np.diff(words.bounds)]
        numbers, rows = self.order[at[known]], words.row[known]
        breaks = np.flatnonzero((np.diff(known) != 1) | (np.diff(rows) != 0)) + 1
        starts, ends = np.append(0, breaks), np.append(breaks, len(known))
        pieces: dict[int, list[tuple[int, int, int, int]]] = {}
        for s, e in zip(starts.tolist(), ends.tolist(), strict=True):
            if e - s > 1:
                row = int(rows[s])
                self._read(int(known[s] - words.bounds[row]), numbers[s:e].tolist(), found[row]["phrases"],
                           pieces.setdefault(row, []))
        for row, runs in pieces.items():
            found[row]["spans"] = self._chain(runs)
        return found

    def _read(self, offset: int, numbers: list[int], phrases: list, runs: list) -> None:
        """Add the phrases and the longest runs (template, place in it, place in the text, length) of one stretch."""
        auto, before = self.automaton, (0, 0, 0)
        for at, state, length in [*auto.matches(numbers), (len(numbers) + 1, 0, 0)]:
            phrases += [{"label": auto.templates[t].label, "first": offset + at - n} for t, n in auto.phrases[state] if n <= length]
            if length <= before[2] and before[2] >= self.least_run:
                runs += [(t, end - before[2], offset + before[0] - before[2], before[2])
                         for t, end in auto.ends[before[1]] if not auto.templates[t].phrase]
            before = at, state, length

    def _chain(self, runs: list[tuple[int, int, int, int]]) -> list[dict]:
        """Spans whose runs follow each other in a template and in the text, and cover most of the template.

        A run that a template repeats may stand for any of its places. Each place continues the open chain
        that covers most; of the chains that overlap in the text, the one that covers most is kept.
        """
        # A chain is (words up to its end in the template, first word, word after the last, words covered).
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        near: dict[int, list[tuple[int, int, int, int]]] = {}
        for t, inside, first, length in sorted(runs, key=lambda r: (r[2], r[0], r[1])):
            near[t] = [c for c in near.get(t, ()) if first - c[2] <= self.gap]
            chain = inside + length, first, first + length, length
            for upto, begin, after, n in near[t]:
                if upto - 1 <= inside and first + length > after:
                    chain = max(chain, (inside + length, begin, first + length, n + min(length, inside + length - upto)),
                                key=lambda c: (c[3], c[1]))
            near[t].append(chain)
            chains.setdefault(t, []).append(chain)
        spans = []
        for t, found in chains.items():
            size, taken = self.automaton.templates[t].size, []
            for _, first, after, n in sorted(found, key=lambda c: (-c[3], c[2] - c[1], c[1])):
                if n / size >= self.covered and all(after <= a or first >= b for a, b in taken):
                    taken.append((first, after))
                    spans.append({"label": self.automaton.templates[t].label, "first": first, "last": after - 1,
                                  "covered": min(1.0, n / size)})
        return sorted(spans, key=lambda s: (s["first"], s["label"]))


def with_licences(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  column: str = "licences") -> DataFrame:
    """Add a struct of ``n_words``, ``phrases`` (label, first word) and ``spans`` of notices; positions count from 0.

    The templates are a fixed, small list. A column of that name is replaced; all rows are returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Automaton(NOTICES if notices is None else notices,
                                                                PHRASES if phrases is None else phrases))

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(shared.value)
        for texts in batches:
            yield pa.array([x for part in portions(texts) for x in scanner.find(part)], KIND)

    return docs.withColumn(column, F.arrow_udf(scan, FOUND)(F.col("text").cast("string")))


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = with_licences(read_raw(spark, root, "documents").select("doc_id", "text"), column="f").select("doc_id", "f.*")
    names = F.array_sort(F.array_distinct("phrases.label"))
    notices = F.array_distinct("spans.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        F.concat_ws(",", names).alias("base_labels"), F.concat_ws(",", F.array_sort(F.array_union(names, notices))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
        F.col("spans").alias("notices"))
