"""Licence notices in texts: matching statistics against a suffix automaton of templates.

One generalised suffix automaton holds the words of all templates. A text streams through it
and so gets, at every word, the longest stretch ending there that some template has too. Long
stretches that follow each other in the text and in one template chain into a span, which counts
when it covers enough of the template. Only stretches of word pairs that occur in templates are
walked; nothing else can match more than one word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.textarrays import LOWER, NOT_ALPHANUMERIC, hashes, slices, utf8, words

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices, by label.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("proprietary", "All rights reserved. No part of this publication may be reproduced"),
]

#: Words that a stretch needs to join a chain, and words of other text that a chain may bridge.
LONG, GAP = 4, 12
#: The share of a template's words that a chain must cover.
COVERED = 0.75

_SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double, spans array<struct<label: string, first: long, last: long, covered: double>>")


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = utf8(texts)
    data = LOWER[data]
    starts, ends, before = words(data, bounds, NOT_ALPHANUMERIC)
    return hashes(data, starts, ends), before


class Automaton:
    """Generalised suffix automaton of templates' words, with the phrases and places it knows."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        texts = [text for _, text in templates] + list(phrases)
        word, before = _words(pa.array(texts))
        self.vocabulary, ids = np.unique(word, return_inverse=True)
        runs = [ids[a:b].tolist() for a, b in zip(before[:-1], before[1:], strict=True)]
        self.labels = [label for label, _ in templates]
        self.lengths = [len(run) for run in runs[: len(templates)]]
        self.pairs = np.zeros((len(self.vocabulary) + 1,) * 2, bool)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)  # state: (template, end)
        own: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, run in enumerate(runs):
            state = 0
            for k, x in enumerate(run):
                state = self._add(state, x)
                if k:
                    self.pairs[run[k - 1], x] = True
                if t < len(templates):
                    own[state].append((t, k))
        for state, found in own.items():
            while state > 0:
                self.places[state] += found
                state = self.link[state]
        self.phrases: dict[int, list[tuple[int, str]]] = defaultdict(list)  # state: (words, label)
        ending = defaultdict(list)
        for run, label in zip(runs[len(templates) :], phrases.values(), strict=True):
            state = 0
            for x in run:
                state = self.next[state][x]
            ending[state].append((len(run), label))
        for state in range(len(self.link)):
            up = state
            while up > 0:
                self.phrases[state] += ending.get(up, [])
                up = self.link[up]

    def _add(self, last: int, x: int) -> int:
        """Extend the automaton by the word x after the state `last`; the new last state."""
        if x in self.next[last]:
            q = self.next[last][x]
            return q if self.length[q] == self.length[last] + 1 else self._split(last, x, q)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and x not in self.next[last]:
            self.next[last][x] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            q = self.next[last][x]
            self.link[new] = q if self.length[q] == self.length[last] + 1 else self._split(last, x, q)
        return new

    def _state(self, length: int, following: dict[int, int], link: int = 0) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, last: int, x: int, q: int) -> int:
        """Give the shorter strings of state q, which end in x after `last`, a state of their own."""
        copy = self._state(self.length[last] + 1, dict(self.next[q]), self.link[q])
        while last >= 0 and self.next[last].get(x) == q:
            self.next[last][x] = copy
            last = self.link[last]
        self.link[q] = copy
        return copy

    def statistics(self, run: list[int]) -> Iterator[tuple[int, int]]:
        """For each word: the state and length of the longest stretch ending there that templates hold."""
        state = length = 0
        for x in run:
            while state and x not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if x in self.next[state]:
                state, length = self.next[state][x], length + 1
            yield state, length


def _scan(automaton: Automaton, runs: list[tuple[int, list[int]]]) -> tuple[list, list]:
    """Places of phrases (start, label) and covered spans (label, first, last, share) of a text."""
    base, matches = [], []
    for start, run in runs:
        found = [*automaton.statistics(run), (0, 0)]
        for k, (state, length) in enumerate(found[:-1]):
            base += [(start + k - size + 1, label) for size, label in automaton.phrases[state] if size <= length]
            if length >= LONG and found[k + 1][1] != length + 1:  # it goes no further
                matches.append((start + k - length + 1, start + k, automaton.places[state]))
    spans, chains = [], {}

    def close(template: int) -> None:
        first, last, _, covered = chains.pop(template)
        if (share := covered / automaton.lengths[template]) >= COVERED:
            spans.append((automaton.labels[template], first, last, share))

    for first, last, places in matches:
        for template, end in places:
            begin = end - (last - first)
            chain = chains.get(template)
            if chain and (first - chain[1] > GAP or begin <= chain[2]):
                if last <= chain[1]:
                    continue
                close(template)
                chain = None
            covered = last - first + 1
            chains[template] = (chain[0], last, end, chain[3] + covered) if chain else (first, last, end, covered)
    for template in list(chains):
        close(template)
    return base, spans


def _found(batches: Iterator[pa.RecordBatch], automaton: Automaton) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _SCHEMA.split(", ")[:9]]
    vocabulary, unknown = automaton.vocabulary, len(automaton.vocabulary)
    maybe = np.zeros(1 << 16, bool)
    maybe[vocabulary & np.uint64(0xFFFF)] = True
    span = pa.list_(pa.struct({"label": pa.string(), "first": pa.int64(), "last": pa.int64(), "covered": pa.float64()}))
    kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), span]
    for batch in batches:
        for part in slices(batch, "text"):
            word, before = _words(part.column("text"))
            ids = np.full(len(word) + 1, unknown)
            known = np.flatnonzero(maybe[word & np.uint64(0xFFFF)])
            at = np.minimum(np.searchsorted(vocabulary, word[known]), unknown - 1)
            ids[known] = np.where(vocabulary[at] == word[known], at, unknown)
            pair = automaton.pairs[ids[:-1], ids[1:]]  # of each word and the next one
            pair[before[1:][before[1:] > 0] - 1] = False
            edges = np.flatnonzero(np.diff(np.concatenate([[False], pair, [False]]).astype(np.int8)))
            runs = defaultdict(list)
            for a, b in edges.reshape(-1, 2).tolist():
                doc = int(np.searchsorted(before, a, "right")) - 1
                runs[doc].append((a - int(before[doc]), ids[a : b + 1].tolist()))
            rows = []
            for k, (doc_id, n) in enumerate(zip(part.column("doc_id").to_pylist(), np.diff(before).tolist(), strict=True)):
                base, spans = _scan(automaton, runs[k]) if k in runs else ([], [])
                own = {label for _, label in base}
                rows.append((doc_id, n, len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                             ",".join(sorted(own)), ",".join(sorted(own | {s[0] for s in spans})),
                             1.0 if base else max((s[3] for s in spans), default=0.0),
                             [dict(zip(("label", "first", "last", "covered"), s, strict=True)) for s in spans]))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def license_scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences that every whole text names or quotes, one row for each row of `docs`.

    Words are runs of ASCII letters (in lower case), digits and non-ASCII characters, counted from
    0. Returns doc_id, n_words, n_base (places where a phrase's words stand together), first_word
    and last_word (their first and last start, else null), base_labels (the phrases' labels),
    labels (with those of templates that are covered for the most part), score (1 for a phrase,
    else the best share of a template) and spans of the templates. Labels are distinct, sorted
    and joined by commas. Null and empty texts have no words, no labels and score 0; ids may be
    null or repeat; other columns are ignored.
    """
    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return columns.mapInArrow(partial(_found, automaton=Automaton(templates, phrases)), _SCHEMA)
