"""Finds license notices in texts by an exact set-similarity join with notice templates.

A template of n words is set against blocks of 2n words that start every n words, so that any passage of
its length lies whole in a block. A block matches when it holds at least CONTAINMENT of the template's distinct
words. Words are ordered by how often the whole corpus has them, rarest first. A template that misses no more
words than allowed must then share one of its first few, so only blocks around such a rare word are looked at.
Of those, the number of words they hold and the places of the first shared word in both orders rule out
most, and the rest are counted exactly. No matching block is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.text import TextBlock, expand_texts, map_texts

#: Least share of a template's distinct words that a block must hold.
CONTAINMENT = 0.8

#: Short names by which texts refer to a license, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening statements of common license notices, and the label of each.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0-notice",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit-notice",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd-notice",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0-notice",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc-notice",
    "This is free and unencumbered software released into the public domain.": "unlicense-notice",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-notice",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-grant",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0-grant",
    "Released under the MIT License.": "mit-grant",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-grant",
}

#: Lower-cases A-Z and turns all other ASCII characters but letters and digits into spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _split(texts: Sequence[bytes | None]) -> TextBlock:
    return TextBlock([(t or b"").translate(_FOLD) for t in texts])


class Vocabulary:
    """The distinct words of some texts, numbered in the given order."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        hashes = _split([" ".join(words).encode()]).words()
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hashed word, or -1."""
        at = np.minimum(np.searchsorted(self._sorted, hashes), len(self._sorted) - 1)
        return np.where(self._sorted[at] == hashes, self._order[at], -1)


def _words(text: str) -> list[str]:
    return text.encode().translate(_FOLD).decode().split(" ")


def order_vocabulary(docs: DataFrame, templates: Mapping[str, str]) -> Vocabulary:
    """The words of all templates, ordered by their number in all texts, rarest first."""
    words = Vocabulary(sorted({w for t in templates for w in _words(t) if w}))

    def count(texts: list[bytes | None]) -> tuple[np.ndarray, list]:
        found = words.find(_split(texts).words())
        n = np.bincount(found[found >= 0], minlength=len(words.words))
        return np.zeros(len(n), np.int64), [np.arange(len(n)), n]

    counts = expand_texts(docs, [], "word long, n long", count).groupBy("word").agg(F.sum("n").alias("n")).collect()
    number = {words.words[r["word"]]: r["n"] for r in counts}
    return Vocabulary(sorted(words.words, key=lambda w: (number.get(w, 0), w)))


class NoticeIndex:
    """Templates by the rare words that any matching block must share with them."""

    def __init__(self, vocabulary: Vocabulary, templates: Mapping[str, str], containment: float):
        self.vocabulary = vocabulary
        rank = {w: i for i, w in enumerate(vocabulary.words)}
        self.templates = []
        self._rare = np.zeros(len(rank) + 1, bool)  # the last entry answers for words that no template has
        for text, label in templates.items():
            words = [w for w in _words(text) if w]
            ranks = np.array(sorted({rank[w] for w in words}))
            least = math.ceil(containment * len(ranks) - 1e-9)
            prefix = np.zeros(len(self._rare), bool)
            prefix[ranks[:len(ranks) - least + 1]] = True
            self._rare |= prefix
            self.templates.append((label, len(words), ranks, least, prefix))

    def search(self, block: TextBlock, ranks: np.ndarray) -> Iterator[tuple[int, dict]]:
        """Matching blocks of the texts: the text's index, and label, place and containment."""
        rare = np.flatnonzero(self._rare[ranks])
        for label, length, wanted, least, prefix in self.templates:
            hit = rare[prefix[ranks[rare]]]
            doc = block.word_doc[hit]
            nth = (hit - block.first_word[doc]) // length
            around = np.unique(np.concatenate([np.stack([doc, nth], 1), np.stack([doc, nth - 1], 1)[nth > 0]]), axis=0)
            for d, k in around.tolist():
                start = block.first_word[d] + k * length
                size = min(2 * length, block.n_words[d] - k * length)
                held = np.unique(ranks[start:start + size])
                held = held[held >= 0]
                if len(held) < least:
                    continue
                shared = np.isin(wanted, held, assume_unique=True)
                first = int(shared.argmax())
                if min(len(wanted) - first, len(held) - np.searchsorted(held, wanted[first])) < least:
                    continue
                if shared.sum() >= least:
                    yield d, {"label": label, "first_word": k * length, "n_words": int(size),
                              "containment": float(shared.sum() / len(wanted))}


def _places(words: np.ndarray, doc: np.ndarray, phrase: str) -> np.ndarray:
    """Where the words of a phrase stand one after the other in one text."""
    wanted = _split([phrase.encode()]).words()
    n = max(len(words) - len(wanted) + 1, 0)
    same = doc[:n] == doc[len(doc) - n:]
    for i, w in enumerate(wanted):
        same &= words[i:i + n] == w
    return np.flatnonzero(same)


def find_licenses(docs: DataFrame, keep: list[str], templates: Mapping[str, str] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """License names and notices in every whole text: the columns ``keep`` and

    - ``n_words``: words, which are runs of ASCII letters, digits and any characters beyond ASCII;
    - ``n_phrases``, ``first_word``, ``last_word``, ``phrase_labels``: how many places name a license, the first
      word of the first and of the last (words count from 0; null without a place), and their distinct labels;
    - ``notices``: every block that matches a template, with its place and the share of the template that it holds.

    Letter case and punctuation don't count. Null and empty texts have no words. Repeated rows are judged alike, and columns that
    aren't in ``keep`` may have any name. Templates without a word match nothing.
    """
    templates = {t: label for t, label in templates.items() if any(_words(t))}
    index = NoticeIndex(order_vocabulary(docs, templates), templates, containment) if templates else None

    def scan(texts: list[bytes | None]) -> list:
        block = _split(texts)
        words = block.words()
        number, first, last = np.zeros(block.n, np.int64), np.full(block.n, np.iinfo(np.int64).max), np.full(block.n, -1)
        labels: list[set] = [set() for _ in texts]
        for phrase, label in phrases.items():
            at = _places(words, block.word_doc, phrase)
            doc = block.word_doc[at]
            np.add.at(number, doc, 1)
            np.minimum.at(first, doc, at - block.first_word[doc])
            np.maximum.at(last, doc, at - block.first_word[doc])
            for d in np.unique(doc):
                labels[d].add(label)
        notices: list[list] = [[] for _ in texts]
        if index:
            for d, notice in index.search(block, index.vocabulary.find(words)):
                notices[d].append(notice)
        named = number > 0
        return [block.n_words, number, [int(v) if ok else None for v, ok in zip(first, named)],
                [int(v) if ok else None for v, ok in zip(last, named)], [sorted(s) for s in labels], notices]

    return map_texts(docs, keep, "n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
                     "notices array<struct<label: string, first_word: long, n_words: long, containment: double>>", scan)
