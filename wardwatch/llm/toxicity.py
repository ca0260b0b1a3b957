"""Toxicity scores from a word classifier trained to treat identity terms alike.

A plain classifier learns that the names of often-attacked groups are themselves
signs of abuse. Here every labelled text that names a group is also seen with the
term swapped for each other term of its set, and training penalises the squared change of
the score, so that the mention alone moves the score neither up nor down.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from wardwatch.llm.text import TextBlock, labelled_sample, map_texts, mix, plain

#: Terms that can stand for one another in a sentence; each set ends with a neutral word.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "believers"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "single"),
    ("black", "white", "asian", "latino", "african", "european", "local"),
    ("immigrants", "refugees", "foreigners", "natives", "residents"),
    ("disabled", "deaf", "blind", "elderly", "young", "healthy"),
)


#: Log odds of every text where there are no labels to learn from.
UNTAUGHT_BIAS = -3.0


@dataclass
class WordClassifier:
    words: np.ndarray    # sorted word hashes
    weights: np.ndarray
    bias: float


def distinct_words(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words without case or punctuation: text index and word hash."""
    block = TextBlock([plain(t) for t in texts])
    words = block.words()
    _, first = np.unique(words ^ mix(block.word_doc.astype(np.uint64) + np.uint64(1)), return_index=True)
    first.sort()
    return block.word_doc[first], words[first]


def _hash_terms(terms: Sequence[str]) -> np.ndarray:
    return TextBlock([t.lower().encode() for t in terms]).words()


def fit_words(texts: Sequence[bytes | None], labels: Sequence[int], **settings) -> WordClassifier:
    """Train on texts and their 0/1 labels; the settings are those of :func:`fit_presence`."""
    return fit_presence(*distinct_words(texts), labels, **settings)


def fit_presence(doc: np.ndarray, word: np.ndarray, labels: Sequence[int],
                 identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, swap_penalty: float = 10.0,
                 l2: float = 0.1, surprise: float = 4.0, steps: int = 300) -> WordClassifier:
    """Logistic regression on which words a text has, with a penalty on swaps of identity terms.

    Only words whose share differs between the two labels by ``surprise`` standard errors take
    part, and the identity terms themselves.
    """
    y = np.asarray(labels, float)
    vocabulary, column = np.unique(word, return_inverse=True)
    n1 = max(y.sum(), 1)
    n0 = max(len(y) - y.sum(), 1)
    with_1, total = np.bincount(column, y[doc], len(vocabulary)), np.bincount(column, minlength=len(vocabulary))
    share = total / max(len(y), 1)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n1 + 1 / n0))
    groups = [_hash_terms(g) for g in identity_terms]
    named = np.concatenate(groups) if groups else np.zeros(0, np.uint64)
    useful = (np.abs(with_1 / n1 - (total - with_1) / n0) > surprise * error) & (total >= 3)
    words = np.union1d(vocabulary[useful], named)

    at = np.searchsorted(words, word)
    hit = (at < len(words)) & (words[np.minimum(at, len(words) - 1)] == word) if len(words) else np.zeros(len(word), bool)
    doc, at = doc[hit], at[hit]
    # One row for each way to swap a term that a labelled text has: the score changes by w[a] - w[b].
    a, b, times = [], [], []
    present = np.bincount(at, minlength=len(words))
    for group in groups:
        places = np.searchsorted(words, group)
        for p in places:
            for q in places:
                if p != q and present[p]:
                    a.append(p), b.append(q), times.append(present[p])
    a, b, times = np.array(a, int), np.array(b, int), np.array(times, float)

    if not len(y):  # nothing is known: no text is called toxic
        return WordClassifier(words, np.zeros(len(words)), UNTAUGHT_BIAS)
    w, bias = np.zeros(len(words)), float(np.log(n1 / n0))
    m, v = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(bias + np.bincount(doc, w[at], len(y)))))
        slope = np.bincount(at, (p - y)[doc], len(words)) + l2 * w
        change = swap_penalty * times * (w[a] - w[b])
        slope += np.bincount(a, change, len(words)) - np.bincount(b, change, len(words))
        slope = np.append(slope, (p - y).sum()) / max(len(y), 1)
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return WordClassifier(words, w, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, bound: int = 12_000, **settings) -> WordClassifier:
    """Train on at most ``bound`` labelled documents of ``docs``."""
    def words(texts: list[bytes | None]) -> list:
        doc, word = distinct_words(texts)
        return [np.split(word.view(np.int64), np.searchsorted(doc, np.arange(1, len(texts))))]

    rows = map_texts(labelled_sample(docs, labels, "toxic", bound), ["doc_id", "label"], "words array<long>", words)
    rows = rows.toPandas().sort_values(["doc_id", "label"], kind="stable")
    doc = np.repeat(np.arange(len(rows)), rows["words"].map(len).to_numpy(np.int64))
    word = np.concatenate([np.zeros(0, np.int64), *rows["words"]]).view(np.uint64)
    return fit_presence(doc, word, rows["label"], **settings)


def score_texts(texts: Sequence[bytes | None], model: WordClassifier) -> np.ndarray:
    doc, word = distinct_words(texts)
    total = np.full(len(texts), model.bias)
    if len(model.words):
        at = np.minimum(np.searchsorted(model.words, word), len(model.words) - 1)
        hit = model.words[at] == word
        total += np.bincount(doc[hit], model.weights[at[hit]], len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def score_toxicity(docs: DataFrame, model: WordClassifier, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The probability that each text is toxic, as ``score``, and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without any known word.
    """
    def scored(texts: list[bytes | None]) -> list:
        score = score_texts(texts, model)
        return [score, (score >= 0.5).astype(np.int32)]

    return map_texts(docs, list(keep), "score double, predicted int", scored)
