"""Quality filtering: fixed rules on document statistics, then boosted trees trained on labelled quality."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm import boosted_trees
from wardwatch.llm.text import TextBlock, labelled_sample, map_texts, mix, shingles

#: Characters that mark leftover formatting rather than prose.
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WORDS = 5

#: What the trees see, and the direction in which quality may move as the value rises (0: either).
FEATURES = {"log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "duplicate_line_share": -1,
            "repeated_word_share": -1, "distinct_word_share": 0, "digit_share": 0, "upper_share": 0,
            "punctuation_share": 0, "words_per_line": 0}

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(SYMBOLS))
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?'\"()-"))
_STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, features array<double>"


def text_statistics(texts: list[bytes | None]) -> list:
    """Counts per text, exact, and the feature rows for the trees.

    Words are runs of bytes other than ASCII white space. A duplicate line has a word and
    equals an earlier line of its text. Repeated words lie in a run of five words that the
    text holds at least twice. Null and empty texts have only zeros.
    """
    block = TextBlock(texts)
    words, doc = block.words(), block.word_doc
    salt = mix(np.arange(1, block.n + 1, dtype=np.uint64))
    solid = ~block.space
    word_chars = block.per_text(solid & ((block.data & 0xC0) != 0x80))
    n_symbols = block.per_text(_SYMBOL[block.data])

    line_end = np.flatnonzero(block.data == 10)
    line_start = np.concatenate([[0], line_end[:-1] + 1]) if len(line_end) else line_end
    line_doc = np.searchsorted(block.end, line_end)
    filled = np.concatenate([[0], np.cumsum(solid)])
    filled = filled[line_end] > filled[line_start]
    lines = np.bincount(line_doc[filled], minlength=block.n)
    keys = block.hashes(line_start[filled], line_end[filled]) ^ salt[line_doc[filled]]
    _, first = np.unique(keys, return_index=True)
    n_dup_lines = lines - np.bincount(line_doc[filled][first], minlength=block.n)

    runs, at = shingles(words, doc, REPEAT_WORDS)
    _, inverse, count = np.unique(runs ^ salt[doc[at]], return_inverse=True, return_counts=True)
    again = at[count[inverse] > 1]
    cover = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + REPEAT_WORDS, minlength=len(words) + 1)
    n_repeat_words = np.bincount(doc[np.cumsum(cover)[: len(words)] > 0], minlength=block.n)
    _, first = np.unique(words ^ salt[doc], return_index=True)
    distinct = np.bincount(doc[first], minlength=block.n)

    w, c = np.maximum(block.n_words, 1), np.maximum(word_chars, 1)
    features = np.stack([
        np.log1p(block.n_words), word_chars / w, n_symbols / w, n_dup_lines / np.maximum(lines, 1),
        n_repeat_words / w, distinct / w, block.per_text(_DIGIT[block.data]) / c,
        block.per_text(_UPPER[block.data]) / c, block.per_text(_PUNCTUATION[block.data]) / c,
        block.n_words / np.maximum(lines, 1)], 1)
    return [block.n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, list(features)]


def fit_quality(docs: DataFrame, labels: DataFrame, bound: int = 20_000) -> boosted_trees.BoostedTrees | None:
    """Train on at most ``bound`` labelled documents; None where the labels do not show both classes."""
    sample = labelled_sample(docs, labels, "quality", bound)
    rows = map_texts(sample, ["doc_id", "label"], _STATISTICS, text_statistics).select("doc_id", "label", "features").toPandas()
    rows = rows.sort_values(["doc_id", "label"], kind="stable")
    if rows["label"].nunique() < 2:
        return None
    return boosted_trees.fit(np.stack(rows["features"]), rows["label"].to_numpy(float), np.array(list(FEATURES.values())))


def rate_quality(docs: DataFrame, model: boosted_trees.BoostedTrees | None, keep: float = 0.5) -> DataFrame:
    """Judge every document: its counts, ``base_failed`` by the fixed rules, ``quality`` and ``kept``.

    ``quality`` is the trees' probability of a good text. A document is kept if it passes the
    rules and that probability is at least ``keep``; without a model the rules alone decide.
    """
    def rated(texts: list[bytes | None]) -> list:
        *counts, features = text_statistics(texts)
        quality = model.probability(np.array(features)) if model else np.ones(len(texts))
        failed = (counts[0] < LEAST_WORDS) | (100 * counts[4] > MOST_REPEATED_PERCENT * counts[0])
        return [*counts, failed, ~failed & (quality >= keep), quality]

    return map_texts(docs, ["doc_id"], _STATISTICS.replace(
        "features array<double>", "base_failed boolean, kept boolean, quality double"), rated)
