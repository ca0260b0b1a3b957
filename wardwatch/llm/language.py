"""Language identification by prediction by partial matching.

For each language, frozen counts of which byte follows which context form a
variable-order context tree. A text costs each language a certain number of bits:
a byte seen after the longest context is coded there, and any other pays for an
escape to the next shorter one. The language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.text import map_texts

#: Bytes of context in the deepest node; codes of context and next byte fill 32 bits.
ORDER = 3
UNKNOWN = "und"
#: A letter, or a sign for a number such as "½", which is told apart afterwards.
_LETTER = re.compile(r"[^\W\d_]")
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_GAP = b" " * ORDER


def _grams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte of the texts its code with the three bytes before it, and where each text starts and ends."""
    data = np.frombuffer(_GAP + b"".join(t + _GAP for t in texts), np.uint8).astype(np.uint32)
    codes = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        codes |= data[ORDER - back:len(data) - back] << np.uint32(8 * back)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    start = np.cumsum(lengths + ORDER) - lengths - ORDER
    return codes, start, start + lengths


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTree:
    """Code lengths, in bits, of bytes after their contexts in one language."""

    def __init__(self, texts: Sequence[bytes]):
        codes, start, end = _grams(texts)
        inside = np.zeros(len(codes) + 1, np.int64)
        np.add.at(inside, start, 1)
        np.add.at(inside, end, -1)
        codes = codes[np.cumsum(inside[:-1]) > 0]
        self.levels = []
        for order in range(ORDER, -1, -1):
            grams, count = np.unique(codes & np.uint32(2 ** (8 * (order + 1)) - 1), return_counts=True)
            context, of, kinds = np.unique(grams >> np.uint32(8), return_inverse=True, return_counts=True)
            total = np.bincount(of, count, len(context)) + kinds
            self.levels.append((grams, np.log2(total[of] / count), context, np.log2(total / kinds)))

    def bits(self, codes: np.ndarray) -> np.ndarray:
        cost, left = np.zeros(len(codes)), np.arange(len(codes))
        for order, (grams, coded, context, escape) in zip(range(ORDER, -1, -1), self.levels):
            wanted = codes[left] & np.uint32(2 ** (8 * (order + 1)) - 1)
            if not len(grams):
                continue
            at, hit = _find(grams, wanted)
            cost[left[hit]] += coded[at[hit]]
            left, wanted = left[~hit], wanted[~hit]
            at, hit = _find(context, wanted >> np.uint32(8))
            cost[left[hit]] += escape[at[hit]]
        cost[left] += 8
        return cost


class LanguageModel:
    """The trees of all languages, with the code lengths of every four bytes seen in training laid out for lookup."""

    SLOTS = 22

    def __init__(self, texts: Mapping[str, Sequence[bytes]]):
        self.languages = sorted(texts)
        self.trees = [ContextTree([prepare(t) for t in texts[name]]) for name in self.languages]
        seen = [tree.levels[0][0] for tree in self.trees]
        self.codes = np.unique(np.concatenate(seen)) if seen else np.zeros(0, np.uint32)
        self.table = self._all_bits(self.codes)
        self._slots: np.ndarray | None = None

    def _all_bits(self, codes: np.ndarray) -> np.ndarray:
        return np.stack([tree.bits(codes) for tree in self.trees], 1).astype(np.float32) if self.trees else np.zeros((len(codes), 0), np.float32)

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint32(2654435769)) >> np.uint32(32 - self.SLOTS)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_slots": None}

    def text_bits(self, texts: Sequence[bytes]) -> np.ndarray:
        """Exact code length of each prepared text in each language: texts x languages."""
        if self._slots is None:
            self._slots = np.zeros(2 ** self.SLOTS, np.int32)
            self._slots[self._slot(self.codes)] = np.arange(len(self.codes))
        codes, start, end = _grams(texts)
        at = self._slots[self._slot(codes)]
        missed = np.flatnonzero(self.codes[at] != codes)
        rare, back = np.unique(codes[missed], return_inverse=True)
        known, hit = _find(self.codes, rare)
        extra = self.table[known]
        extra[~hit] = self._all_bits(rare[~hit])
        total = np.empty((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            bits = self.table[:, k][at]
            bits[missed] = extra[back, k]
            sums = np.concatenate([[0.0], np.cumsum(bits, dtype=np.float64)])
            total[:, k] = sums[end] - sums[start]
        return total

    def identify(self, texts: Sequence[bytes | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the probability of all languages."""
        lettered = np.array([t is not None and has_letter(t.decode("utf-8", "replace")) for t in texts], bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = self.text_bits([prepare(t) for t in texts])
        best = bits.argmin(1)
        share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], np.where(lettered, share, 0.0))


def has_letter(text: str) -> bool:
    return any(m.group().isalpha() for m in _LETTER.finditer(text))


def prepare(text: bytes | None) -> bytes:
    """Lower case, with everything in ASCII but letters turned into spaces."""
    return (text or b"").decode("utf-8", "replace").lower().encode().translate(_LETTERS_ONLY)


def fit_languages(docs: DataFrame, learn_from: Column | None = None, texts_per_language: int = 1000) -> LanguageModel:
    """Learn every value of ``lang`` from about ``texts_per_language`` of its texts, picked by a hash of the id.

    ``learn_from`` says which documents may be used. Null texts and null languages teach nothing.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    if learn_from is not None:
        usable = usable.where(learn_from)
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, texts_per_language / n)])
    drawn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(7)), F.lit(1_000_000)) / 1_000_000
    texts: dict[str, list[bytes]] = {}
    for name, text in usable.where(drawn < share[F.col("lang")]).select("lang", F.col("text").cast("binary")).collect():
        texts.setdefault(name, []).append(bytes(text))
    return LanguageModel(texts)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document.

    A null text and a text without any letter are ``und`` with score 0. Ties go to the
    language that comes first by name.
    """
    return map_texts(docs, list(keep), "lang_pred string, score double", lambda texts: list(model.identify(texts)))
