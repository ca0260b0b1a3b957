"""Finds benchmark items inside training documents.

An item counts as found if a document holds at least 80 % of its five-word shingles.
Items are partitioned by size. In a partition, each item is represented by its lowest shingle
hashes (a bottom-k MinHash signature), as many as the partition's largest item needs for
one of them to lie in every document that holds enough of the item. The search therefore
misses nothing however long the document is, and only documents that hold part of a
signature are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.text import TextBlock, expand_texts, plain, shingles

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


class ItemIndex:
    """Signatures and full shingle sets of some items, as sorted arrays."""

    def __init__(self, texts: Sequence[bytes | None], containment: float = CONTAINMENT):
        block = TextBlock([plain(t) for t in texts])
        hashes, at = shingles(block.words(), block.word_doc, SHINGLE_WORDS)
        pairs = np.unique(np.stack([block.word_doc[at].astype(np.uint64), hashes], 1), axis=0)
        item, hashes = pairs[:, 0].astype(np.int64), pairs[:, 1]
        self.size = np.bincount(item, minlength=len(texts))
        # Sizes 2**(c-1) .. 2**c - 1 form partition c. Shingles of an item stand in ascending order of their hash.
        largest = 2 ** np.ceil(np.log2(self.size + 1)).astype(np.int64) - 1
        needed = largest - np.ceil(containment * largest - 1e-9).astype(np.int64) + 1
        rank = np.arange(len(item)) - (np.cumsum(self.size) - self.size)[item]
        self.signatures = np.unique(hashes[rank < needed[item]])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item = hashes[order], item[order]
        self.least = np.ceil(containment * self.size - 1e-9)

    def search(self, texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and number of shared shingles, for every item that a text holds."""
        nothing = np.zeros(0, np.int64)
        if not len(self.hashes):
            return nothing, nothing, nothing
        block = TextBlock([plain(t) for t in texts])
        hashes, at = shingles(block.words(), block.word_doc, SHINGLE_WORDS)
        doc = block.word_doc[at]
        near = np.minimum(np.searchsorted(self.signatures, hashes), len(self.signatures) - 1)
        candidate = np.zeros(block.n, bool)
        candidate[doc[self.signatures[near] == hashes]] = True
        hashes, doc = hashes[candidate[doc]], doc[candidate[doc]]
        first, last = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        times = last - first
        entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        found = np.unique(np.repeat(doc, times) * len(self.hashes) + entry)
        doc, item = found // len(self.hashes), self.item[found % len(self.hashes)]
        pair, shared = np.unique(doc * len(self.size) + item, return_counts=True)
        doc, item = pair // len(self.size), pair % len(self.size)
        enough = shared >= self.least[item]
        return doc[enough], item[enough], shared[enough]


def _item_groups(items: DataFrame, group_size: int) -> Iterator[list]:
    parts = max(1, math.ceil(items.count() / group_size))
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()


def find_items(docs: DataFrame, items: DataFrame, group_size: int = 50_000) -> DataFrame:
    """Every pair of a document and an item that it holds: ``doc_id, item_id, n_shingles, n_found, containment``.

    Case and ASCII punctuation do not matter. Items are searched in groups of about ``group_size``, each
    in one pass over the documents. Null texts and items of fewer than five words match nothing;
    rows repeated in a table yield repeated pairs only for documents.
    """
    found = None
    items = items.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    kind = items.schema["item_id"].dataType.simpleString()
    for rows in _item_groups(items, group_size):
        index, ids = ItemIndex([r["text"].encode() for r in rows]), [r["item_id"] for r in rows]

        def search(texts: list[bytes | None], index: ItemIndex = index, ids: list = ids) -> tuple[np.ndarray, list]:
            doc, item, shared = index.search(texts)
            size = index.size[item]
            return doc, [[ids[i] for i in item], size, shared, shared / size]

        part = expand_texts(docs, ["doc_id"], f"item_id {kind}, n_shingles long, n_found long, containment double", search)
        found = part if found is None else found.unionByName(part)
    return found
