"""Removes passages that stand earlier in the corpus, keeping their first copy.

Two operators share one way to bring equal passages together. Both look at windows, which are
runs of a fixed number of bytes or words, and both judge every window of every text exactly.

1. Each window is known by its lowest hash of a shorter stretch. Neighbouring windows share
   that key, so a text gives one row for some dozens of windows: their key, and a hash of the
   whole stretch that they span. Equal windows always have equal keys.
2. Rows with one key meet. Where the whole stretch is that of an earlier row, all its windows are
   copies. Where only the key is shared, the windows stay open.
3. Only for open windows does text travel: the stretches with one key are compared in
   one task, by a suffix order or by doubling the length.

Exact copies are settled in the task that reads them, so that groups of copies arrive as one
row for each task. Keys with very many different stretches (a common phrase) are dealt on by
single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from wardwatch.llm.text import RangeHashes, TextBlock, blocks, mix
from wardwatch.session import Materializer

CROWDED = 1000
_LAST = 2**63 - 1
_ROWS_AT_ONCE = 2_000_000
_SYMBOLS_AT_ONCE = 500_000
_COPY, _OPEN, _SINGLE = 0, 1, 2

Places = tuple[np.ndarray, np.ndarray]


def _stretches(hashes: RangeHashes, begin: np.ndarray, end: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Key, hash of the whole stretch, text, first window (within the text) and number of windows."""
    short = max(1, length // 3)
    at = np.arange(hashes.n - short + 1)
    if hashes.n < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    lowest, width, wanted = hashes(at, at + short), 1, length - short + 1
    own = lowest
    while 2 * width <= wanted:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    n = hashes.n - length + 1
    lowest = np.minimum(lowest[:n], lowest[wanted - width:][:n])
    inside = np.zeros(hashes.n + 1, np.int64)
    long_enough = end - begin >= length
    np.add.at(inside, begin[long_enough], 1)
    np.add.at(inside, end[long_enough] - length + 1, -1)
    inside = np.cumsum(inside)[:n] > 0
    new = np.ones(n, bool)
    # A window that begins with its key is the last one at this place of the key, even if the key comes again.
    new[1:] = (lowest[1:] != lowest[:-1]) | (own[: n - 1] == lowest[:-1]) | ~inside[:-1]
    new[np.minimum(begin[long_enough], n - 1)] = True
    first = np.flatnonzero(new | ~inside)
    count = np.diff(first, append=n)
    first, count = first[inside[first]], count[inside[first]]
    text = np.searchsorted(begin, first, "right") - 1
    return lowest[first], hashes(first, first + count + length - 1), text, first - begin[text], count


def _mark_copies(key: np.ndarray, whole: np.ndarray, doc: np.ndarray, start: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key and stretch. Gives the order, which rows are later copies, and where a new stretch begins."""
    order = np.lexsort((start, doc, whole, key))
    key, whole, doc, start = key[order], whole[order], doc[order], start[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    later = doc > doc[first]
    return order, later | (doc == doc[first]) & (start > start[first]) if within else later, new


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def _find_stretches(batches: Iterator[pa.RecordBatch], units: Callable, length: int, within: bool) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def settled() -> pa.RecordBatch:
        key, whole, doc, mark, start, count = (np.concatenate(c) for c in zip(*held))
        order, copy, _ = _mark_copies(key, whole, doc, start, within)
        key, whole, doc, mark, start, count = (c[order] for c in (key, whole, doc, mark, start, count))
        # A settled row can go anywhere; its key only has to spread.
        key = np.where(copy, mix(doc.view(np.uint64) + start.view(np.uint64)), key)
        return _batch("key whole doc mark start count copy", key.view(np.int64), whole.view(np.int64), doc, mark,
                      start.astype(np.int32), count.astype(np.int32), copy)

    for part in blocks(batches, "_text"):
        hashes, begin, end = units(part["_text"].to_pylist())
        key, whole, text, start, count = _stretches(hashes, begin, end, length)
        held.append((key, whole, part["doc_id"].to_numpy()[text], part["mark"].to_numpy()[text], start, count))
        if sum(len(h[0]) for h in held) >= _ROWS_AT_ONCE:
            yield settled()
            held = []
    if held:
        yield settled()


def _compare_stretches(batches: Iterator[pa.RecordBatch], within: bool) -> Iterator[pa.RecordBatch]:
    """Tell copies from open windows among all rows of some keys; rows that nothing else resembles go."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    key, whole, doc, mark, start, count, copy = (table[c].to_numpy() for c in table.column_names)
    yield _batch("doc mark start count mode key", doc[copy], mark[copy], start[copy], count[copy], np.full(copy.sum(), _COPY, np.int32), key[copy])
    key, whole, doc, mark, start, count = (c[~copy] for c in (key, whole, doc, mark, start, count))
    order, copy, new = _mark_copies(key, whole, doc, start, within)
    key, doc, mark, start, count = (c[order] for c in (key, doc, mark, start, count))
    group = np.cumsum(np.diff(key, prepend=key[:1] - 1) != 0) - 1
    different = np.bincount(group, new)[group] if len(group) else np.zeros(0)
    mode = np.where(copy, _COPY, np.where(different > CROWDED, _SINGLE, _OPEN)).astype(np.int32)
    kept = copy | (different > 1)
    yield _batch("doc mark start count mode key", doc[kept], mark[kept], start[kept], count[kept], mode[kept], key[kept])


def _cut_open(batches: Iterator[pa.RecordBatch], cutter: Callable, length: int) -> Iterator[pa.RecordBatch]:
    """The stretches of text whose windows are still open."""
    for part in blocks(batches, "_text"):
        rows = [(d, m, t, r) for d, m, t, r in zip(*(part[c].to_pylist() for c in ("doc_id", "mark", "_text", "runs"))) if r]
        out: list[tuple] = []
        for doc, mark, text, runs in rows:
            runs = [r for r in runs if r["mode"] != _COPY]
            if not runs:
                continue
            cut = cutter(text)
            for r in runs:
                a, n = r["start"], r["count"]
                if r["mode"] == _OPEN:
                    out.append((r["key"], doc, mark, a, cut(a, a + n + length - 1)))
                else:
                    pieces = [cut(i, i + length) for i in range(a, a + n)]
                    out += [(int.from_bytes(hashlib.blake2b(p, digest_size=8).digest(), "little", signed=True), doc, mark, a + i, p)
                            for i, p in enumerate(pieces)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))], names=["key", "doc", "mark", "start", "piece"])


def _resolve(batches: Iterator[pa.RecordBatch], repeated: Callable, size: int, length: int) -> Iterator[pa.RecordBatch]:
    """Find the open windows that are copies, among all stretches with some keys.

    Keys are taken together until their stretches come to some hundred thousand symbols, so memory does not grow
    with the number of keys in a task.
    """
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    table = table.sort_by("key")
    lengths = pc.binary_length(table["piece"]).to_numpy().astype(np.int64) // size
    key = table["key"].to_numpy()
    part = (np.cumsum(lengths) - lengths) // _SYMBOLS_AT_ONCE
    new_key = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
    cuts = np.append(new_key[np.flatnonzero(np.diff(part[new_key], prepend=-1))], len(key))
    for a, b in zip(cuts, cuts[1:]):
        yield from _resolve_some(table.slice(a, b - a), lengths[a:b], repeated, size, length)


def _resolve_some(table: pa.Table, lengths: np.ndarray, repeated: Callable, size: int, length: int) -> Iterator[pa.RecordBatch]:
    symbols = np.frombuffer(b"".join(table["piece"].to_pylist()), np.uint8 if size == 1 else np.uint64)
    begin = np.cumsum(lengths) - lengths
    piece = np.repeat(np.arange(len(lengths)), lengths)
    offset = np.arange(len(symbols)) - begin[piece]
    doc, start = table["doc"].to_numpy()[piece], table["start"].to_numpy()[piece] + offset
    found = np.flatnonzero(repeated(symbols, offset + length <= lengths[piece], doc, start))
    if len(found):
        run = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(piece[found], prepend=-1) != 0))
        yield _batch("doc mark start count", doc[found[run]], table["mark"].to_numpy()[piece[found[run]]], start[found[run]].astype(np.int32),
                     np.diff(run, append=len(found)).astype(np.int32))


def _remove(docs: DataFrame, name: str, units: Callable, cutter: Callable, repeated: Callable, size: int, length: int,
            within: bool, finish: Callable, fields: str, keep: list[str]) -> DataFrame:
    spark = docs.sparkSession
    # Several texts may have one id, or none: the id only orders them, and with a hash of the text it tells rows apart.
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"), F.xxhash64("text").alias("mark"), F.col("text").cast("binary").alias("_text"),
                       F.struct(F.lit(0).alias("_"), *keep).alias("row"))
    place = "doc long, mark long, start int, count int"
    found = (docs.mapInArrow(partial(_find_stretches, units=units, length=length, within=within),
                             f"key long, whole long, {place}, copy boolean")
             .repartition("key").mapInArrow(partial(_compare_stretches, within=within), f"{place}, mode int, key long"))
    found = Materializer(spark, name).save(found, "windows")
    runs = found.groupBy(F.col("doc").alias("doc_id"), "mark").agg(F.collect_list(F.struct("start", "count", "mode", "key")).alias("runs"))
    docs = docs.join(runs, ["doc_id", "mark"], "left")
    copies = (docs.mapInArrow(partial(_cut_open, cutter=cutter, length=length), "key long, doc long, mark long, start int, piece binary")
              .repartition("key").mapInArrow(partial(_resolve, repeated=repeated, size=size, length=length), place)
              .groupBy(F.col("doc").alias("doc_id"), "mark").agg(F.collect_list(F.struct("start", "count")).alias("more")))

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "_text"):
            out = []
            for doc, text, runs, more in zip(*(part[c].to_pylist() for c in ("doc_id", "_text", "runs", "more"))):
                gone = [(r["start"], r["start"] + r["count"] + length - 1) for r in (runs or []) if r["mode"] == _COPY]
                gone += [(r["start"], r["start"] + r["count"] + length - 1) for r in more or []]
                out.append((None if doc == _LAST else doc, *finish(text or b"", merge_spans(gone))))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*out), kinds)), part["row"]], names=schema.names)

    schema = T._parse_datatype_string("doc_id long, " + fields)
    kinds = [to_arrow_type(f.dataType) for f in schema]
    schema = T.StructType([*schema, docs.schema["row"]])
    result = docs.join(copies, ["doc_id", "mark"], "left").select("doc_id", "_text", "row", "runs", "more").mapInArrow(finished, schema)
    return result if keep else result.drop("row")


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


# --- Bytes: longest previous factors -------------------------------------------------------------------


def _rank_equal(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the keys, for each in that order the place of the first equal one, and which have an equal one."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.append(np.diff(keys, prepend=keys[:1] - 1) != 0, True)
    return order, np.maximum.accumulate(np.where(new[:-1], np.arange(len(keys)), 0)), ~(new[:-1] & new[1:])


def suffix_ranks(data: np.ndarray, limit: int) -> list[tuple[int, np.ndarray]]:
    """Ranks of all suffixes by their first 1, 2, 4, 7, 14, .. bytes, then by ``limit`` of them.

    The rank of a suffix is the number of smaller ones. Once it has a rank of its own, it is not sorted again.
    """
    n, width = len(data), min(7, limit)
    padded = np.append(data.astype(np.int64) + 1, np.zeros(7, np.int64))  # the end comes before any byte
    word = np.zeros(n, np.int64)
    for i in range(width):
        word |= padded[i:i + n] << 54 - 9 * i
    levels = [(w, word >> 63 - 9 * w) for w in (1, 2, 4) if w < width]
    order, first, shared = _rank_equal(word)
    rank = np.empty(n, np.int64)
    rank[order] = first
    levels.append((width, rank))
    tied = order[shared]
    while width < limit:
        step = min(width, limit - width)
        following = np.where(tied + step < n, rank[np.minimum(tied + step, n - 1)] + 1, 0)
        order, first, shared = _rank_equal(rank[tied] << 32 | following)
        tied, old = tied[order], rank[tied[order]]
        start = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, np.arange(len(old)), 0))
        rank = rank.copy()
        rank[tied] = old + first - start
        tied = tied[shared]
        width += step
        levels.append((width, rank))
    return levels


def longest_previous_factors(data: np.ndarray, place: np.ndarray, limit: int, least: int = 1) -> np.ndarray:
    """For each suffix, the length (at most ``limit``) of the longest match that begins at a smaller ``place``.

    In suffix order the best earlier match of a suffix is its previous or next suffix with a smaller place.
    Both are found for all suffixes together: each follows the links of the neighbour that it
    points to until that one is smaller, and keeps the least common prefix on the way. Matches
    shorter than ``least`` count as none. Places are below 2**31.
    """
    n = len(data)
    levels = suffix_ranks(data, limit)
    rank = levels[-1][1]
    # If only whole matches count, suffixes that equal no other one have none.
    some = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1) if least >= limit else np.arange(n)
    order = some[np.argsort(rank[some] << 32 | place[some])]
    result = np.zeros(n, np.int64)
    if not len(order):
        return result
    a, b = order[:-1], order[1:]
    length = np.where((levels[-1][1][a] == levels[-1][1][b]) & (np.maximum(a, b) + limit <= n), limit, 0)
    for width, rank in reversed(levels[:-1] if least < limit else []):
        i, j = a + length, b + length
        fits = (length + width <= limit) & (np.maximum(i, j) + width <= n)
        length += np.where(fits & (rank[np.minimum(i, n - 1)] == rank[np.minimum(j, n - 1)]), width, 0)
    m = len(order)
    common = np.zeros(m, np.int64)  # with the suffix before it in order
    common[1:] = np.where(length >= least, length, 0)
    placed, best = place[order], np.zeros(m, np.int64)
    for step in (-1, 1):
        link = np.arange(m) + step
        shared = common.copy() if step < 0 else np.append(common[1:], 0)
        active = np.arange(m)
        while True:
            active = active[(link[active] >= 0) & (link[active] < m)]
            active = active[(placed[link[active]] >= placed[active]) & (shared[active] > 0)]
            if not len(active):
                break
            over = link[active]
            shared[active] = np.minimum(shared[active], shared[over])
            link[active] = link[over]
        there = (link >= 0) & (link < m)
        there[there] = placed[link[there]] < placed[there]
        best = np.maximum(best, np.where(there, shared, 0))
    result[order] = best
    return result


def _byte_units(texts: list[bytes | None]) -> tuple[RangeHashes, np.ndarray, np.ndarray]:
    block = TextBlock(texts)
    block.hashes(block.start[:1], block.start[:1])
    return block._hashes, block.start, block.end


def _byte_cutter(text: bytes) -> Callable:
    return lambda a, b: text[a:b]


def _earlier_bytes(symbols: np.ndarray, whole: np.ndarray, doc: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    # What runs on into the next stretch is no window to match, so its place is the last one.
    place, window = np.full(len(symbols), 2**31 - 1), np.flatnonzero(whole)
    window = window[np.lexsort((start[window], doc[window]))]
    place[window] = np.cumsum((np.diff(doc[window], prepend=-1) != 0) | (np.diff(start[window], prepend=-1) != 0))
    return whole & (longest_previous_factors(symbols, place, length, length) >= length)


def _keep_bytes(text: bytes, gone: list[tuple[int, int]]) -> tuple:
    kept, at = [], 0
    for a, b in gone:
        kept.append(text[at:a])
        at = b
    kept = b"".join([*kept, text[at:]])
    return len(text), len(text) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")


def remove_repeated_bytes(docs: DataFrame, length: int = 100, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also begins earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same one and an earlier start; null ids come last, and rows
    with one id count as one document's. Gives ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``, the
    last with the remaining text less any characters that were cut in two, and the columns ``keep`` in a struct ``row``. Null texts are empty.
    """
    return _remove(docs, "repeated-bytes", _byte_units, _byte_cutter, partial(_earlier_bytes, length=length), 1, length, True,
                   _keep_bytes, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string", list(keep))


# --- Words: doubling the length ------------------------------------------------------------------------


def windows_by_doubling(symbols: np.ndarray, whole: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """Which windows of ``length`` symbols also begin in a smaller document.

    Starts with windows of a few symbols. Only those found in several documents are joined with the one that
    follows to twice the length, until the wanted length is reached or none is left.
    """
    widths = [length]
    while widths[-1] > 3:
        widths.append((widths[-1] + 1) // 2)
    n, width = len(symbols), widths.pop()
    at = np.flatnonzero(np.arange(n) + width <= n)
    names = RangeHashes(symbols)(at, at + width)
    while len(at):
        if width == length:
            at, names = at[whole[at]], names[whole[at]]
        name, group = np.unique(names, return_inverse=True)
        low, high = np.full(len(name), _LAST), np.full(len(name), -_LAST)
        np.minimum.at(low, group, doc[at])
        np.maximum.at(high, group, doc[at])
        shared = (low < high)[group]
        if width == length:
            found = np.zeros(n, bool)
            found[at[shared & (doc[at] > low[group])]] = True
            return found
        at, group = at[shared], group[shared]
        names_at = np.full(n + 1, -1)
        names_at[at] = group
        step = widths[-1] - width
        follows = names_at[np.minimum(at + step, n)]
        at, group, follows = at[follows >= 0], group[follows >= 0], follows[follows >= 0]
        names, width = mix(mix(group.astype(np.uint64)) + follows.astype(np.uint64)), widths.pop()
    return np.zeros(n, bool)


def _word_units(texts: list[bytes | None]) -> tuple[RangeHashes, np.ndarray, np.ndarray]:
    block = TextBlock(texts)
    return RangeHashes(block.words()), block.first_word, block.first_word + block.n_words


def _word_cutter(text: bytes) -> Callable:
    words = TextBlock([text]).words()
    return lambda a, b: words[a:b].tobytes()


def _earlier_words(symbols: np.ndarray, whole: np.ndarray, doc: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    return windows_by_doubling(symbols, whole, doc, length)


def _keep_words(text: bytes, gone: list[tuple[int, int]]) -> tuple:
    words = text.split()
    kept, at = [], 0
    for a, b in gone:
        kept += words[at:a]
        at = b
    kept += words[at:]
    joined = b" ".join(kept)
    return len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode("utf-8", "ignore")


def remove_repeated_words(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also begins in a document with a smaller id.

    Words are runs of characters other than ASCII white space, compared as they stand. Null ids come last. Gives
    ``doc_id, n_words, n_removed, kept_sha256, kept``, the last with the remaining words joined by spaces.
    """
    return _remove(docs, "repeated-words", _word_units, _word_cutter, partial(_earlier_words, length=length), 8, length, False,
                   _keep_words, "n_words long, n_removed long, kept_sha256 string, kept string", [])
