"""Scores texts by a two-word language model whose counts sit in a log-frequency Bloom filter.

The filter holds every pair of successive tokens that training has seen. Counts
are quantised on a logarithmic scale: a pair of level q is entered as (pair, 1) .. (pair, q), and a
reader probes these in turn until one is missing. The filter grows with the corpus, so it is never
in one place: it has segments of bounded size, whose number follows the input.

Every text is split once. Texts are gathered in blocks, which number their distinct words and keep each text as a list of
these numbers. A block sends its distinct words and pairs to their segments, with how often training holds them, and gets counts and
levels back. Single words are counted exactly, by 64 bits of hash; their counts give the plain score and temper the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from wardwatch.llm.text import TextBlock, blocks, mix, shuffles_dropped
from wardwatch.session import Materializer

#: Texts are gathered until a block has this many tokens.
BLOCK_TOKENS = 2_000_000
#: One segment for so many bytes of text. Few enough pairs then meet in a segment for 32 bits to tell them apart, far better than the filter does.
SEGMENT_BYTES = 8 << 20
#: Each level of a quantised count stands for counts half as large again as the one before.
LEVEL_BASE = 1.5
PROBES, BITS_PER_ENTRY = 3, 12
#: Weight of what followed the previous word in training, against the word's share of all tokens.
CONTEXT_WEIGHT = 0.25

_END = np.uint64(0x5851F42D4C957F2D)
_SPELLED, _WORDS, _PAIRS = 0, 1, 2
_INDEX = "_block long, _tokens binary, _order int, _segment long, _grams binary, _counts binary"
_ANSWERS = "_block long, _order int, _segment long, _told binary, _trained long, _kinds long"


def pair_grams(sequence: np.ndarray) -> np.ndarray:
    """Each token hash with the one before it. Every text closes with the end token, which also opens the next."""
    before = np.concatenate([[_END], sequence[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + sequence)


def token_hashes(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case (A-Z only), with an end token after each text, and the number of tokens of each."""
    block = TextBlock([(t or b"").lower() for t in texts])
    sequence = np.full(len(block.word_start) + block.n, _END)
    sequence[np.arange(len(block.word_start)) + block.word_doc] = block.words()
    return sequence, block.n_words + 1


def _places(grams: np.ndarray, level: int) -> Iterator[np.ndarray]:
    h = mix(grams + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    step = (h >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield h + np.uint64(i) * step


def filter_segment(grams: np.ndarray, count: np.ndarray, bits_per_entry: int = BITS_PER_ENTRY) -> bytes:
    """The bits of one segment, a power of two in number, for n-grams and their counts."""
    level = 1 + np.floor(np.log(np.maximum(count, 1)) / math.log(LEVEL_BASE) + 1e-9).astype(np.int64)
    size = 2 ** max(3, math.ceil(math.log2(max(level.sum(), 1) * bits_per_entry)))
    bits = np.zeros(size, bool)
    for q in range(1, int(level.max(initial=0)) + 1):
        for place in _places(grams[level >= q], q):
            bits[place & np.uint64(size - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def probe_segment(bits: bytes, grams: np.ndarray) -> np.ndarray:
    """Levels of n-grams in one segment, 0 for those it lacks; never below the true level and rarely above it."""
    held = np.frombuffer(bits, np.uint8)
    level, left, q = np.zeros(len(grams), np.uint8), np.arange(len(grams)), 1
    while len(left):
        there = np.ones(len(left), bool)
        for place in _places(grams[left], q):
            place &= np.uint64(len(held) * 8 - 1)
            there &= (held[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
        left = left[there]
        level[left] = q
        q += 1
    return level


def _cut(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Successive runs of an array, each as one binary value."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * values.strides[0]
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _number_bytes(words: int) -> int:
    """How many bytes the word numbers of a block take."""
    return max(1, (max(words - 1, 0).bit_length() + 7) // 8)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _batch(schema: T.StructType, rows: int, columns: dict[str, pa.Array | int]) -> pa.RecordBatch:
    """Rows with the given columns or constants, and nulls in all others."""
    kinds = {f.name: to_arrow_type(f.dataType) for f in schema}
    arrays = [pa.repeat(pa.scalar(v, kinds[c]), rows) if isinstance(v, int) else pa.nulls(rows, kinds[c]) if v is None else v
              for c, v in ((c, columns.get(c)) for c in kinds)]
    return pa.RecordBatch.from_arrays(arrays, names=schema.names)


def _send(schema: T.StructType, block: int, order: int, grams: np.ndarray, count: np.ndarray, segments: int) -> pa.RecordBatch:
    """One row for each segment that some of the ascending ``grams`` belong to."""
    segment = ((grams >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(segment, prepend=-1))
    lengths = np.diff(first, append=len(grams))
    return _batch(schema, len(first), {
        "_block": block, "_order": order, "_segment": pa.array(segment[first]), "_counts": _cut(count.astype(np.int32), lengths),
        "_grams": _cut(grams if order == _WORDS else grams.astype(np.uint32), lengths)})


def index_texts(docs: DataFrame, keep: list[str], learn_from: Column, segments: int) -> DataFrame:
    """Texts as lists of word numbers, and what their blocks ask the segments.

    A row is either a text (``keep`` and ``_tokens``) or the part of a block's words or pairs that belongs to one segment.
    """
    schema = T.StructType([T.StructField(c, docs.schema[c].dataType) for c in keep] + list(T._parse_datatype_string(_INDEX)))

    def index(block: int, held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        sequence = np.concatenate([s for _, s, _ in held])
        learned = np.concatenate([np.repeat(part["_learn"].to_numpy(zero_copy_only=False), n) for part, _, n in held])
        words, at = np.unique(sequence, return_inverse=True)
        yield _send(schema, block, _WORDS, words, np.bincount(at, learned, len(words)), segments)
        numbers, done = np.ascontiguousarray(at.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_number_bytes(len(words))]), 0
        for part, _, n in held:
            yield _batch(schema, part.num_rows, {**{c: part[c] for c in keep}, "_block": block, "_tokens": _cut(numbers[done:done + n.sum()], n)})
            done += n.sum()
        pairs, at = np.unique(pair_grams(sequence), return_inverse=True)
        yield _send(schema, block, _PAIRS, pairs, np.bincount(at, learned, len(pairs)), segments)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, []
        for part in blocks(batches, "_text"):
            held.append((part.select([*keep, "_learn"]), *token_hashes(part["_text"].to_pylist())))
            if sum(len(s) for _, s, _ in held) >= BLOCK_TOKENS:
                yield from index(block, held)
                block, held = block + 1, []
        if held:
            yield from index(block, held)

    return docs.select(*keep, F.col("text").cast("binary").alias("_text"), F.coalesce(learn_from, F.lit(False)).alias("_learn")).mapInArrow(run, schema)


def answer_blocks(index: DataFrame) -> DataFrame:
    """Build every segment and give each block the counts of its words and the levels of its pairs, in the order asked.

    Rows without a block describe the segments: the bits of the filter, or how many tokens and distinct words training has.
    """
    schema = T._parse_datatype_string(_ANSWERS)

    def answer(part: pa.Table) -> pa.Table:
        order, segment = part["_order"][0].as_py(), part["_segment"][0].as_py()
        grams, at = np.unique(_joined(part["_grams"], np.uint64 if order == _WORDS else np.uint32), return_inverse=True)
        count = np.bincount(at, _joined(part["_counts"], np.int32), len(grams)).astype(np.int64)
        own = {"_order": order, "_segment": segment}
        if order == _WORDS:
            told, about = count, {"_trained": int(count.sum()), "_kinds": int(np.count_nonzero(count))}
        else:
            grams = grams.astype(np.uint64)
            bits = filter_segment(grams[count > 0], count[count > 0])
            told, about = probe_segment(bits, grams), {"_told": pa.array([bits], pa.binary())}
        lengths = pc.binary_length(part["_counts"]).to_numpy() // 4
        rows = own | {"_block": part["_block"].combine_chunks(), "_told": _cut(told[at], lengths)}
        return pa.Table.from_batches([_batch(schema, part.num_rows, rows), _batch(schema, 1, own | about)])

    return (index.where("_order is not null").select("_block", "_order", "_segment", "_grams", "_counts")
            .groupBy("_order", "_segment").applyInArrow(answer, schema))


def score_texts(docs: DataFrame, learn_from: Column, keep: list[str]) -> DataFrame:
    """Score every text; the documents for which ``learn_from`` is true train the model.

    Adds to the columns ``keep``: ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by single words with one added
    to each count) and ``score`` (log10 probability by the model, which mixes that share with what
    followed the previous word). In both, all words that training lacks are one event. Null texts are empty.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    work = Materializer(docs.sparkSession, "language-model")
    index = work.save(index_texts(docs, keep, learn_from, math.ceil(size / SEGMENT_BYTES) or 1), "index")
    with shuffles_dropped(docs.sparkSession):
        answers = work.save(answer_blocks(index), "answers")
    trained, kinds = (n or 0 for n in answers.where("_block is null").agg(F.sum("_trained"), F.sum("_kinds")).first())
    events = trained + kinds + 1

    def score(part: pa.Table, told: pa.Table) -> pa.Table:
        told = told.sort_by("_segment")
        hashes, n, levels = (_joined(told.filter(pc.equal(told["_order"], order))["_told"], kind)
                             for order, kind in ((_SPELLED, np.uint64), (_WORDS, np.int64), (_PAIRS, np.uint8)))
        width = _number_bytes(len(n))
        length = pc.binary_length(part["_tokens"]).to_numpy().astype(np.int64) // width
        numbers = np.zeros((length.sum(), 8), np.uint8)
        numbers[:, :width] = _joined(part["_tokens"], np.uint8).reshape(-1, width)
        at = numbers.view("<u8").ravel()
        # Texts may come in another order than they were indexed in; each still starts after an end token.
        pair = np.unique(pair_grams(hashes[at]), return_inverse=True)[1]
        seen = np.concatenate([[0], np.ceil(LEVEL_BASE ** np.arange(255.0))])[levels[pair]]
        here, before = n[at], n[np.concatenate([at[-1:], at[:-1]])]
        weight = np.where(before > 0, CONTEXT_WEIGHT, 0)
        mixed = (1 - weight) * (here + 1) / events + weight * np.minimum(seen, before) / np.maximum(before, 1)
        first = np.cumsum(length) - length
        known, base, total = (np.add.reduceat(x, first) for x in ((here > 0).astype(np.int64), np.log10((here + 1) / events), np.log10(mixed)))
        results = {"n_tokens": length, "n_known": known, "train_tokens": np.full(len(length), trained), "base_score": base, "score": total}
        return pa.table({**{c: part[c] for c in keep}, **{c: pa.array(v) for c, v in results.items()}})

    schema = T.StructType([index.schema[c] for c in keep] + list(T._parse_datatype_string(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double")))
    texts = index.where("_tokens is not null").select(*keep, "_block", "_tokens")
    told = (answers.where("_block is not null").select("_block", "_order", "_segment", "_told")
            .union(index.where(F.col("_order") == _WORDS).select("_block", F.lit(_SPELLED), "_segment", "_grams")))
    return texts.groupBy("_block").cogroup(told.groupBy("_block")).applyInArrow(score, schema)
