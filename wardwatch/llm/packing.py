"""Packs documents into token windows with almost no padding and few cuts.

A document fills whole windows by itself; what remains is its tail. The tails' lengths
form a histogram of fewer entries than a window has tokens, whatever the size of the corpus. All
combinations of two or three lengths that fill a window exactly are enumerated, and
non-negative least squares finds how often to use each so that together they come closest to
the histogram. Rounded down to whole windows, this places nearly all tails uncut. The
rest are cut into pieces of powers of two, which greedily fill windows from the largest
down without a gap; the last window becomes shorter ones whose lengths are powers of two.

Only the histogram reaches the driver. Each tail finds its place from its rank among the tails
of its length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.llm.text import map_texts
from wardwatch.llm.tokens import encoder
from wardwatch.session import Materializer

WINDOW = 1024
BUCKET_ROWS = 200_000


@dataclass
class Plan:
    """Where the tails go, by length and rank; sequences are counted from the first one with tails."""
    whole: list[tuple[int, int, int, int, int]]  # length, first rank, end rank, first sequence, offset
    cuts: list[tuple[int, int, int, int, int]]   # length, first rank, size of the piece, its start in the tail, first place
    first_cut: int       # the first sequence with cut tails
    total_cut: int       # tokens in cut tails


def combinations(window: int, lengths: np.ndarray) -> np.ndarray:
    """All ways to fill a window exactly with two or three of the lengths; 0 stands for no third one."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    a, b = np.meshgrid(lengths, lengths, indexing="ij")
    keep = a <= b
    a, b = a[keep], b[keep]
    c = window - a - b
    keep = (c == 0) | (c >= b) & there[np.maximum(c, 0)]
    return np.stack([a[keep], b[keep], c[keep]], 1)


def solve_counts(combos: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: how often to use each combination."""
    def used(times: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(combos[:, k], times, len(histogram)) for k in range(3))
        total[0] = 0
        return total

    target = histogram.astype(float)
    target[0] = 0
    pull = target[combos].sum(1)
    times = np.full(len(combos), target.sum() / max(1, 3 * len(combos)))
    for _ in range(rounds):
        times *= pull / np.maximum(used(times)[combos].sum(1), 1e-12)
    return times


def plan_tails(histogram: np.ndarray, window: int = WINDOW) -> Plan:
    """Place tails whose lengths, from 0 up to ``window - 1``, occur as often as ``histogram`` says."""
    left, ranks = histogram.astype(np.int64).copy(), np.zeros(window, np.int64)
    left[0] = 0
    combos = combinations(window, np.flatnonzero(left))
    times = solve_counts(combos, left) if len(combos) else np.zeros(0)
    whole, sequence = [], 0
    order = np.argsort(-times, kind="stable")
    for least in (1.0, 0.0):  # first the solution rounded down, then what the rounding left
        for i in order:
            if times[i] < least:
                break
            parts = [int(p) for p in combos[i] if p]
            room = min(left[p] // parts.count(p) for p in parts)
            n = int(min(room, times[i])) if least else int(room)
            if not n:
                continue
            offset = 0
            for p in parts:
                whole.append((p, int(ranks[p]), int(ranks[p]) + n, sequence, offset))
                ranks[p] += n
                left[p] -= n
                offset += p
            sequence += n
    cuts, place = [], 0
    for size in (1 << np.arange(window.bit_length() - 2, -1, -1)).tolist():
        for length in np.flatnonzero(left):
            if length & size:
                cuts.append((int(length), int(ranks[length]), size, int(length) & ~(2 * size - 1), place))
                place += int(left[length]) * size
    return Plan(whole, cuts, sequence, place)


def _pieces(ids: bytes, code_type: np.dtype, window: int) -> tuple[int, list[int], list[int]]:
    """Length of a document, the CRC-32 of its full windows and tail, and that of the pieces into which the tail could be cut."""
    data = np.frombuffer(ids, code_type).astype("<u4")
    view, n = memoryview(data).cast("B"), len(data)
    full = n // window * window
    whole = [zlib.crc32(view[4 * a:4 * min(a + window, n)]) for a in range(0, n, window)]
    cuts, start = [], full
    for digit in range(window.bit_length() - 2, -1, -1):
        if n - full >> digit & 1:
            cuts.append(zlib.crc32(view[4 * start:4 * (start + (1 << digit))]))
            start += 1 << digit
    return n, whole, cuts


def pack_documents(docs: DataFrame, definition: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Cut all documents into pieces and place each piece in a sequence of at most ``window`` tokens.

    Each text is followed by ``end_id``; a null text has only that. Gives for each piece
    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. All sequences are full,
    apart from at most one for each power of two below ``window``. ``window`` is a power of two.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(definition)

    def cut(texts: list[bytes | None]) -> list:
        code = encoder(tokenizer.value)
        end = np.array([end_id], code.dtype).tobytes()
        return list(zip(*(_pieces(code.encode(t) + end, code.dtype, window) for t in texts)))

    work = Materializer(spark, "packing")
    cut_up = work.save(map_texts(docs, ["doc_id"], "doc_tokens long, whole array<long>, cuts array<long>", cut), "documents")
    tail = (F.col("doc_tokens") % window).cast("int")
    buckets = max(1, cut_up.count() // BUCKET_ROWS)
    spread = F.pmod(F.xxhash64("doc_id", "doc_tokens", "whole"), F.lit(buckets)).cast("int")
    cut_up = cut_up.withColumns({"tail": tail, "_bucket": spread, "_full": F.floor(F.col("doc_tokens") / window)})

    # Ranks are counted in buckets of bounded size and moved on by what earlier buckets hold.
    groups = cut_up.groupBy("_bucket", "tail").agg(F.count("*").alias("n"), F.sum("_full").alias("full"))
    sizes = groups.withColumn("_first", F.coalesce(F.sum("n").over(
        Window.partitionBy("tail").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sizes = sizes.withColumn("_first_full", F.coalesce(F.sum("full").over(
        Window.orderBy("_bucket", "tail").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("_bucket", "tail").orderBy("doc_id", "doc_tokens", "whole")
    ranked = cut_up.withColumns({
        "_rank": F.row_number().over(within) - 1,
        "_before": F.coalesce(F.sum("_full").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
    ranked = ranked.join(sizes.select("_bucket", "tail", "_first", "_first_full"), ["_bucket", "tail"]).withColumns(
        {"_rank": F.col("_rank") + F.col("_first"), "_before": F.col("_before") + F.col("_first_full")})

    histogram, filled = np.zeros(window, np.int64), 0
    for row in groups.groupBy("tail").agg(F.sum("n").alias("n"), F.sum("full").alias("full")).collect():
        histogram[row["tail"]] = row["n"]
        filled += row["full"]
    plan = plan_tails(histogram, window)

    piece = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    full = (ranked.select("doc_id", "doc_tokens", "_before", F.posexplode(F.slice("whole", F.lit(1), F.col("_full").cast("int"))).alias("_nth", "ids_crc32"))
            .withColumns({"start": F.col("_nth").cast("long") * window, "length": F.lit(window).cast("long"),
                          "sequence_id": F.col("_before") + F.col("_nth"), "offset": F.lit(0).cast("long")}).select(piece))
    tails = ranked.where("tail > 0").withColumn("_start", F.col("_full") * window)
    whole = spark.createDataFrame(plan.whole, "tail int, _from long, _to long, _sequence long, offset long")
    uncut = (tails.join(F.broadcast(whole), "tail").where("_rank >= _from and _rank < _to")
             .select("doc_id", F.col("_start").alias("start"), F.col("tail").cast("long").alias("length"),
                     F.element_at("whole", -1).alias("ids_crc32"), "doc_tokens",
                     (F.col("_sequence") + F.col("_rank") - F.col("_from") + filled).alias("sequence_id"), "offset"))

    cuts = spark.createDataFrame(plan.cuts, "tail int, _from long, length long, _in_tail long, _place long")
    place = F.col("_place") + (F.col("_rank") - F.col("_from")) * F.col("length")
    sequence, offset = F.floor(place / window), place % window
    # The last sequence is short: its tokens are split into runs of powers of two, the longest first.
    run_start, run = F.lit(0), F.lit(0)
    start, last, short = 0, plan.total_cut // window, plan.total_cut % window
    for nth, size in enumerate(1 << d for d in range(window.bit_length() - 2, -1, -1) if short >> d & 1):
        run_start, run = (F.when(offset >= start, x).otherwise(y) for x, y in ((start, run_start), (nth, run)))
        start += size
    at_end = place >= last * window
    divided = (tails.join(F.broadcast(cuts), "tail").where("_rank >= _from")
               .withColumn("_nth", F.bit_count(F.col("_in_tail")))
               .select("doc_id", (F.col("_start") + F.col("_in_tail")).alias("start"), "length",
                       F.get("cuts", F.col("_nth").cast("int")).alias("ids_crc32"), "doc_tokens",
                       (sequence + F.when(at_end, run).otherwise(0) + filled + plan.first_cut).alias("sequence_id"),
                       (offset - F.when(at_end, run_start).otherwise(0)).alias("offset")))
    return full.unionByName(uncut).unionByName(divided)
