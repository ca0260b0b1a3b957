"""Token ids of a corpus in wavelet matrices.

A shard holds some millions of ids as one bit plane for each binary digit. Every plane
but the first is ordered by the digits before it, which makes the planes an index
as well: with the ranks stored beside them, single ids, the count of an id in any stretch and
its n-th occurrence are found from a few bits, without decoding the shard.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from wardwatch.llm.text import blocks
from wardwatch.llm.tokens import encoder
from wardwatch.session import Materializer

SHARD_TOKENS = 4_000_000
PARTITION_BYTES = 32 << 20
RANK_BITS = 512


class WaveletMatrix:
    """Bit planes, highest digit first, with each plane's number of zeros and its ones before every 512th bit."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes], zeros: list[int]):
        self.n, self.zeros = n, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ranks, zeros = [], [], []
        for digit in range(max(1, int(ids.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (ids >> digit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            padded = np.concatenate([packed, np.zeros(-len(packed) % (RANK_BITS // 8), np.uint8)])
            per_block = np.bitwise_count(padded.view(np.uint64)).reshape(-1, RANK_BITS // 64).sum(1)
            planes.append(packed.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32).tobytes())
            zeros.append(int(len(ids) - ones.sum()))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes, ranks, zeros)

    def _ones(self, plane: int, i: int) -> int:
        """Ones among the first i bits of a plane."""
        block, bits = i // RANK_BITS, self.planes[plane]
        part = np.unpackbits(bits[block * RANK_BITS // 8:(i + 7) // 8], bitorder="little")
        return int(self.ranks[plane][block]) + int(part[: i - block * RANK_BITS].sum())

    def __getitem__(self, i: int) -> int:
        value = 0
        for plane, zeros in enumerate(self.zeros):
            bit = int(self.planes[plane][i // 8]) >> i % 8 & 1
            ones = self._ones(plane, i)
            i = zeros + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        if value >> len(self.zeros):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones(plane, start), self._ones(plane, end)
            start, end = (zeros + a, zeros + b) if value >> len(self.zeros) - 1 - plane & 1 else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of an id from ``start`` up to ``end``."""
        a, b = self._range(value, start, self.n if end is None else end)
        return b - a

    def find(self, value: int, nth: int = 0) -> int:
        """Position of the n-th occurrence of an id, counted from 0; -1 if there are fewer."""
        start, end = self._range(value, 0, self.n)
        if nth >= end - start:
            return -1
        i = start + nth
        for plane in range(len(self.zeros) - 1, -1, -1):
            one = value >> len(self.zeros) - 1 - plane & 1
            wanted, low, high = i - (self.zeros[plane] if one else 0), 0, self.n - 1
            while low < high:  # the first place with more than ``wanted`` such bits up to and with it
                middle = (low + high) // 2
                ones = self._ones(plane, middle + 1)
                low, high = (low, middle) if (ones if one else middle + 1 - ones) > wanted else (middle + 1, high)
            i = low
        return i

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << digit)
            ids = above
        return ids


def write_shards(docs: DataFrame, definition: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode all texts, in ascending order of ``doc_id``, into a Parquet table with one wavelet matrix a row.

    Each text is followed by ``end_id``; a null text has only that. Rows of one id stand in the order of their
    texts, and null ids come first. The table is a new one under the checkpoint folder; its shards are ordered
    by ``part`` and ``nth``.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("nth", T.IntegerType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(kind)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("zeros", T.ArrayType(T.LongType())), T.StructField("planes", T.ArrayType(T.BinaryType())),
        T.StructField("ranks", T.ArrayType(T.BinaryType()))])
    tokenizer = spark.sparkContext.broadcast(definition)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, nth = encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], code.dtype).tobytes()
        ids, texts = [], []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), code.dtype))
            row = [part, nth, matrix.n, ids, [len(t) // code.width for t in texts], matrix.zeros,
                   [p.tobytes() for p in matrix.planes], [r.tobytes() for r in matrix.ranks]]
            return pa.RecordBatch.from_arrays([pa.array([v], k.type) for v, k in zip(row, arrow)], names=schema.names)

        held = 0
        for batch in blocks(batches, "_text"):
            ids += batch["doc_id"].to_pylist()
            texts += [code.encode(t) + end for t in batch["_text"].to_pylist()]
            held += sum(map(len, texts[-batch.num_rows:])) // code.width
            if held >= SHARD_TOKENS:
                yield shard()
                ids, texts, held, nth = [], [], 0, nth + 1
        if texts:
            yield shard()

    arrow = list(to_arrow_schema(schema))
    ordered = (docs.select("doc_id", F.col("text").cast("binary").alias("_text"))
               .repartitionByRange(max(1, math.ceil(size / PARTITION_BYTES)), "doc_id").sortWithinPartitions("doc_id", "_text"))
    return Materializer(spark, "token-shards").save(ordered.mapInArrow(shards, schema), "shards")


def read_shards(shards: DataFrame) -> DataFrame:
    """Each document's place in the whole sequence of ids, and the CRC-32 of its ids as 32-bit integers."""
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "nth", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    fields = [T.StructField("doc_id", shards.schema["doc_ids"].dataType.elementType),
              *T._parse_datatype_string("start long, n_tokens long, ids_crc32 long")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"], row["zeros"]).decode().astype("<u4").tobytes()
                length = np.array(row["lengths"], np.int64)
                end = np.cumsum(length)
                crc = [zlib.crc32(memoryview(data)[4 * a:4 * b]) for a, b in zip(end - length, end)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], ids), *map(pa.array, (row["first"] + end - length, length, np.array(crc, np.int64)))],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    ids = to_arrow_type(fields[0].dataType)
    return (shards.join(F.broadcast(starts), ["part", "nth"])
            .select("first", "n_tokens", "doc_ids", "lengths", "zeros", "planes", "ranks").mapInArrow(read, T.StructType(fields)))
