"""Texts as numpy arrays inside Arrow tasks: words, shingles and their hashes.

Texts reach the Python workers as Arrow batches. A batch is cut into blocks of
about half a megabyte, and each block is handled by a few array operations for all
of its texts together, so the cost per text stays small and memory is bounded
by the block or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

import wardwatch
from wardwatch.session import prepare_session
from wardwatch.sources.tables import table_path

BLOCK_BYTES = 1 << 19
#: Bytes that separate words: tab, line feed, vertical tab, form feed, carriage return and space.
SPACES = b"\t\n\v\f\r "

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def prepare(spark: SparkSession) -> None:
    """Session settings for jobs on texts.

    Arrow batches are kept short because single texts can be long. Python workers look for
    this package where the driver found it, unless their environment already says otherwise.
    """
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(wardwatch.__file__).parents[1]))


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of each written table as soon as the table is complete."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """Read a table of texts."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def fold(column: str, modulus: int):
    """Remainder of the CRC-32 of a key written as text, by which held-out rows are set aside."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(kind: str, n: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse modulo 2**64, for exponents below n."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        factors = np.full(max(n, BLOCK_BYTES + BLOCK_BYTES // 4), base, np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return _powers[kind]


class RangeHashes:
    """Hashes of any stretch of a sequence of 64-bit values, equal wherever the same values stand."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power("up", self.n)[: self.n], dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * _power("down", self.n + 1)[start])


class TextBlock:
    """Some texts as one byte array, each followed by a line feed.

    ``start`` and ``end`` hold where each text lies. ``word_start``, ``word_end``
    and ``word_doc`` describe the words, which are maximal runs of bytes that are
    not white space.
    """

    def __init__(self, texts: Sequence[bytes | None]):
        parts = [t or b"" for t in texts]
        self.data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8) if parts else np.zeros(0, np.uint8)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.end = np.cumsum(lengths + 1) - 1
        self.start = self.end - lengths
        self.n = len(parts)
        space = _IS_SPACE[self.data]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        self.space = space
        self.word_start, self.word_end = edge[::2], edge[1::2]
        first = np.searchsorted(self.word_start, self.start)
        self.n_words = np.diff(first, append=len(self.word_start))
        self.first_word = first
        self.word_doc = np.repeat(np.arange(self.n), self.n_words)
        self._hashes: RangeHashes | None = None

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges, equal wherever the same bytes stand."""
        if self._hashes is None:
            self._hashes = RangeHashes(_BYTE_VALUES[self.data])
        return self._hashes(start, end)

    def words(self) -> np.ndarray:
        return self.hashes(self.word_start, self.word_end)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of values given for every byte."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[self.end] - sums[self.start]


#: Turns ASCII characters other than letters and digits into spaces.
_SEPARATE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain(text: bytes | None) -> bytes:
    """The text in lower case with its ASCII punctuation replaced by spaces."""
    return (text or b"").decode("utf-8", "replace").lower().encode().translate(_SEPARATE)


def shingles(words: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = h * np.uint64(_BASE) + words[i:i + n]
    at = np.flatnonzero(doc[:n] == doc[size - 1:])
    return mix(h[at]), at


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each piece come to about ``size`` bytes, or are one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column).cast(pa.binary())), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def expand_texts(docs: DataFrame, keep: list[str], fields: str,
                 function: Callable[[list[bytes | None]], tuple[np.ndarray | None, list]]) -> DataFrame:
    """Rows computed from ``text``, a block of texts at a time.

    ``function`` returns which text of the block each row belongs to (None: one row for
    every text, in order) and one sequence for each of ``fields``, a DDL string. The columns
    ``keep`` come first, unchanged. Other input columns are left out, so the names in
    ``fields`` never clash with them.
    """
    added = T._parse_datatype_string(fields)
    schema = T.StructType([docs.schema[c] for c in keep] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [to_arrow_type(f.dataType) for f in added]
        for part in blocks(batches, "_text"):
            rows, results = function(part.column("_text").to_pylist())
            columns = [part.column(c) if rows is None else part.column(c).take(pa.array(rows)) for c in keep]
            columns += [pa.array(r, kind) for r, kind in zip(results, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*keep, F.col("text").cast("binary").alias("_text")).mapInArrow(run, schema)


def map_texts(docs: DataFrame, keep: list[str], fields: str,
              function: Callable[[list[bytes | None]], list]) -> DataFrame:
    """As :func:`expand_texts`, with exactly one row for every text."""
    return expand_texts(docs, keep, fields, lambda texts: (None, function(texts)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """Texts with their label, for at most ``bound`` labelled documents picked by a hash of their id.

    Null labels are left out; of several labels for one document the highest counts.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
