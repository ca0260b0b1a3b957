"""Groups documents whose texts are nearly the same.

Texts are compared as sets of five-word shingles with TF-IDF weights, by weighted Jaccard similarity.
Improved consistent weighted sampling draws from each text samples that two texts share with a
probability equal to their similarity. Texts that agree on any band of samples become
candidates. Within a band's bucket each text is set against three others: the one that meets most texts in all of
its buckets (of several, the one with the smallest id), and the first and last by hash. Copies that were edited in different places resemble their
original more than each other, and that original is in the fullest bucket of every band. A bucket of any size thus gives
three pairs a text. Candidates are compared exactly, and linked texts form groups.

Most buckets then hold a single group. Texts in the others may still have a partner in another group. Fresh samples are drawn for them, and
they are sorted by several orders of these samples: texts that share the longest run of first samples, and so are most alike, stand side by
side. In every order each text is set against the next hundred, which joins most groups that belong together. Short profiles of the texts rule
out, without error, most pairs that are too different, and only the rest are compared exactly.

What is left are buckets that still hold several groups. In these, every text is set against all texts of other groups, so no two texts
that share a bucket stay apart unless they are too different. Large buckets are divided among tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.text import RangeHashes, TextBlock, blocks, map_texts, mix, shingles
from wardwatch.operators.components import connected_components
from wardwatch.session import Materializer

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 12, 3
#: A shingle in every text weighs 1 and one in a hundredth of them or fewer weighs RARE_WEIGHT. The span is small
#: because a large group of copies makes its own shingles frequent, and must still be found.
RARE_WEIGHT, FREQUENT_SHARE = 1.2, 0.01
#: Number of hash classes by which shingles are counted.
CLASSES = 1 << 18
#: A profile counts a text's shingles by this many values of their hash.
PROFILE = 256
#: Texts in mixed buckets are sorted by ORDERS keys of ORDER_SAMPLES fresh samples, and each is set against the NEIGHBOURS next ones.
ORDERS, ORDER_SAMPLES, NEIGHBOURS = 6, 8, 100
#: A bucket with more texts, or with more shingles, is compared in parts of about this size.
PART_TEXTS, PART_SHINGLES = 1000, 1_000_000
#: Texts whose profiles differ by more than this share of their shingles are less similar than SIMILARITY, whatever the weights.
_APART = RARE_WEIGHT * (1 - SIMILARITY) / SIMILARITY
_APART = _APART / (2 + _APART) + 1e-9

# Random variables of the sampling by 16 bits of a hash: r and c follow Gamma(2, 1), b is uniform.
_draw = np.random.default_rng(11)
_R = _draw.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_draw.gamma(2, 1, 1 << 16)).astype(np.float32)
_B = _draw.random(1 << 16, np.float32)
_SEEDS = _draw.integers(1, 2**64, BANDS * BAND_SAMPLES, dtype=np.uint64) | np.uint64(1)
_ORDER_SEEDS = _draw.integers(1, 2**64, ORDERS * ORDER_SAMPLES, dtype=np.uint64) | np.uint64(1)


def text_shingles(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text index (ascending), hash, occurrences. A shorter text is one shingle."""
    block = TextBlock(texts)
    words = block.words()
    hashes, at = shingles(words, block.word_doc, SHINGLE_WORDS)
    short = np.flatnonzero((block.n_words > 0) & (block.n_words < SHINGLE_WORDS))
    if len(short):
        first = block.first_word[short]
        hashes = np.concatenate([hashes, RangeHashes(words)(first, first + block.n_words[short])])
    doc = np.concatenate([block.word_doc[at], short])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] + np.uint64(1)).astype(bool) | (np.diff(doc, prepend=-1) != 0))
    return doc[new], hashes[new], np.diff(new, append=len(doc))


class Weights:
    """TF-IDF weights from the share of all texts that have a shingle of the same hash class."""

    def __init__(self, share: np.ndarray):
        rarity = np.log(np.clip(share, FREQUENT_SHARE, 1)) / np.log(FREQUENT_SHARE)
        self.weights = 1 + (RARE_WEIGHT - 1) * rarity

    def __call__(self, hashes: np.ndarray, times: np.ndarray) -> np.ndarray:
        return self.weights[hashes % np.uint64(CLASSES)] * times


def count_documents(docs: DataFrame) -> Weights:
    """Find out how common every shingle is, over all texts.

    Shingles are counted by class. A class holds shingles of about (shingles a text / CLASSES) of all texts, whatever
    the size of the corpus, which is far below FREQUENT_SHARE: what others add to a frequent shingle's count hardly matters.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(CLASSES, np.int64), 0
        for part in blocks(batches, "_text"):
            total += np.bincount((text_shingles(part["_text"].to_pylist())[1] % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
            n += part.num_rows
        if n:
            seen = np.flatnonzero(total)
            # The number of texts goes with a class of its own.
            yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, CLASSES)), pa.array(np.append(total[seen], n))], names=["class", "n"])

    counts = Materializer(docs.sparkSession, "shingle-counts").save(
        docs.select(F.col("text").cast("binary").alias("_text")).mapInArrow(count, "class long, n long")
        .groupBy("class").agg(F.sum("n").alias("n")), "counts")
    texts = counts.where(F.col("class") == CLASSES).first()
    share = np.zeros(CLASSES + 1)
    if texts:
        frequent = counts.where(F.col("n") >= texts["n"] * FREQUENT_SHARE).toPandas()
        share[frequent["class"].to_numpy(np.int64)] = frequent["n"].to_numpy(float) / texts["n"]
    return Weights(share[:CLASSES])


def sign_texts(texts: Sequence[bytes | None], weights: Weights) -> tuple[list[np.ndarray | None], list[bytes], np.ndarray]:
    """Bands, profile and number of shingles of each text.

    There is one hash for each band of consistent weighted samples, or None for a text without words. Profiles stop counting at 255,
    which can only make two of them more alike.
    """
    doc, hashes, times = text_shingles(texts)
    counts = np.bincount(doc * PROFILE + (hashes % np.uint64(PROFILE)).astype(np.int64), times, len(texts) * PROFILE).reshape(-1, PROFILE)
    profiles = [p.tobytes() for p in np.minimum(counts, 255).astype(np.uint8)]
    return _sample_bands(len(texts), doc, hashes, times, weights), profiles, counts.sum(1).astype(np.int64)


def _draw_samples(doc: np.ndarray, hashes: np.ndarray, times: np.ndarray, weights: Weights, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have words, and one consistent weighted sample of each of them for every seed."""
    log_weight = np.log(weights(hashes, times)).astype(np.float32)
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    size = np.diff(first, append=len(doc))
    samples = np.empty((len(seeds), len(first)), np.uint64)
    for k, seed in enumerate(seeds if len(first) else ()):
        h = (hashes ^ (seed >> np.uint64(7))) * seed
        r, b = _R[h >> np.uint64(48)], _B[h >> np.uint64(32) & np.uint64(0xFFFF)]
        level = np.floor(log_weight / r + b)
        rank = _LOG_C[h >> np.uint64(16) & np.uint64(0xFFFF)] - r * (level - b + 1)
        lowest = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, first), size))
        at = lowest[np.searchsorted(lowest, first)]
        samples[k] = hashes[at] + level[at].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return doc[first], samples


def _sample_bands(n: int, doc: np.ndarray, hashes: np.ndarray, times: np.ndarray, weights: Weights) -> list[np.ndarray | None]:
    texts, samples = _draw_samples(doc, hashes, times, weights, _SEEDS)
    bands = np.zeros((BANDS, len(texts)), np.uint64)
    for k, sample in enumerate(samples):
        bands[k // BAND_SAMPLES] = mix(bands[k // BAND_SAMPLES] + sample + np.uint64(k + 1))
    out: list[np.ndarray | None] = [None] * n
    for i, d in enumerate(texts):
        out[d] = bands[:, i].view(np.int64)
    return out


def text_elements(texts: Sequence[bytes | None]) -> list[bytes]:
    """The shingles of each text as sorted 64-bit numbers, with a number of its own for every repetition.

    All numbers of one shingle keep its hash class, and so its weight.
    """
    doc, hashes, times = text_shingles(texts)
    again = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    doc, hashes = np.repeat(doc, times), np.repeat(hashes, times)
    in_class = np.uint64(CLASSES - 1)
    hashes = np.where(again > 0, mix(hashes + again.astype(np.uint64)) & ~in_class | hashes & in_class, hashes)
    hashes = hashes[np.lexsort((hashes, doc))]
    ends = np.searchsorted(doc, np.arange(len(texts) + 1))
    return [hashes[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def sort_keys(elements: Sequence[bytes], weights: Weights) -> list[list[bytes]]:
    """Fresh samples of each text, as one key for every order."""
    hashes = np.frombuffer(b"".join(elements), np.uint64)
    doc = np.repeat(np.arange(len(elements)), [len(e) // 8 for e in elements])
    named, samples = _draw_samples(doc, hashes, np.ones(len(doc), np.int64), weights, _ORDER_SEEDS)
    short = (mix(samples) >> np.uint64(32)).astype(np.uint32).T
    out: list[list[bytes]] = [[] for _ in elements]
    for d, row in zip(named, short):
        out[d] = [part.tobytes() for part in row.reshape(ORDERS, ORDER_SAMPLES)]
    return out


def similarity(a: bytes, b: bytes, weights: Weights) -> float:
    """Weighted Jaccard similarity of two texts, given as their elements."""
    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    weigh = lambda elements: float(weights(elements, 1).sum())
    both = weigh(np.intersect1d(a, b, assume_unique=True))
    return both / max(weigh(a) + weigh(b) - both, 1e-300)


def _profiles(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, PROFILE).astype(np.int16)


def _may_be_near(profile_a: np.ndarray, profile_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    return np.abs(profile_a - profile_b).sum(1) <= _APART * (size_a + size_b)


def possible_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose profiles don't rule out that they are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _may_be_near(*(_profiles(batch[c]) for c in ("profile_a", "profile_b")), *(batch[c].to_numpy() for c in ("size_a", "size_b")))
                yield batch.select(["a", "b"]).filter(pa.array(near))

    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("text_md5").alias(end), F.col("profile").alias(f"profile_{end}"), F.col("size").alias(f"size_{end}")), end)
    return pairs.mapInArrow(run, "a string, b string")


def neighbour_pairs(sorted_texts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different groups that stand close together in one order and may be similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            before = 0 if held is None else held.num_rows
            text, order, group, size = (table[c].to_numpy() for c in ("text_md5", "nth", "group", "size"))
            profile = _profiles(table["profile"])
            for step in range(1, NEIGHBOURS + 1):
                i = np.arange(max(before - step, 0), table.num_rows - step)
                i = i[(order[i] == order[i + step]) & (group[i] != group[i + step])]
                i = i[_may_be_near(profile[i], profile[i + step], size[i], size[i + step])]
                yield pa.RecordBatch.from_arrays([pa.array(text[i], pa.string()), pa.array(text[i + step], pa.string())], names=["a", "b"])
            held = table.slice(max(table.num_rows - NEIGHBOURS, 0))

    return sorted_texts.mapInArrow(run, "a string, b string")


def _mixed_buckets(member: DataFrame, groups: DataFrame) -> DataFrame:
    """``text_md5, band, key, group`` of all buckets that hold texts of several groups."""
    grouped = member.select("text_md5", "band", "key").join(groups.select(F.col("node").alias("text_md5"), F.xxhash64("label.text_md5").alias("group")), "text_md5")
    mixed = grouped.groupBy("band", "key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    return grouped.join(mixed.select("band", "key"), ["band", "key"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one ``cell`` after the other, from rows sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch["cell"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)] if len(cell) else []
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0]["cell"][0].as_py() != cell[a]:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _links_in_cell(cell: pa.Table, weights: Weights) -> Iterator[tuple[int, int]]:
    """Rows of similar texts that join two groups; groups that were joined already are not compared again."""
    band, part, group, size = (cell[c].to_numpy() for c in ("band", "part", "group", "size"))
    bands, profile = np.array(cell["bands"].to_pylist(), np.int64), _profiles(cell["profile"])
    elements, group, across = cell["elements"], group.copy(), not cell["whole"][0].as_py()
    for x in range(len(group) - 1):
        y = x + 1 + np.flatnonzero((group[x + 1:] != group[x]) & ((part[x + 1:] != part[x]) | (not across)))
        # Texts that share several buckets are compared in the first of them.
        y = y[(bands[y] == bands[x]).argmax(1) == band[x]]
        for other in y[_may_be_near(profile[y], profile[x], size[y], size[x])].tolist():
            if group[other] != group[x] and similarity(elements[x].as_py(), elements[other].as_py(), weights) >= SIMILARITY:
                group[group == group[other]] = group[x]
                yield x, other


def remaining_links(mixed: DataFrame, texts: DataFrame, weights: Broadcast[Weights]) -> DataFrame:
    """Links ``src, dst`` between the groups of each bucket, from all pairs of texts that are not in one group.

    ``mixed``: ``text_md5, band, key, group``. ``texts``: ``text_md5, bands, profile, size, elements``. Each task holds two parts of a bucket.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            found = np.array(list(_links_in_cell(cell, weights.value)), np.int64).reshape(-1, 2)
            if len(found):
                yield pa.RecordBatch.from_arrays([cell["text_md5"].take(pa.array(rows)).combine_chunks() for rows in found.T], names=["src", "dst"])

    sized = mixed.join(texts.select("text_md5", "size"), "text_md5")
    parts = sized.groupBy("band", "key").agg(F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum("size") / PART_SHINGLES)).alias("parts"))
    part, other = F.pmod(F.xxhash64("text_md5"), "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    placed = mixed.join(parts, ["band", "key"]).withColumn("part", part).withColumn("_other", other)
    placed = placed.select("text_md5", "band", "group", "part", (F.col("part") == F.col("_other")).alias("whole"),
                           F.xxhash64("band", "key", F.least("part", "_other"), F.greatest("part", "_other")).alias("cell"))
    return placed.join(texts, "text_md5").repartition("cell").sortWithinPartitions("cell", "text_md5").mapInArrow(run, "src string, dst string")


def _join_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups between which there are links."""
    label = lambda end: groups.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label"))
    edges = links.join(label("src"), "src").join(label("dst"), "dst").select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst"))
    edges = edges.union(edges.select("dst", "src"))
    merged = connected_components(edges.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct(), edges, [])
    merged = merged.select(F.col("node").alias("label"), F.col("label").alias("_merged"))
    return groups.join(merged, "label", "left").select("node", F.coalesce("_merged", "label").alias("label"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Give every document its group: ``doc_id, text_md5, group_id, kept``.

    ``group_id`` is the smallest ``doc_id`` of the group, and ``kept`` marks the documents with that id and the
    first text by MD5 (rows repeated whole are alike in all columns). Null ids come last. Null texts and texts without words
    are equal to no other text but the same one.
    """
    spark = docs.sparkSession
    work = Materializer(spark, "near-duplicates")
    weights = spark.sparkContext.broadcast(count_documents(docs))
    keyed = docs.select("doc_id", "text", F.coalesce(F.md5("text"), F.lit("")).alias("text_md5"))
    signed = work.save(map_texts(keyed, ["doc_id", "text_md5"], "bands array<long>, profile binary, size long",
                                 lambda texts: list(sign_texts(texts, weights.value))), "signatures")
    # Nulls come last: the struct's first field is true for them.
    texts = signed.groupBy("text_md5").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id")).alias("first"),
                                            *(F.first(c).alias(c) for c in ("bands", "profile", "size")))
    member = texts.select("text_md5", "first", F.posexplode("bands").alias("band", "key"))
    member = member.join(member.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1"), ["band", "key"])
    central = member.groupBy("text_md5").agg(F.sum("n").alias("met"))
    member = work.save(member.join(central, "text_md5").select("text_md5", "first", "band", "key", "met"), "members")
    bucket = member.groupBy("band", "key").agg(F.min("text_md5").alias("low"), F.max("text_md5").alias("high"),
                                               F.min(F.struct(-F.col("met"), "first", "text_md5")).getField("text_md5").alias("middle"))
    pairs = (member.join(bucket, ["band", "key"])
             .select(F.col("text_md5").alias("b"), F.explode(F.array("low", "high", "middle")).alias("a")).where("a <> b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [similarity(x, y, weights.value) >= SIMILARITY for x, y in zip(batch["elements_a"].to_pylist(), batch["elements_b"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch[c].filter(pa.array(near, pa.bool_())) for c in ("a", "b")], names=["src", "dst"])

    def read_elements(needed: DataFrame) -> DataFrame:
        whole = (keyed.join(needed.join(texts.select("text_md5", "first"), "text_md5"), "text_md5")
                 .where(F.col("doc_id").eqNullSafe(F.col("first.doc_id"))).select("text_md5", "text").dropDuplicates(["text_md5"]))
        return map_texts(whole, ["text_md5"], "elements binary", lambda texts: [text_elements(texts)])

    def link(pairs: DataFrame, whole: DataFrame, name: str) -> DataFrame:
        for end in ("b", "a"):
            pairs = pairs.join(whole.select(F.col("text_md5").alias(end), F.col("elements").alias(f"elements_{end}")), end)
        return work.save(pairs.mapInArrow(compare, "src string, dst string"), name)

    nodes = texts.select(F.col("text_md5").alias("node"), F.struct("first.none", "first.doc_id", "text_md5").alias("label"))
    compared = work.save(possible_pairs(pairs, texts), "pairs")
    whole = work.save(read_elements(compared.select(F.col("a").alias("text_md5")).union(compared.select("b")).distinct()), "texts")
    links = link(compared, whole, "links")
    groups = work.save(connected_components(nodes, links.union(links.select("dst", "src")), []), "groups")

    mixed = work.save(read_elements(_mixed_buckets(member, groups).select("text_md5").distinct()), "mixed-texts")
    keys = work.save(map_texts(mixed.withColumnRenamed("elements", "text"), ["text_md5"], "orders array<binary>",
                               lambda elements: [sort_keys(elements, weights.value)]), "orders")
    label = groups.select(F.col("node").alias("text_md5"), F.xxhash64("label.text_md5").alias("group"))
    placed = (keys.select("text_md5", F.posexplode("orders").alias("nth", "order")).join(label, "text_md5")
              .join(texts.select("text_md5", "profile", "size"), "text_md5")
              .repartitionByRange("nth", "order", "text_md5").sortWithinPartitions("nth", "order", "text_md5"))
    near = neighbour_pairs(placed).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = link(work.save(near.join(compared, ["a", "b"], "left_anti"), "near"), mixed, "more-links")
    if not more.isEmpty():
        groups = work.save(_join_groups(groups, more), "joined-groups")
    rest = remaining_links(work.save(_mixed_buckets(member, groups), "mixed-buckets"),
                           texts.select("text_md5", "bands", "profile", "size").join(mixed, "text_md5"), weights)
    rest = work.save(rest, "remaining-links")
    if not rest.isEmpty():
        groups = work.save(_join_groups(groups, rest), "all-groups")
    return signed.join(groups.withColumnRenamed("node", "text_md5"), "text_md5").select(
        "doc_id", "text_md5", F.col("label.doc_id").alias("group_id"),
        (F.col("doc_id").eqNullSafe(F.col("label.doc_id")) & (F.col("text_md5") == F.col("label.text_md5"))).alias("kept"))
