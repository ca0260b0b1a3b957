"""Connected components of graphs of any size, by randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.session import Materializer

#: So many edges or fewer are merged by one task, which takes less time than another round.
LAST_EDGES = 200_000


def _merge_last(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge every node of a small graph into one node of its component, in one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        ids, row, a = np.unique(table["_src_id"].to_numpy(), return_index=True, return_inverse=True)
        parent = list(range(len(ids)))

        def find(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for x, y in zip(a.tolist(), np.searchsorted(ids, table["_dst_id"].to_numpy()).tolist()):
            x, y = find(x), find(y)
            parent[max(x, y)] = min(x, y)
        root = row[[find(x) for x in range(len(ids))]]
        merged = table.select([*keys, "src"]).take(pa.array(row)).append_column("into", table["src"].take(pa.array(root)))
        yield from merged.rename_columns([*keys, "node", "into"]).combine_chunks().to_batches()

    named = edges.select(*keys, "src", F.xxhash64(*keys, "src").alias("_src_id"), F.xxhash64(*keys, "dst").alias("_dst_id"))
    schema = edges.select(*keys, F.col("src").alias("node"), F.col("src").alias("into")).schema
    return named.coalesce(1).mapInArrow(run, schema)


def connected_components(nodes: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """The smallest ``label`` of each node's component.

    ``nodes``: keys, ``node``, ``label``. ``edges``: keys, ``src``, ``dst``, in both directions. The keys
    tell apart independent graphs that are solved together.

    In each round every node with an edge merges into the one of itself and its neighbours whose hash, drawn
    anew for the round, is smallest. Whatever the shape of the graph, this leaves a fixed share fewer nodes
    each time on average, so the number of rounds grows with the logarithm of the graph's size and
    the edges shrink with it. The last edges are merged together. Each round's table is written to the shared checkpoint folder, which keeps plans short
    and lets a job that loses an executor go on from the last round.
    """
    store = Materializer(nodes.sparkSession, "components")
    edges = store.save(edges.select(*keys, "src", "dst").where("src <> dst").distinct(), "edges-0")
    merges: list[DataFrame] = []
    while left := edges.count():
        nth = len(merges) + 1
        if left <= LAST_EDGES:
            merges.append(store.save(_merge_last(edges, keys), f"merges-{nth}"))
            break
        draw = lambda c: F.struct(F.xxhash64(c, F.lit(nth)).alias("draw"), F.col(c).alias("node"))
        into = (edges.groupBy(*keys, "src").agg(F.min(draw("dst")).alias("_best"))
                .select(*keys, F.col("src").alias("node"), F.least("_best", draw("src")).getField("node").alias("into")))
        into = store.save(into, f"merges-{nth}")
        merges.append(into)
        for end in ("src", "dst"):
            edges = edges.join(into.withColumnRenamed("node", end), [*keys, end]).drop(end).withColumnRenamed("into", end)
        edges = store.save(edges.where("src <> dst").distinct(), f"edges-{nth}")

    root = nodes.select(*keys, "node", F.col("node").alias("into")) if not merges else merges.pop()
    while merges:
        later = root.select(*keys, F.col("node").alias("into"), F.col("into").alias("_root"))
        root = merges.pop().join(later, [*keys, "into"], "left").select(*keys, "node", F.coalesce("_root", "into").alias("into"))
    rooted = nodes.join(root, [*keys, "node"], "left").withColumn("into", F.coalesce("into", "node"))
    rooted = store.save(rooted.select(*keys, "node", "label", "into"), "roots")
    least = rooted.groupBy(*keys, "into").agg(F.min("label").alias("label"))
    return rooted.drop("label").join(least, [*keys, "into"]).select(*keys, "node", "label")
