"""Connected components of a graph too large for one machine.

Links are first contracted where they lie: each task runs a union-find over a
bounded number of links and keeps the edges of a forest. One task's forest is
the answer. Where links fill more tasks, two star operations alternate as joins
and aggregations. The large star links every larger neighbour of a
node to the node's smallest neighbour; the small star does so for the node and
its smaller neighbours. Both keep components as they are and shorten paths, so
after a few rounds each node is linked to the smallest node it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuerank.session import ensure_checkpoint_dir


#: Links in one union-find, a few hundred bytes each.
TASK_LINKS = 250_000


def find_root(parents: dict[int, int], node: int) -> int:
    """The root of ``node``; shortens the path that it walks."""
    root = node
    while parents.setdefault(root, root) != root:
        root = parents[root]
    while parents[node] != root:
        parents[node], node = root, parents[node]
    return root


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each node of a task's links to the smallest node that they reach."""
    parents: dict[int, int] = {}
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find_root(parents, a), find_root(parents, b)
            parents[max(a, b)] = min(a, b)
    pairs = [(node, root) for node in list(parents) if (root := find_root(parents, node)) != node]
    yield pa.RecordBatch.from_pydict({"node": pa.array([p[0] for p in pairs], pa.int64()),
                                      "near": pa.array([p[1] for p in pairs], pa.int64())})


def _stars(edges: DataFrame) -> DataFrame:
    """One large and one small star; ``edges`` lead from a larger ``node`` to a smaller ``near``."""
    both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("low"))
    large = (both.where("near > node").join(least, "node")
             .select(F.col("near").alias("node"), F.col("low").alias("near")).distinct())
    lowest = large.groupBy("node").agg(F.min("near").alias("low"))
    small = (large.join(lowest, "node").where("near > low")
             .select(F.col("near").alias("node"), F.col("low").alias("near")))
    return small.unionByName(lowest.withColumnRenamed("low", "near")).distinct()


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, component) for every node of ``links``' two columns of whole numbers.

    ``component`` is the smallest node that can be reached. Links of a node to
    itself, repeated links and links in both directions are fine; a node
    without a link to another one has no row. An empty table of links gives an
    empty result. No task holds more than about ``task_links`` links at once.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    given = links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("near")).where("node <> near")
    tasks = 1 + given.count() // task_links
    dealt = given.coalesce(1) if tasks == 1 else given.repartition(tasks)
    edges = dealt.mapInArrow(_forest, "node long, near long").distinct().checkpoint()
    before = None
    while tasks > 1:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before, edges = state, _stars(edges).checkpoint()
    return edges.select("node", F.col("near").alias("component")).unionByName(
        edges.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
