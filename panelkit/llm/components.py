"""Connected components of a graph given as links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that a task holds at once, and reads on average.
LINKS = 1 << 19


def _forest(links: pa.Table) -> pa.Table:
    """At most one link per node that join the same nodes as the given links."""
    ends = pa.chunked_array(links["node"].chunks + links["other"].chunks).combine_chunks().dictionary_encode()
    a, b = ends.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(ends.dictionary))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(root)))
    return pa.table([ends.dictionary.take(pa.array(leaves)), ends.dictionary.take(pa.array(root[leaves]))],
                    names=["node", "other"])


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.num_rows
        if size >= LINKS:
            held = [_forest(pa.concat_tables(held))]
            size = held[0].num_rows
            if size > LINKS // 2:
                yield from held[0].to_batches()
                held, size = [], 0
    if size:
        yield from _forest(pa.concat_tables(held)).to_batches()


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """Return ``node, root`` for every node with a link; ``root`` is the smallest node reachable.

    Each round gives a node the smallest root among its neighbours, then lets
    roots jump to their own root, so long chains shrink fast. Rounds are cut by
    checkpoints in the shared folder; links never reach the driver. Links of a
    node to itself and links with a null end are ignored.

    Nodes of a dense group have many links each. So every task first drops the links
    that join nothing new among those it reads, and the rounds read only the others.
    """
    named = links.select(F.col(first).alias("node"), F.col(second).alias("other")).where("node != other").checkpoint()
    pairs = named.coalesce(named.count() // LINKS + 1).mapInArrow(_thin, named.schema)
    # Both directions come from one pass, as another might keep other links.
    turned = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    both = pairs.select(F.inline(F.array(F.struct("node", "other"), turned))).distinct().checkpoint()
    roots = both.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("root")).checkpoint()
    while True:
        near = (both.join(roots.select(F.col("node").alias("other"), "root"), "other")
                .groupBy("node").agg(F.min("root").alias("near")))
        hooked = roots.join(near, "node").select("node", F.col("root").alias("old"),
                                                 F.least("root", "near").alias("root"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = hooked.join(jump, "root", "left").select(
            "node", "old", F.least("root", F.coalesce("next", "root")).alias("root")).checkpoint()
        changed = not moved.where("root != old").isEmpty()
        roots = moved.select("node", "root")
        if not changed:
            return roots
