"""Training a network on every row of a table, part by part.

Each task trains a copy of the network on its own partition.  Spark then averages
the changes, and the next round starts from their mean.  A row of an embedding
table is averaged over the parts that changed it, so a word that few parts have
learns as much as a common one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.convnet import ConvNet

#: Changes are added up as whole numbers of such steps: their sum is the same in any order.
STEPS = float(1 << 40)
#: Parameters that travel as one row.  Embeddings come first, so this is best their dimension.
WIDTH = 8


def flattened(net: ConvNet) -> np.ndarray:
    """All parameters in rows of ``WIDTH``, the last one filled up with zeros."""
    values = np.concatenate([p.ravel() for p in net.p.values()]).astype(float)
    return np.append(values, np.zeros(-len(values) % WIDTH)).reshape(-1, WIDTH)


def restore(net: ConvNet, rows: np.ndarray) -> None:
    """The reverse of ``flattened``."""
    values, at = rows.ravel(), 0
    for name, p in net.p.items():
        net.p[name] = values[at:at + p.size].reshape(p.shape).astype(p.dtype)
        at += p.size


def train_by_parts(net: ConvNet, rows: DataFrame, train: Callable[[ConvNet, pa.Table, int], None], rounds: int) -> None:
    """Train ``net`` in place; ``train(net, table, round)`` does so on one partition of ``rows``.

    A partition has to fit in a task's memory.  The driver gets one row of sums for
    each changed row of parameters, whatever the number of partitions.
    """
    names = [f"m{k}" for k in range(WIDTH)]
    for n in range(rounds):
        start = flattened(net)

        def run(batches: Iterator[pa.RecordBatch], n: int = n) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if b.num_rows]
            if held:
                own = deepcopy(net)
                before = flattened(own)
                train(own, pa.Table.from_batches(held), n)
                moves = np.rint((flattened(own) - before) * STEPS).astype(np.int64)
                changed = np.flatnonzero(moves.any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, moves[changed].T.copy())],
                                                 names=["row", *names])

        sums = rows.mapInArrow(run, ", ".join(f"{c} long" for c in ["row", *names])).groupBy("row").agg(
            F.count(F.lit(1)).alias("parts"), *(F.sum(c).alias(c) for c in names)).toArrow()
        total = np.stack([sums.column(c).to_numpy() for c in names], axis=1)
        start[sums.column("row").to_numpy()] += total / STEPS / sums.column("parts").to_numpy()[:, None]
        restore(net, start)
    net.finish()
