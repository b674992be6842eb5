"""Connected components of a graph given as a table of links.

Links are contracted in rounds of two joins (every node hands its smallest
neighbour to its larger neighbours, then to its smaller ones), which turns each
component into a star around its smallest node in a number of rounds that grows
with the logarithm of the component's size. Neighbourhoods are aggregated, never
collected, and each round is cut off by a checkpoint, so a lost executor costs
one round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarewise.session import shared_dir


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0..n-1 over the links ``a[i]``-``b[i]``."""
    root = np.arange(n)
    while len(a):
        a, b = root[a], root[b]
        open_ = a != b
        a, b = a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
    return root


def _hand_on(links: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's larger (or other) neighbours to the smallest node that it knows."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    known = both.join(least, "a")
    if upwards:
        moved = known.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = known.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), both bigint: root is the smallest node reachable.

    Nulls and links of a node with itself are ignored. No links give no rows.
    """
    shared_dir(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    signature = None
    while True:
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == signature or not after[0]:
            break
        signature = after
        stars = _hand_on(_hand_on(stars, True), False).checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
