"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """The component of every node that has an edge: ``node``, ``component``.

    ``edges`` has integer columns ``a`` and ``b``. A component is named after
    its smallest node, which has no row of its own.

    Each pass re-hangs all neighbours of a node on the smallest of them, first
    the larger ones and then the smaller ones, until every component is a star.
    The number of passes grows with the logarithm of the component size, and
    nothing but two totals for each pass reaches the driver.
    """
    linked = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    linked = workspace.keep(linked.distinct(), "edges")
    before = None
    while (now := _totals(linked)) != before:
        before = now
        linked = workspace.keep(_rehang_smaller(_rehang_larger(linked)), "edges")
    return linked


def _totals(linked: DataFrame) -> tuple:
    return tuple(linked.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())


def _rehang_larger(linked: DataFrame) -> DataFrame:
    """Each neighbour larger than a node now hangs on that node's smallest neighbour."""
    both = linked.union(linked.select("component", "node"))
    smallest = both.groupBy("node").agg(F.min("component").alias("root"))
    return (
        both.where("component > node").join(smallest, "node")
        .select(F.col("component").alias("node"), F.least("root", "node").alias("component"))
        .distinct()
    )


def _rehang_smaller(linked: DataFrame) -> DataFrame:
    """A node and its smaller neighbours now hang on the smallest of them."""
    smallest = linked.groupBy("node").agg(F.min("component").alias("root"))
    others = linked.join(smallest, "node").where("component > root").select(F.col("component").alias("node"), "root")
    return others.union(smallest).distinct().withColumnRenamed("root", "component")


def block_roots(adjacent: np.ndarray) -> np.ndarray:
    """For each of n nodes, the first node of its component in one block.

    ``adjacent`` is a symmetric n x n bit matrix, each row packed into 64-bit words.
    """
    roots = np.arange(len(adjacent))
    seen = ~adjacent.any(axis=1)
    for start in np.flatnonzero(~seen):
        if seen[start]:
            continue
        found = np.array([start])
        while len(found):
            seen[found] = True
            roots[found] = start
            reached = np.bitwise_or.reduce(adjacent[found], axis=0)
            members = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")[: len(roots)])
            found = members[~seen[members]]
    return roots
