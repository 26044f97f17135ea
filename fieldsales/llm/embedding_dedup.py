"""Near-duplicate vectors by counting collisions in one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.components import block_roots, connected_components
from fieldsales.llm.groups import BLOCK_COLUMNS, comparison_blocks, run_starts, whole_blocks
from fieldsales.llm.vectors import is_finite, matrix
from fieldsales.llm.workspace import Workspace

PROJECTIONS = 16
# A colliding pair is at most so many standard deviations of the least similar near pair apart.
WINDOW = 1.5
BLOCK_ROWS = 256
PART_ROWS = 2048
VECTOR = ["h1", "h2"]


def link_near_vectors(
    vectors: DataFrame, workspace: Workspace, least_cosine: float = 0.95, recall: float = 0.98, seed: int = 3
) -> DataFrame:
    """Links between vectors with a cosine of at least ``least_cosine``.

    ``vectors`` needs ``vec_id`` (an integer) and ``embedding`` (a list of
    numbers); other columns are ignored. Returns one row per row: ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    vec_id that can be reached over links) and ``kept``, true where that is the
    row's own.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing. Nor do vectors of different lengths. Repeated rows link
    with each other.

    A pair at exactly ``least_cosine`` is found with a probability of about
    ``recall``, closer pairs nearly always; no pair below it is linked.

    Rows meet in cells in which a bundle of random projections has the same
    signs. There, further projections count how often two values lie in each
    other's window, and pairs that collide often enough are verified in double
    precision. Bundles get longer as the table grows, so cells keep their size.
    """
    usable = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    hashes = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), usable.alias("usable"))
    # Equal vectors are one node, named after the smallest vec_id.
    nodes = workspace.keep(
        rows.where("usable and vec_id is not null").groupBy(*hashes)
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("vector")),
        "vectors",
    )
    found = workspace.keep(near_vectors(nodes, nodes.count(), least_cosine, recall, seed), "links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), workspace)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(links, "node", "left").join(roots, "node", "left").select(
        F.col("h1").alias("n1"), F.col("h2").alias("n2"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    hashed = rows.select("vec_id", "usable", *hashes)
    same = F.col("usable") & (F.col("h1") == F.col("n1")) & (F.col("h2") == F.col("n2"))
    return hashed.join(named, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def bundle_plan(rows: int, least_cosine: float, recall: float) -> tuple[int, int]:
    """How many signs make a bundle, and how many bundles reach ``recall`` at ``least_cosine``."""
    signs = max(1, round(math.log2(max(rows, 2) / BLOCK_ROWS)))
    agree = (1 - math.acos(least_cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def least_collisions(projections: int, recall: float) -> int:
    """The most collisions that a pair at the least cosine still reaches with probability ``recall``."""
    hit = math.erf(WINDOW / math.sqrt(2))
    chance = 0.0
    for count in range(projections, 0, -1):
        chance += math.comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        if chance >= recall:
            return count
    return 0


def near_vectors(nodes: DataFrame, rows: int, least_cosine: float, recall: float, seed: int) -> DataFrame:
    """For each cell and linked node: ``links`` new to that cell, and a ``root`` that it is connected to."""
    signs, bundles = bundle_plan(rows, least_cosine, recall)
    half_width = WINDOW * math.sqrt(2 * (1 - least_cosine))
    least = least_collisions(PROJECTIONS, 1 - (1 - recall) / 10)

    def directions(width: int) -> tuple[np.ndarray, np.ndarray]:
        chance = np.random.default_rng([seed, width])
        return chance.standard_normal((width, bundles * signs)), chance.standard_normal((width, PROJECTIONS))

    def bundle_codes(unit: np.ndarray) -> np.ndarray:
        positive = (unit @ directions(unit.shape[1])[0] > 0).reshape(len(unit), bundles, signs)
        return positive @ (1 << np.arange(signs, dtype=np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch["width"][0].as_py() if batch.num_rows else 1
            codes = bundle_codes(units(matrix(batch["vector"]))) if batch.num_rows else np.zeros((0, bundles), np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * bundles, pa.array(codes.ravel()))
            names = ["node", "copies", "vector", "width", "codes"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names[:-1]), lists], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches, BLOCK_COLUMNS, BLOCK_ROWS):
            starts = run_starts(table, BLOCK_COLUMNS)
            number = np.repeat(np.arange(len(starts)), np.diff(starts, append=table.num_rows))
            widths = table["width"].to_numpy()
            for width in np.unique(widths):
                yield links_in(table.filter(pa.array(widths == width)), number[widths == width])

    def links_in(block: pa.Table, number: np.ndarray) -> pa.RecordBatch:
        """Links within each block of a table that holds several; ``number`` tells them apart."""
        unit = units(matrix(block["vector"]))
        ids, copies, bundle = (block[name].to_numpy() for name in ("node", "copies", "bundle"))
        crossing = block["low"].to_numpy() != block["high"].to_numpy()
        codes, part = bundle_codes(unit), block["part"].to_numpy()
        places = unit @ directions(unit.shape[1])[1]
        links = np.zeros(len(ids), np.int64)
        near = np.zeros((len(ids), -(-len(ids) // 64) * 64), bool)
        for at in range(0, len(ids), 512):
            own = slice(at, at + 512)
            collisions = np.zeros((len(ids[own]), len(ids)), np.uint8)
            for place in places.T:
                collisions += np.abs(place[own, None] - place) <= half_width
            left, right = np.nonzero(collisions >= least)
            left += at
            # Count a pair only in the first bundle in which both have the same signs.
            once = (left != right) & (number[left] == number[right])
            once &= ~crossing[left] | (part[left] != part[right])
            left, right = left[once], right[once]
            agree = codes[left] == codes[right]
            once = agree.any(axis=1) & (agree.argmax(axis=1) == bundle[left])
            left, right = left[once], right[once]
            linked = np.einsum("ij,ij->i", unit[left], unit[right]) >= least_cosine
            left, right = left[linked], right[linked]
            links += np.bincount(left, copies[right], len(ids)).astype(np.int64)
            near[left, right] = True
        roots = block_roots(np.packbits(near, axis=1, bitorder="little").view(np.uint64))
        found = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[found]), pa.array(links[found]), pa.array(ids[roots[found]])], ["node", "links", "root"]
        )

    # One length of vectors at a time, so that each batch is a matrix.
    coded = (
        nodes.select("node", "copies", "vector", F.size("vector").alias("width"))
        .repartition("width", F.pmod(F.xxhash64("node"), F.lit(1 << 16))).sortWithinPartitions("width")
        .mapInArrow(by_width(encode), "node bigint, copies bigint, vector array<double>, width int, codes array<bigint>")
    )
    cells = coded.select("node", "copies", "vector", "width", F.posexplode("codes").alias("bundle", "code"))
    keyed = cells.select("node", "copies", "vector", "width", "bundle", F.xxhash64("width", "bundle", "code").alias("key"))
    blocks = comparison_blocks(keyed, F.col("node"), PART_ROWS)
    return blocks.mapInArrow(compare, "node bigint, links bigint, root bigint")


def by_width(scan):
    """``scan`` given batches cut wherever the column ``width`` changes."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cut() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                widths = batch["width"].to_numpy()
                bounds = [0, *(np.flatnonzero(widths[1:] != widths[:-1]) + 1), len(widths)]
                yield from (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)

        return scan(cut())

    return each


def units(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first avoids overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
