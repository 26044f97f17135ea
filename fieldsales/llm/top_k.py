"""Exact search for the vectors with the highest inner product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.llm.vectors import is_finite, matrix

QUERY_ROWS = 4096
CANDIDATE_ROWS = 16384
SLICE_ROWS = 256


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product.

    ``vectors`` needs ``vec_id`` (an integer) and ``embedding`` (a list of
    numbers); ``is_query`` picks the queries. Each component x counts as
    floor(``scale`` * x), so scores are whole numbers, exact up to 2**53. Ties go
    to the smaller vec_id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``.

    Vectors that are null or empty or hold null or non-finite components, and
    rows whose vec_id is null, take no part. A query meets only vectors of its
    own length. Rows with a query's own vec_id are never its results. A repeated row
    is searched for once, and found as often as it occurs.

    Queries and candidates are dealt into blocks of bounded size. Every pair of
    blocks gives its own best rows, and the best of those are the result.
    """
    number = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    usable = vectors.where(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = usable.select(F.col("vec_id").cast("bigint"), number.alias("vector"), F.size("embedding").alias("width"), is_query.alias("asks"))
    sizes = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1))).first()
    row_blocks, query_blocks = (max(1, -(-n // most)) for n, most in zip(sizes, (CANDIDATE_ROWS, QUERY_ROWS)))
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = rows.where("asks").select("vec_id", "vector", "width", block(query_blocks).alias("q"), every(row_blocks).alias("c"))
    candidates = rows.select("vec_id", "vector", "width", block(row_blocks).alias("c"), every(query_blocks).alias("q"))

    def search(asking: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and others.num_rows:
            others = others.sort_by("vec_id")
            ids, asked = asking["vec_id"].to_numpy(), matrix(asking["vector"])
            # All copies of a row are in this block.
            once = list({(name, row.tobytes()): at for at, (name, row) in enumerate(zip(ids.tolist(), asked))}.values())
            found = best_in_block(
                ids[once], asked[once], others["vec_id"].to_numpy(), matrix(others["vector"]), k
            )
        columns = [np.concatenate(part) if found else np.zeros(0, np.int64) for part in (zip(*found) if found else ((),) * 3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["width", "q", "c"]
    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` best rows for each query, as arrays of query id, id and score. ``ids`` ascend.

    Every component is a list of the rows sorted by it. A query reads all lists
    from the end that helps its score, an eighth of them at first and then twice
    as far each time. What was read gives each row a lower and an upper bound; what
    wasn't lies between the last value read and the list's far end. Once few
    enough rows can still be among the best, only those are scored in full.
    """
    lists = np.sort(rows, axis=0)
    found = []
    for at in range(0, len(queries), SLICE_ROWS):
        own, some = query_ids[at : at + SLICE_ROWS], queries[at : at + SLICE_ROWS]
        signed = np.hstack([np.maximum(some, 0), np.minimum(some, 0)])
        depth, open_rows = len(rows) // 8, None
        while depth < len(rows) // 2 and len(rows) > 8 * k:
            high, low = lists[-depth], lists[depth - 1]
            upper = signed @ np.hstack([np.maximum(rows, high), np.minimum(rows, low)]).T
            lower = signed @ np.hstack([np.where(rows >= high, rows, lists[0]), np.where(rows <= low, rows, lists[-1])]).T
            lower[own[:, None] == ids] = -np.inf
            least = np.partition(lower, -k, axis=1)[:, -k]
            possible = (upper >= least[:, None]).any(axis=0)
            if possible.sum() <= len(rows) // 4:
                open_rows = np.flatnonzero(possible)
                break
            depth *= 2
        chosen = slice(None) if open_rows is None else open_rows
        found.append(_ranked(own, some @ rows[chosen].T, ids[chosen], k))
    return found


def _ranked(query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores[query_ids[:, None] == ids] = -np.inf
    if scores.shape[1] > k:
        # Ties at the last place: all rows that reach it stay until ids decide.
        least = np.partition(scores, -k, axis=1)[:, -k]
        query, at = np.nonzero(scores >= np.maximum(least, np.finfo(float).min)[:, None])
    else:
        query, at = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[at], -scores[query, at], query))
    query, at = query[order], at[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    query, at = query[place < k], at[place < k]
    return query_ids[query], ids[at], scores[query, at].astype(np.int64)
