"""Exact nearest neighbours by cosine, with int8 products ruling out most pairs.

Queries and candidates are cut into blocks, and every block of queries meets
every block of candidates in a task of its own. There, products of 8-bit
vectors give each cosine with a proven error bound. Only pairs that could still
be among the nearest are computed again from the original vectors.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.llm.common import pin

QUERY_BLOCK = 1_000
VECTOR_BLOCK = 20_000
TILE = 2_000  # candidates whose products are held at once
ROUNDING = 1e-6  # more than what float arithmetic adds to a bound


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite part, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Quantised:
    """Unit vectors as 8-bit whole numbers, with the length of each one's error."""

    def __init__(self, vectors: np.ndarray):
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.step = np.abs(units).max(axis=1, keepdims=True) / 127
        self.whole = np.rint(units / self.step).astype(np.int8)
        self.error = np.linalg.norm(units - self.whole * self.step, axis=1)

    def cosines(self, other: Quantised) -> tuple[np.ndarray, np.ndarray]:
        """Approximate cosines of all pairs, and the most that each may be off."""
        exact = np.float32 if self.whole.shape[1] * 127 * 127 < 1 << 24 else np.float64
        products = (self.whole.astype(exact) @ other.whole.astype(exact).T) * self.step * other.step.T
        return products, self.error[:, None] + (1 + self.error[:, None]) * other.error[None, :] + ROUNDING


def block_nearest(query_ids, queries, ids, vectors, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of one block of vectors for every query: (query, id, cosine)."""
    best: dict[int, list[tuple[float, int]]] = defaultdict(list)
    small, query_norms = Quantised(queries), np.linalg.norm(queries, axis=1)
    for at in range(0, len(ids), TILE):
        part, part_ids = vectors[at:at + TILE], ids[at:at + TILE]
        near, off = small.cosines(Quantised(part))
        near[query_ids[:, None] == part_ids[None, :]] = -np.inf
        sure = near - off
        floor = np.partition(sure, -k, axis=1)[:, -k] if len(part) >= k else np.full(len(queries), -np.inf)
        known = [heap[0][0] if len(heap := best[q]) == k else -np.inf for q in range(len(queries))]
        q, c = np.nonzero((near + off >= np.maximum(floor, known)[:, None]) & (near > -np.inf))
        scores = np.einsum("ij,ij->i", queries[q], part[c]) / (query_norms[q] * np.linalg.norm(part[c], axis=1))
        order = np.lexsort((part_ids[c], -scores, q))
        q, c, scores = q[order], c[order], scores[order]
        first = np.searchsorted(q, q)  # where each query's rows begin
        for i in np.nonzero(np.arange(len(q)) - first < k)[0]:
            heap, item = best[int(q[i])], (float(scores[i]), -int(part_ids[c[i]]))
            heapq.heappush(heap, item) if len(heap) < k else heapq.heappushpop(heap, item)
    return [(int(query_ids[q]), -number, score) for q, heap in best.items() for score, number in heap]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) for each query row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller vec_id. Rows whose vector is
    NULL, all zero, or holds NULL or non-finite parts take no part, and vectors
    of different lengths aren't compared. Rows with a query's own vec_id aren't
    its candidates. All candidates are searched, so nothing is missed.
    """
    rows = pin(vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
               .select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
                       is_query.alias("asks")))
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    query_blocks = -(-sizes["queries"] // QUERY_BLOCK) or 1
    vector_blocks = -(-sizes["rows"] // VECTOR_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return rows.select("id", "vector", F.size("vector").alias("length"),
                           F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and given.num_rows:
            unpacked = []
            for table in (asked, given):
                flat = np.concatenate([chunk.flatten().to_numpy() for chunk in table["vector"].chunks])
                unpacked += [table["id"].to_numpy(), flat.reshape(table.num_rows, -1)]
            found = block_nearest(*unpacked, k)
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    cell = ("length", "query_block", "vector_block")
    asked = dealt(rows.where("asks"), "query_block", query_blocks, "vector_block", vector_blocks)
    given = dealt(rows, "vector_block", vector_blocks, "query_block", query_blocks)
    found = asked.groupBy(*cell).cogroup(given.groupBy(*cell)).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
