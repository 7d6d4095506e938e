"""Exact top-k inner-product search with bounds from segment statistics.

Vectors are cut into segments.  The means and deviations of two vectors'
segments bound their distance from below, and so their inner product from
above.  Coarse segments come first, finer ones next, and only the survivors
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Segments of each resolution, coarse to fine.
RESOLUTIONS = (4, 16)
#: Blocks hold at least so many rows, for enough of them in a small table.
CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024
#: In a large table they grow to this, since each block is sent to every block of the other side.
MOST_PER_BLOCK = 16384
#: Blocks of a side before they grow.
BLOCKS = 64


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that their inner product bounds that of the vectors."""
    width = -(-vectors.shape[1] // segments)
    padded = np.pad(vectors, ((0, 0), (0, width * segments - vectors.shape[1]))).reshape(len(vectors), segments, width)
    return np.hstack([padded.mean(axis=2), padded.std(axis=2)]) * np.sqrt(width)


def search_block(
    ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray, query: np.ndarray, query_row: int, k: int, statistics: list[np.ndarray]
) -> list[tuple[int, float]]:
    """The ``k`` best of a block for one query, ties to smaller ids."""
    left = np.flatnonzero(rows != query_row)
    slack = 1e-9 * (1 + np.linalg.norm(query) * np.abs(vectors).max(initial=0) * np.sqrt(vectors.shape[1]))
    least = -np.inf
    for segments, known in zip(RESOLUTIONS, statistics):
        bound = known[left] @ segment_statistics(query[None], segments)[0]
        if len(left) > k:
            likely = left[np.argpartition(-bound, k - 1)[:k]]
            least = max(least, (vectors[likely] @ query).min() - slack)
        left = left[bound >= least - slack]
    scores = vectors[left] @ query
    order = np.lexsort((ids[left], -scores))[:k]
    return list(zip(ids[left][order].tolist(), scores[order].tolist()))


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """The rows dealt into blocks of about ``size`` rows, more in a large table, each block one row of arrays."""
    total = rows.count()
    count = max(1, -(-total // min(MOST_PER_BLOCK, max(size, total // BLOCKS))))
    dealt = rows.withColumn(name, F.pmod(F.xxhash64("row"), F.lit(count)).cast("int"))
    arrays = [F.collect_list(F.struct("row", "id", "vector")).alias(f"{name}_rows")]
    return dealt.groupBy(name, "dimension").agg(*arrays), count


def is_finite(vector: Column) -> Column:
    """Whether all components are finite numbers."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def top_inner_products(df: DataFrame, id_column: str, vector: Column, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best other rows for each query row.

    Only vectors of equal length are compared.  Rows without an id, and
    vectors that are NULL, empty or hold NULL or non-finite components, take
    no part.  Repeated rows count each on their own.  Whole numbers give exact
    scores up to 2^53.  Every pair of a query block and a candidate block is
    one unit of work, so no task grows with the table.
    """
    rows = (
        df.select(
            F.monotonically_increasing_id().alias("row"),
            df[id_column].alias("id"),
            F.when(is_finite(vector), vector).alias("vector"),
            is_query.alias("asks"),
        )
        .where("id is not null and size(vector) > 0")
        .withColumn("dimension", F.size("vector"))
    )
    candidates, n_candidates = _blocks(rows, CANDIDATES_PER_BLOCK, "held")
    queries, n_queries = _blocks(rows.where("asks"), QUERIES_PER_BLOCK, "asked")
    candidates = candidates.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))
    queries = queries.withColumn("held", F.explode(F.sequence(F.lit(0), F.lit(n_candidates - 1))))
    # Spark judges a side by its size before the copies above, and might broadcast all of them through the driver.
    pairs = candidates.join(queries.hint("merge"), ["held", "asked", "dimension"])

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for held, asked in zip(frame["held_rows"], frame["asked_rows"]):
                members = np.array([r["row"] for r in held])
                ids = np.array([r["id"] for r in held])
                vectors = np.array([r["vector"] for r in held], dtype=float)
                statistics = [segment_statistics(vectors, s) for s in RESOLUTIONS]
                found = [
                    (q["row"], q["id"], vec_id, score)
                    for q in asked
                    for vec_id, score in search_block(ids, vectors, members, np.array(q["vector"], dtype=float), q["row"], k, statistics)
                ]
                yield pd.DataFrame(found, columns=["row", "query_id", "vec_id", "score"])

    best = pairs.select("held_rows", "asked_rows").mapInPandas(
        searched, "row bigint, query_id bigint, vec_id bigint, score double"
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
