"""Exact top-k search by inner product with a vector-approximation file.

Every component is reduced to a cell of one byte. From the cells alone follow
the lowest and the highest score that a vector can have with a query, and only
vectors that could be among the best remain. Exact vectors are read for these
alone, those with the highest bounds first: once ``k`` exact scores are known,
only vectors whose bound reaches the last of them are read as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import stored

# Vectors travel as cells, a byte for each component, once for each block of queries.
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 4096, 8192
# Queries that a task compares with a block of vectors at a time.
QUERIES_AT_ONCE = 256
# Sums of whole numbers are exact in floating point up to 2**53. Beyond, bounds are widened by more than their rounding.
EXACT, ROUNDING = 2.0**52, 1e-12


def score_bounds(queries: np.ndarray, low: np.ndarray, width: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score of each query with each vector whose components lie in ``cells``.

    Cell ``c`` of a vector holds the whole numbers from ``low + c * width`` on, ``width`` of them.
    """
    asked = queries.astype(np.float64)
    middle = asked.sum(1)[:, None] * low + (asked @ cells.T.astype(np.float64)) * width
    largest = np.abs(asked).sum(1)[:, None] * (np.abs(low) + 256 * width)
    reach = np.where(largest < EXACT, 0, largest * ROUNDING)
    least = middle + np.minimum(asked, 0).sum(1)[:, None] * (width - 1) - reach
    most = middle + np.maximum(asked, 0).sum(1)[:, None] * (width - 1) + reach
    return least, most


def candidates(least: np.ndarray, most: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) positions that can be among a query's ``k`` best, equal scores going to the first vectors.

    A vector is out if ``k`` others score more for certain, or as much and come before it. So crowds of equal
    scores leave ``k`` vectors. One without bounds (-inf) takes no part.
    """
    count = least.shape[1]
    if count <= k:
        return np.nonzero(most > -np.inf)
    kth = np.partition(least, count - k, axis=1)[:, count - k, None]
    level = least == kth
    missing = k - (least > kth).sum(1)
    last = (np.cumsum(level, 1) == missing[:, None]).argmax(1)
    kept = (most > kth) | (most == kth) & (np.arange(count) <= last[:, None])
    return np.nonzero(kept & (most > -np.inf))


def _blocks(vectors: DataFrame, size: int, name: str, *columns: str) -> DataFrame:
    """Vectors of one dimension in blocks of about ``size``."""
    n = max(1, math.ceil(vectors.count() / size))
    number = F.pmod(F.xxhash64("_row"), F.lit(n))
    packed = vectors.groupBy("_size", number.alias(f"_{name}")).agg(F.collect_list(F.struct(*columns)).alias(name))
    return stored(packed, f"search-{name}")


def top_k_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row for which ``is_query`` holds.

    Components count as ``floor(256 * x)``. Ties go to the smaller id, a null
    id being the largest; a query's own row is left out, other rows with its id
    are not. Vectors that are null, empty or hold null or non-finite components
    take no part, and vectors of different dimension never meet. Returns
    ``query_id``, ``rank`` from 1, ``id_col`` and ``score``: fewer than ``k``
    rows for a query only if there are no more vectors. Scores beyond 64 bits
    raise an error.
    """
    steps = F.transform(vector_col, lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(finite & (F.size(vector_col) > 0)).select(
        F.monotonically_increasing_id().alias("_row"),
        F.col(id_col).cast("bigint").alias("_id"),
        F.size(vector_col).alias("_size"),
        steps.alias("_vector"),
        F.coalesce(is_query, F.lit(False)).alias("_asks"),
    )
    rows = stored(rows, "search-vectors")
    low, high = (f("_vector").cast("double") for f in (F.array_min, F.array_max))
    last_id = F.lit(int(np.iinfo(np.int64).max))
    scale = {"_order": F.coalesce("_id", last_id), "_low": low, "_width": F.ceil((high - low + 1) / 256).cast("double")}
    in_cells = rows.withColumns(scale).withColumn(
        "_cells", F.transform("_vector", lambda v: (F.floor((v - F.col("_low")) / F.col("_width")) - 128).cast("tinyint"))
    )
    data = _blocks(in_cells, VECTORS_PER_BLOCK, "data", "_order", "_row", "_low", "_width", "_cells")
    asked = _blocks(rows.where("_asks"), QUERIES_PER_BLOCK, "asked", "_row", "_vector")
    # Each block of cells goes to each block of queries, by number.
    turns = asked.select("_size", "_asked")
    pairs = data.join(turns, "_size").repartition("_data", "_asked").join(asked, ["_size", "_asked"])

    def columns(batch: pa.RecordBatch, name: str, i: int) -> list[np.ndarray]:
        *parts, vectors = batch.column(batch.schema.get_field_index(name))[i].values.flatten()
        return [*map(np.asarray, parts), np.asarray(vectors.flatten()).reshape(len(vectors), -1)]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                order, row, low, width, cells = columns(batch, "data", i)
                by = np.lexsort([row, order])
                order, row, low, width, cells = order[by], row[by], low[by], width[by], cells[by].astype(np.int16) + 128
                all_queries, queries = columns(batch, "asked", i)
                for start in range(0, len(queries), QUERIES_AT_ONCE):
                    query = all_queries[start : start + QUERIES_AT_ONCE]
                    least, most = score_bounds(queries[start : start + QUERIES_AT_ONCE], low, width, cells)
                    own = query[:, None] == row
                    least[own] = most[own] = -np.inf
                    q, v = candidates(least, most, k)
                    out = [query[q], order[v], row[v], least[q, v], most[q, v]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], ["_query", "_order", "_row", "_least", "_most"])

    found = "_query bigint, _order bigint, _row bigint, _least double, _most double"
    near = pairs.select("data", "asked").mapInArrow(compared, found)
    # What the blocks leave over is compared once more, now among all vectors.
    of_query = Window.partitionBy("_query")
    place = F.struct(-F.col("_least"), "_order", "_row")
    sure = near.withColumn("_nth", F.row_number().over(of_query.orderBy(place)))
    kth = F.max(F.when(F.col("_nth") <= k, place)).over(of_query)
    left = sure.withColumn("_kth", kth).where(F.struct(-F.col("_most"), "_order", "_row") <= F.col("_kth"))
    turn = F.row_number().over(of_query.orderBy(F.desc("_most"), "_order", "_row"))
    left = stored(left.select("_query", "_row", "_most", turn.alias("_turn")), "search-candidates")

    queries = rows.where("_asks").select(F.col("_row").alias("_query"), F.col("_id").alias("query_id"), F.col("_vector").alias("_asked"))
    products = F.zip_with("_asked", "_vector", lambda a, b: a * b)
    score = F.aggregate(products, F.lit(0).cast("bigint"), lambda total, x: total + x)

    def read(chosen: DataFrame) -> DataFrame:
        exact = chosen.join(rows.select("_row", "_id", "_vector"), "_row").join(queries, "_query")
        return exact.select("_query", "query_id", "_id", score.alias("score"))

    first = stored(read(left.where(F.col("_turn") <= k)), "search-first")
    worst = first.groupBy("_query").agg(F.min("score").alias("_worst"))
    more = left.where(F.col("_turn") > k).join(worst, "_query").where(F.col("_most") >= F.col("_worst"))
    best = first.unionByName(read(more.select("_query", "_row")))
    rank = F.row_number().over(Window.partitionBy("_query").orderBy(F.desc("score"), F.asc_nulls_last("_id")))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("_id").alias(id_col), "score")
