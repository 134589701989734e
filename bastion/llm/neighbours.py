"""Nearest neighbours by a permutation index.

A few pivots are drawn from the vectors. Each vector is represented by the
order in which it sees them, nearest first; near vectors see them in nearly the
same order. Directions are taken from their mean, so that vectors which all
point one way still see the pivots in different orders. The order is posted in one
inverted file per pivot: the pivot's place in every vector's order. A query reads
only the files of its own nearest pivots, adds up how far each vector has them
from where the query has them (the footrule distance), and compares itself
exactly with the least distant vectors.
The order says nothing of a vector's length, with which its inner products
grow, so the longest vectors are compared with every query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bastion.llm.shared import cut_lineage

#: Vectors sampled as pivots (a fixed bound), and the cosine from which one of two is taken only if others run out.
PIVOTS, ALIKE = 256, 0.9
#: Inverted files that a query reads, those of its nearest pivots.
FILES_READ = 128
#: Share of a block's distinct vectors that are compared exactly, and the least number.
RERANKED, LEAST_RERANKED = 0.15, 256
#: Share of a block's distinct vectors, the longest, that are compared besides.
LONGEST = 0.05
#: Vectors and queries that one task compares.
BLOCK, QUERY_BLOCK = 16_384, 16_384

FOUND = "query_id long, vec_id long, score double"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _directions(points: np.ndarray) -> np.ndarray:
    """Each vector at length one; zero stays zero."""
    lengths = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(lengths > 0, lengths, 1)


def draw_pivots(vectors: DataFrame, count: int = PIVOTS) -> tuple[np.ndarray, np.ndarray]:
    """``count`` directions (fewer if there are fewer vectors), and the mean direction that they are taken from.

    Four times as many vectors are drawn by a hash of their id. Clearly different
    ones come first; the others fill up what is missing.
    """
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(4 * count).select("vector").collect()
    points = _directions(np.array([row["vector"] for row in drawn], dtype=np.float64))
    middle = points.mean(axis=0)
    points = _directions(points - middle)
    chosen, alike = [0], []
    for i in range(1, len(points)):
        (chosen if (points[chosen] @ points[i]).max() < ALIKE else alike).append(i)
        if len(chosen) == count:
            break
    return points[(chosen + alike)[:count]], middle


def _permutations(pivots: np.ndarray, middle: np.ndarray):
    """A function from vectors to the place of each pivot in their order, one byte or two per pivot."""
    kind = np.uint8 if len(pivots) <= 256 else np.uint16

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = (_directions(_matrix(batch.column(1), pivots.shape[1])) - middle) @ pivots.T
            order = np.argsort(-near, axis=1, kind="stable")
            seen = np.empty(order.shape, dtype=kind)
            np.put_along_axis(seen, order, np.arange(len(pivots), dtype=kind)[None, :], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes() for row in seen], pa.binary())],
                names=["id", "vector", "places"])
    return places


def _search(count: int, width: int, pivots: int):
    kind = np.uint8 if pivots <= 256 else np.uint16

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = table.combine_chunks()
        ids = table["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        places = np.frombuffer(b"".join(table["places"].to_pylist()), dtype=kind).reshape(-1, pivots)
        return ids[order], _matrix(table["vector"].combine_chunks(), width)[order], places[order]

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return pa.Table.from_pylist([], schema=_SCHEMA)
        ids, points, places = read(vectors)
        # Equal vectors are compared once; of each, only the smallest ids can be among the nearest.
        _, first, same = np.unique(points, axis=0, return_index=True, return_inverse=True)
        by_vector = np.argsort(same.ravel(), kind="stable")
        starts = np.searchsorted(same.ravel()[by_vector], np.arange(len(first) + 1))
        points = points[first]
        files = np.ascontiguousarray(places[first].T).astype(np.int16)
        # A vector with many copies can fill a whole answer, so it is always compared.
        always = np.diff(starts) >= count
        always[np.argsort(-np.linalg.norm(points, axis=1), kind="stable")[:int(len(first) * LONGEST)]] = True
        always = np.flatnonzero(always)
        near = min(len(first), max(LEAST_RERANKED, int(len(first) * RERANKED)) + len(always))
        out = []
        for query, point, seen in zip(*read(queries)):
            nearest = np.argsort(seen, kind="stable")[:FILES_READ]
            apart = np.zeros(len(first), dtype=np.int32)
            for place, pivot in enumerate(nearest):
                apart += np.abs(files[pivot] - np.int16(place))
            apart[always] = -1
            close = np.argpartition(apart, near - 1)[:near]
            scores = np.einsum("ij,j->i", points[close], point)
            least = np.partition(scores, -count - 1)[-count - 1] if near > count else -np.inf
            best = np.flatnonzero(scores >= least)
            found = [by_vector[starts[c]:min(starts[c + 1], starts[c] + count + 1)] for c in close[best]]
            score = np.repeat(scores[best], [len(f) for f in found])
            found = ids[np.concatenate(found)]
            score, found = score[found != query], found[found != query]
            top = np.lexsort((found, -score))[:count]
            out.append((np.full(len(top), query), found[top], score[top]))
        return pa.table([np.concatenate(part) for part in zip(*out)], schema=_SCHEMA)
    return search


_SCHEMA = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def nearest(vectors: DataFrame, count: int = 20, query_step: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the largest inner product for every query.

    Queries are the vectors whose id is divisible by ``query_step``; all vectors
    but the query's own id are candidates. Returns query_id, rank (from 1),
    vec_id and score (double precision), ties to the smaller id, fewer rows if
    there are fewer candidates. Vectors that are null, all zero, hold a null or
    non-finite component, have no id, or differ in length from most others take
    no part. A row that repeats an id with the same vector counts once. Each
    block of vectors is searched for each block of queries, so no task holds
    more than one of either; every row is indexed.
    """
    raw = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = raw.filter("id is not null and vector is not null").filter(finite & F.exists("vector", lambda x: x != 0)).distinct()
    lengths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = lengths["width"]
    usable = usable.filter(F.size("vector") == width)
    pivots, middle = draw_pivots(usable)
    index = cut_lineage(usable.mapInArrow(_permutations(pivots, middle), "id long, vector array<double>, places binary"))
    queries = index.filter(F.col("id") % query_step == 0)
    blocks = max(1, -(-index.count() // BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def spread(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))))

    searched = spread(index, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    asking = spread(queries, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    found = searched.cogroup(asking).applyInArrow(_search(count, width, len(pivots)), FOUND)
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
