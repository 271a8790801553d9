"""Exact top-k search by inner product with a Voronoi join.

Pivots cut the space of directions into cells. Every query first meets a bounded
sample of vectors, which gives a score that its k-th best answer reaches at
least. From that score, a cell's longest vector and the angle between query and
pivot follows how far from the pivot a vector must point to matter. Only vectors
within that range are sent to a group of queries, where the search is solved
locally; a last merge keeps the k best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.storage import cut, small_side

PIVOTS = 256
SAMPLE = 4096  # vectors that place the pivots and give each query its first scores
GROUP_QUERIES = 2000
CHUNK_ROWS = 20_000
BLOCK_QUERIES = 256


def integer_vectors(vectors: DataFrame, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Ids with components ``floor(scale * x)``; vectors that are null, empty or hold a null or non-finite component are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & F.forall(vector_column, finite)).select(
        F.col(id_column).alias("id"), F.transform(vector_column, lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("v"))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; missing trailing components are 0."""
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        row = v.values.to_numpy(zero_copy_only=False)
        out[i, : len(row)] = row
    return out


def directions(v: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zeros stay zeros."""
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-300)


def angles(v: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Angle between every vector and pivot; a zero vector is at right angles to all."""
    return np.arccos(np.clip(directions(v) @ pivots.T, -1, 1))


def place_pivots(sample: np.ndarray, n: int = PIVOTS, rounds: int = 8) -> np.ndarray:
    """Mean directions of up to ``n`` clusters of the sample, each next to the one most like it."""
    known = directions(sample[sample.any(axis=1)])
    if not len(known):
        return np.eye(1, sample.shape[1])
    pivots = np.unique(known[:n], axis=0)
    for _ in range(rounds):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (known @ pivots.T).argmax(axis=1), known)
        pivots = directions(sums[np.linalg.norm(sums, axis=1) > 1e-9])
    chain, left = [0], set(range(1, len(pivots)))
    while left:
        chain.append(max(left, key=lambda i: pivots[i] @ pivots[chain[-1]]))
        left.remove(chain[-1])
    return pivots[chain]


def needed_angles(pivots: np.ndarray, longest: np.ndarray, queries: np.ndarray, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per cell, the least and greatest angle to its pivot at which a vector can score what some query has ``reached``.

    A vector at angle a scores at most |q| |v| cos(b - a) with a query at angle b.
    """
    room = np.linalg.norm(queries, axis=1)[:, None] * longest
    needed = np.divide(reached[:, None], room, out=np.where(reached[:, None] > 0, np.inf, -np.inf) + np.zeros_like(room), where=room > 0)
    away, reach = angles(queries, pivots), np.arccos(np.clip(needed, -1, 1)) + 1e-6
    out = needed > 1 + 1e-9
    return np.where(out, np.inf, away - reach).min(axis=0), np.where(out, -np.inf, away + reach).max(axis=0)


def top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` best matches of every query among all other rows, by integer inner product.

    ``vectors`` has the columns id and v, ``is_query`` is a condition on id.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id, and a query with fewer candidates gets them all. Rows with a query's
    own id are no candidates. Vectors of different length are compared as if
    the shorter one ended in zeros. Repeated rows count once. Scores are exact
    while they fit 53 bits.
    """
    session = vectors.sparkSession
    vectors = cut(vectors.distinct())
    width = vectors.agg(F.max(F.size("v"))).first()[0]
    schema = "query_id long, rank int, vec_id long, score long"
    if width is None:
        return session.createDataFrame([], schema)
    seeds = vectors.orderBy(F.xxhash64("id", "v")).limit(SAMPLE).toArrow()
    sample, sample_ids = matrix(seeds.column("v").combine_chunks(), width), seeds.column("id").to_numpy()
    pivots = place_pivots(sample)

    def assign(batches):
        for batch in batches:
            v = matrix(batch.column("v"), width)
            away = angles(v, pivots)
            cell = away.argmin(axis=1)
            yield pa.record_batch([*batch.columns, pa.array(cell, pa.int32()), pa.array(away[np.arange(len(v)), cell]), pa.array(np.linalg.norm(v, axis=1))],
                                  names=["id", "v", "cell", "away", "length"])

    placed = cut(vectors.mapInArrow(assign, "id long, v array<double>, cell int, away double, length double"))
    cells = placed.groupBy("cell").agg(F.max("length").alias("longest")).orderBy("cell").toPandas()
    queries = placed.where(is_query)
    sizes = {r["cell"]: r["n"] for r in queries.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return session.createDataFrame([], schema)

    groups, filled = {}, {}  # neighbouring cells of queries form a group; a large cell is dealt to several
    group, room = 0, GROUP_QUERIES
    for cell in sorted(sizes):
        if sizes[cell] > room and room < GROUP_QUERIES:
            group, room = group + 1, GROUP_QUERIES
        groups[cell], filled[cell] = group, -(-sizes[cell] // GROUP_QUERIES)
        group, room = (group + filled[cell], GROUP_QUERIES) if filled[cell] > 1 else (group, room - sizes[cell])
    first = F.create_map(*[F.lit(int(x)) for item in groups.items() for x in item])
    parts = F.create_map(*[F.lit(int(x)) for item in filled.items() for x in item])
    grouped = queries.withColumn("group", (first[F.col("cell")] + F.pmod(F.xxhash64("id"), parts[F.col("cell")])).cast("int"))

    def bounds(table: pa.Table) -> pa.Table:
        q = matrix(table.column("v").combine_chunks(), width)
        scores = q @ sample.T
        scores[table.column("id").to_numpy()[:, None] == sample_ids] = -np.inf
        reached = np.partition(scores, -k, axis=1)[:, -k] if len(sample) >= k else np.full(len(q), -np.inf)
        least, most = needed_angles(pivots[cells["cell"]], cells["longest"].to_numpy(), q, reached)
        return pa.table({"group": pa.array([table.column("group")[0].as_py()] * len(cells), pa.int32()),
                         "cell": pa.array(cells["cell"], pa.int32()), "least": pa.array(least), "most": pa.array(most)})

    needs = cut(grouped.select("group", "id", "v").groupBy("group").applyInArrow(bounds, "group int, cell int, least double, most double").where("least <= most"))
    sent = placed.join(small_side(needs), "cell").where(F.col("away").between(F.col("least"), F.col("most")))
    chunks = small_side(cut(sent.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).cast("int").alias("chunks"))))
    # One key of both parts, so that the chunks of a group spread over tasks even where rows already lie together by group.
    task = F.struct("group", "chunk").alias("task")
    data = sent.join(chunks, "group").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")).select(task, "id", "v")
    asked = grouped.join(chunks, "group").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        task, F.col("id").alias("query_id"), F.col("v").alias("q"))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            ids, base = right.column("id").to_numpy(), matrix(right.column("v").combine_chunks(), width)
            order = np.argsort(ids, kind="stable")
            ids, base = ids[order], base[order]
            asking, q = left.column("query_id").to_numpy(), matrix(left.column("q").combine_chunks(), width)
            blocks = (q[at : at + BLOCK_QUERIES] @ base.T for at in range(0, len(q), BLOCK_QUERIES))
            for own, scores in zip(asking, (row for block in blocks for row in block)):
                scores[ids == own] = -np.inf
                edge = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                near = np.flatnonzero((scores >= edge) & (scores > -np.inf))
                near = near[np.argsort(-scores[near], kind="stable")[:k]]
                out["query_id"] += [own] * len(near)
                out["vec_id"] += ids[near].tolist()
                out["score"] += scores[near].astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    found = asked.groupBy("task").cogroup(data.groupBy("task")).applyInArrow(solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
