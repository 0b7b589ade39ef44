"""Approximate nearest neighbours by cosine, over a graph built with NN-descent.

Every vector starts with the nearest of those that lie beside it when all are
sorted by random projections.  Then neighbours of a common vector are compared
with each other and each keeps the best it meets: a neighbour of a neighbour is
likely one too.  A query walks the graph greedily: it keeps its nearest finds
and looks at the neighbours of the best that it hasn't opened yet, until it has
opened all it keeps.

Equal vectors are one node of the graph; otherwise a vector with many copies
would have no other neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hourscope.session import ship_library
from hourscope.sources.workspace import checkpoint_dir

#: Neighbours kept for each vector, and as many of those that have it as theirs.
NEIGHBOURS = 32
#: Neighbours are introduced until fewer than this share of them are new.
FEW_NEW = 0.01
PROJECTIONS = 2
#: Vectors side by side in a projection that are compared.
BESIDE = 512
#: Finds that a query keeps, and how many it opens in a step.
BEAM, OPENED = 256, 64
#: Queries whose vectors are broadcast together.
QUERY_BLOCK = 4096

EDGE = "id bigint, near bigint, score float"


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float32)
    return rows / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True).astype(np.float32)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector) with an id and a vector that has a direction."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter("id is not null and vector is not null")
    return rows.filter(F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0))


def _best(edges: DataFrame, by: str, other: str, keep: int, *more: Column) -> DataFrame:
    """The ``keep`` highest scores for each ``by``, each pair once, with ``more`` aggregates of the pair."""
    once = edges.repartition(by).groupBy(by, other).agg(F.max("score").alias("score"), *more)
    rank = F.row_number().over(W.partitionBy(by).orderBy(F.desc("score"), other))
    return once.withColumn("_rank", rank).filter(F.col("_rank") <= keep).drop("_rank")


def _first_edges(nodes: DataFrame) -> DataFrame:
    """Compare vectors that lie side by side in random projections."""

    @F.pandas_udf("array<double>")
    def places(vectors: pd.Series) -> pd.Series:
        rows = unit_rows(vectors)
        planes = np.random.default_rng(8).normal(size=(rows.shape[1], PROJECTIONS, 6))
        at = np.einsum("nd,dpk->npk", rows, planes)
        # The signs of five projections, then the value of the sixth.
        return pd.Series(list(((at[..., :5] > 0) @ (1 << np.arange(5))) * 1000.0 + at[..., 5]))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BESIDE):
                # The last window is a full one too; a vector can lie in it once for each projection.
                start = min(start, max(0, len(batch) - BESIDE))
                part = batch.iloc[start : start + BESIDE].drop_duplicates("id")
                ids, rows = part["id"].to_numpy(), unit_rows(part["vector"])
                scores = rows @ rows.T
                np.fill_diagonal(scores, -2)
                best = np.argsort(-scores, axis=1)[:, : min(NEIGHBOURS, len(ids) - 1)]
                yield pd.DataFrame({
                    "id": np.repeat(ids, best.shape[1]), "near": ids[best].ravel(),
                    "score": np.take_along_axis(scores, best, axis=1).ravel(),
                })

    spread = nodes.select("id", "vector", F.posexplode(places("vector")).alias("projection", "place"))
    order = ["projection", "place", "id"]
    # Ranges are cut by a sample, so they are made twice as long as a window at least.
    most = nodes.count() * PROJECTIONS // (2 * BESIDE)
    parts = max(1, min(most, int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return spread.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(compare, EDGE)


def _packed(nodes: DataFrame) -> DataFrame:
    """Rows (id, packed) with the vectors at length 1 in half precision."""

    @F.pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in unit_rows(vectors).astype(np.float16)])

    return nodes.select("id", packed("vector").alias("packed"))


def _introduce(packed: DataFrame, edges: DataFrame) -> DataFrame:
    """Compare the neighbours of each vector with each other; give what betters someone's list."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("members")
            ends = groups.offsets.to_numpy() - groups.offsets[0].as_py()
            members = groups.flatten()
            ids, least = members.field("near").to_numpy(), members.field("least").to_numpy()
            if not len(ids):
                continue
            rows = np.frombuffer(b"".join(members.field("packed").to_pylist()), np.float16).reshape(len(ids), -1).astype(np.float32)
            found = []
            for start, end in zip(ends[:-1], ends[1:], strict=True):
                own = rows[start:end]
                scores = own @ own.T
                np.fill_diagonal(scores, -2)
                i, j = np.nonzero(scores > least[start:end, None])
                found.append((ids[start + i], ids[start + j], scores[i, j]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["id", "near", "score"])

    least = edges.groupBy("id").agg(F.min("score").alias("least"))
    known = packed.join(least, "id").select(F.col("id").alias("near"), "least", "packed")
    both = _both_ways(edges).join(known, "near")
    groups = both.groupBy("id").agg(F.collect_list(F.struct("near", "least", "packed")).alias("members"))
    return groups.select("members").mapInArrow(compare, EDGE)


def _both_ways(edges: DataFrame) -> DataFrame:
    back = _best(edges, "near", "id", NEIGHBOURS).select(F.col("near").alias("id"), F.col("id").alias("near"))
    # Dealt by neighbour, as the vectors of the neighbours are joined next.
    return edges.select("id", "near").union(back).repartition("near").distinct()


def build_graph(nodes: DataFrame) -> DataFrame:
    """Rows (id, near) of a neighbour graph over (id, vector), both ways."""
    edges = _best(_first_edges(nodes), "id", "near", NEIGHBOURS).checkpoint()
    packed = _packed(nodes).checkpoint()
    while True:
        old = edges.select("id", "near", "score", F.lit(True).alias("old"))
        met = _introduce(packed, edges).select("id", "near", "score", F.lit(False).alias("old"))
        edges = _best(old.union(met), "id", "near", NEIGHBOURS, F.max("old").alias("old")).checkpoint()
        new, every = edges.agg(F.count_if(~F.col("old")), F.count("*")).first()
        if new <= FEW_NEW * every:
            return _both_ways(edges)


def _walk(graph: DataFrame, nodes: DataFrame, queries: pd.DataFrame) -> DataFrame:
    """The nearest finds (query, id, score) of a block of queries (query, node, vector)."""
    spark = nodes.sparkSession
    rows = unit_rows(queries["vector"])
    shared = spark.sparkContext.broadcast((queries["query"].to_numpy(), rows))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors = shared.value
        order = np.argsort(ids)
        for batch in batches:
            asking = batch["queries"].to_numpy()
            which = order[np.searchsorted(ids[order], np.concatenate(asking))]
            at = np.repeat(np.arange(len(batch)), [len(a) for a in asking])
            own = unit_rows(batch["vector"])
            scores = np.concatenate([
                np.einsum("nd,nd->n", own[at[i : i + 50_000]], vectors[which[i : i + 50_000]]) for i in range(0, len(at), 50_000)
            ])
            yield pd.DataFrame({"query": ids[which], "id": batch["id"].to_numpy()[at], "score": scores})

    start = spark.createDataFrame(queries[["query", "node"]])
    front = start.withColumnRenamed("node", "id")
    finds = None
    while finds is None or not front.isEmpty():
        beside = front.join(graph, "id").select("query", F.col("near").alias("id"))
        asked = (beside.union(front) if finds is None else beside).groupBy("id").agg(F.collect_set("query").alias("queries"))
        new = asked.join(nodes, "id").mapInPandas(score, "query bigint, id bigint, score float").withColumn("opened", F.lit(False))
        every = new if finds is None else finds.union(new)
        once = every.repartition("query").groupBy("query", "id").agg(F.max("score").alias("score"), F.max("opened").alias("opened"))
        along = W.partitionBy("query").orderBy(F.desc("score"), "id")
        kept = once.withColumn("rank", F.row_number().over(along)).filter(F.col("rank") <= BEAM)
        closed = F.count(F.when(~F.col("opened"), 1)).over(along)
        kept = kept.withColumn("turn", ~F.col("opened") & (closed <= OPENED)).checkpoint()
        front = kept.filter("turn").select("query", "id")
        finds = kept.select("query", "id", "score", (F.col("opened") | F.col("turn")).alias("opened"))
    return finds


def nearest_neighbours(vectors: DataFrame, every: int, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, id, score): the ``k`` nearest found for each id divisible by ``every``.

    ``score`` is the cosine in double precision; ties go to the smaller id.
    Vectors that are null, zero or hold a null or non-finite number take no
    part.  All vectors need the same length and ids should be unique.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ship_library(spark)
    rows = usable(vectors, id_col, vector_col)
    hashed = rows.withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")})
    # Of equal vectors no query can return more than the first k and one for itself.
    copy = F.row_number().over(W.partitionBy("h1", "h2").orderBy("id"))
    members = hashed.withColumn("copy", copy).filter(F.col("copy") <= k + 1).checkpoint()
    first = members.filter("copy = 1")
    nodes = first.select("id", "vector")
    members = members.join(first.select("h1", "h2", F.col("id").alias("node")), ["h1", "h2"]).select("node", "id", "vector")
    asking = hashed.filter(F.col("id") % every == 0).join(first.select("h1", "h2", F.col("id").alias("node")), ["h1", "h2"])
    asking = asking.select(F.col("id").alias("query"), "node", "vector").checkpoint()
    graph = build_graph(nodes).checkpoint()

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.stack(v.to_numpy()).astype(np.float64) for v in (a, b))
        return pd.Series(np.einsum("nd,nd->n", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)))

    blocks = -(-asking.count() // QUERY_BLOCK)
    answers = spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    for block in range(blocks):
        own = asking.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        finds = _best(_walk(graph, nodes, own.toPandas()), "query", "id", 4 * k + 1).select("query", F.col("id").alias("node"))
        exact = (
            finds.join(members, "node").filter(F.col("id") != F.col("query"))
            .join(own.select("query", F.col("vector").alias("asked")), "query")
            .select("query", "id", cosine("asked", "vector").alias("score"))
        )
        rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "id"))
        top = exact.withColumn("rank", rank).filter(F.col("rank") <= k)
        answers = answers.union(top.select("query", "rank", "id", "score").checkpoint())
    return answers
