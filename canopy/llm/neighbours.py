"""Near-duplicate embeddings: a neighbour graph refined by NN-descent.

Every vector keeps a list of its closest neighbours. The first lists come from
small groups that random hyperplanes cut out of the space. In each round the
neighbours of a vector, and those that have it as a neighbour, are compared with
each other, since neighbours of neighbours are likely neighbours; what improves a
list enters it. A list that holds nothing but links is saturated and may grow.
Each round also cuts the space anew, as a lone pair has no neighbours to meet by.

There are as many rounds as a lone pair needs to share a group. An audit, which
compares a fixed number of vectors with all others, then has to find nearly all
links of the average vector in the graph, in small groups as in large ones; if
not, the rounds go on, and in the end the search fails. Links, with those that
only the audit found, connect vectors to components, and within a component every
pair is checked exactly, so that lists of bounded length lose no link of a crowded
place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.graph import components
from canopy.session import checkpointed
from canopy.sources.tables import read_table

LINK = "a long, b long, cosine double"


@dataclass(frozen=True)
class Search:
    """What counts as a link, and how hard to look for links."""

    cosine: float = 0.9
    neighbours: int = 6          # length of a list at first
    most_neighbours: int = 48    # and of a saturated one at most
    partitions: int = 5          # of the space by random hyperplanes, in each round
    group: int = 100             # vectors of such a group, about
    audited: int = 1000          # vectors whose links are counted exactly
    recall: float = 0.98         # share of the links of a vector, on average, that ends the search
    rounds: int = 8              # beyond those expected to do, before the search fails


def packed(vector: Column, size: int) -> Column:
    """Vectors of ``size`` finite numbers, not all zero, as bytes of doubles of length one; null for all others."""

    @F.pandas_udf("binary")
    def unit(vectors: pd.Series) -> pd.Series:
        out = []
        for v in vectors:
            v = np.array([] if v is None else v, np.float64)
            top = np.abs(v).max() if len(v) == size else 0.0
            usable = np.isfinite(top) and top > 0
            out.append((v / top / np.linalg.norm(v / top)).tobytes() if usable else None)
        return pd.Series(out, dtype=object)

    return unit(vector)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def links_table(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "cosine": pa.array(cosine, pa.float64())})


def planes_per_partition(count: int, search: Search) -> int:
    return max(1, int(np.log2(max(2, count / search.group))))


def expected_rounds(count: int, search: Search) -> int:
    """Rounds in which a pair of the least cosine shares a group with a chance of ``recall``."""
    shared = (1 - np.arccos(search.cosine) / np.pi) ** planes_per_partition(count, search)
    partitions = np.log(max(1 - search.recall, 1e-9)) / np.log(max(1 - shared, 1e-9))
    return max(1, int(np.ceil(partitions / search.partitions)))


def grouped_lists(nodes: DataFrame, count: int, size: int, search: Search, turn: int) -> DataFrame:
    """Links to the closest members of each group that random hyperplanes, others in each turn, cut out."""
    depth = planes_per_partition(count, search)

    @F.pandas_udf("array<long>")
    def sides(vectors: pd.Series) -> pd.Series:
        planes = np.random.default_rng(11 + turn).normal(size=(size, search.partitions * depth))
        above = (np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1) @ planes > 0).reshape(len(vectors), -1, depth)
        return pd.Series(list((above * 2 ** np.arange(depth)).sum(axis=2)), dtype=object)

    def closest(table: pa.Table) -> pa.Table:
        node, x = table["node"].to_numpy(), matrix(table["vector"])
        cosine = x @ x.T
        np.fill_diagonal(cosine, -2)
        best = np.argsort(-cosine, axis=1)[:, :min(search.neighbours, len(node) - 1)]
        row = np.repeat(np.arange(len(node)), best.shape[1])
        return links_table(node[row], node[best.ravel()], cosine[row, best.ravel()])

    placed = nodes.select("node", "vector", F.posexplode(sides("vector")).alias("cut", "side"))
    crowded = placed.groupBy("cut", "side").agg(F.ceil(F.count(F.lit(1)) / (4 * search.group)).alias("parts"))
    return (placed.join(crowded, ["cut", "side"]).withColumn("part", F.pmod(F.xxhash64("node", "cut", F.lit(turn)), "parts"))
            .groupBy("cut", "side", "part").applyInArrow(closest, LINK))


def shortened(links: DataFrame, search: Search) -> DataFrame:
    """The best links of each vector: more than the usual number only while all of them count."""
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    ranked = links.distinct().withColumn("place", place).where(F.col("place") <= search.most_neighbours)
    return ranked.where((F.col("place") <= search.neighbours) | (F.col("cosine") >= search.cosine)).drop("place")


def refined(lists: DataFrame, nodes: DataFrame, search: Search) -> DataFrame:
    """Links between neighbours of one vector that improve the list of either."""
    by_hash = Window.partitionBy("b").orderBy(F.xxhash64("a"), "a")
    backwards = lists.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= search.neighbours).select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = lists.withColumn("n", F.row_number().over(Window.partitionBy("a").orderBy(F.xxhash64("b"), "b"))).where(
        F.col("n") <= 2 * search.neighbours).select("a", "b")
    worst = lists.groupBy("a").agg(F.when(F.count(F.lit(1)) >= search.neighbours, F.least(F.min("cosine"), F.lit(search.cosine))).otherwise(-1.0).alias("worst"))
    around = near.unionAll(backwards).distinct().join(nodes.join(worst, F.col("node") == F.col("a"), "left").select("node", "vector", "worst"),
                                                      F.col("b") == F.col("node"))
    groups = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by([("a", "ascending"), ("b", "ascending")])
        centre, node, x = table["a"].to_numpy(), table["b"].to_numpy(), matrix(table["vector"])
        worst = table["worst"].fill_null(-1.0).to_numpy()
        bounds = np.append(np.flatnonzero(np.append(True, centre[1:] != centre[:-1])), len(centre))
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for i, j in zip(bounds[:-1], bounds[1:], strict=True):
            cosine = x[i:j] @ x[i:j].T
            np.fill_diagonal(cosine, -2)
            a, b = np.nonzero(cosine > worst[i:j, None])
            out.append((node[i + a], node[i + b], cosine[a, b]))
        a, b, cosine = map(np.concatenate, zip(*out, strict=True))
        _, first = np.unique(np.stack([a, b]), axis=1, return_index=True)
        return links_table(a[first], b[first], cosine[first])

    return (around.select(F.pmod(F.xxhash64("a"), F.lit(groups)).alias("task"), "a", "b", "vector", "worst")
            .groupBy("task").applyInArrow(compared, LINK))


def audit(nodes: DataFrame, search: Search) -> DataFrame:
    """All links of a fixed number of vectors, each compared with every other."""
    chosen = nodes.orderBy(F.xxhash64("node"), "node").limit(search.audited).collect()
    names, queries = np.array([r.node for r in chosen], np.int64), np.frombuffer(b"".join(r.vector for r in chosen), np.float64)
    shared = nodes.sparkSession.sparkContext.broadcast((names, queries.reshape(len(names), -1)))

    def against(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, x = shared.value
        for batch in batches:
            node, y = batch["node"].to_numpy(), matrix(batch["vector"])
            for k in range(0, len(node), 2000):
                cosine = x @ y[k:k + 2000].T
                a, b = np.nonzero((cosine >= search.cosine) & (own[:, None] != node[None, k:k + 2000]))
                yield from links_table(own[a], node[k + b], cosine[a, b]).to_batches()

    return nodes.select("node", "vector").mapInArrow(against, LINK)


def missed_links(truth: DataFrame, lists: DataFrame, search: Search) -> tuple[DataFrame, float]:
    """Audited links between vectors that the lists do not connect, and the recall of the audited vectors.

    Recall is the share of its links that the average vector has, in small or in
    large groups, whichever is less; many links of a large group make up for none
    elsewhere.
    """
    reached = components(lists.where(F.col("cosine") >= search.cosine).select("a", "b"))
    checked = truth.join(reached.toDF("a", "ca"), "a", "left").join(reached.toDF("b", "cb"), "b", "left").select(
        "a", "b", F.coalesce(F.col("ca") == F.col("cb"), F.lit(False)).alias("found"))
    of_each = checked.groupBy("a").agg(F.avg(F.col("found").cast("int")).alias("share"), F.count(F.lit(1)).alias("links"))
    recall = of_each.groupBy(F.col("links") > search.neighbours).agg(F.avg("share").alias("share")).agg(F.min("share")).first()[0]
    return checked.where(~F.col("found")).select("a", "b"), 1.0 if recall is None else recall


def counted_links(members: DataFrame, search: Search) -> DataFrame:
    """(node, links): exact number of vectors linked to each, looked for within its component.

    ``members`` has component, node, vector and copies. A component is cut into
    parts, and each pair of parts is one piece of work.
    """
    part = 2000
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    placed = members.join(sizes, "component").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    groups = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    task = F.when(F.col("parts") > 1, F.xxhash64("component", "low", "high")).otherwise(F.pmod(F.xxhash64("component"), F.lit(groups)))

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("low", "ascending"), ("high", "ascending")])
        key = np.stack([table[c].to_numpy() for c in ("component", "low", "high")])
        node, copies, x = table["node"].to_numpy(), table["copies"].to_numpy(), matrix(table["vector"])
        side, links = table["own"].to_numpy(), np.zeros(len(table), np.int64)
        bounds = np.append(np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))), len(node))
        for i, j in zip(bounds[:-1], bounds[1:], strict=True):
            linked = x[i:j] @ x[i:j].T >= search.cosine
            np.fill_diagonal(linked, False)
            if key[1, i] != key[2, i]:      # pairs within a part are counted where both parts are the same
                linked &= side[i:j, None] != side[None, i:j]
            links[i:j] = linked @ copies[i:j]
        return pa.table({"node": node, "links": links})

    return (placed.select(task.alias("task"), "component", "low", "high", "own", "node", "copies", "vector")
            .groupBy("task").applyInArrow(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links")))


def near_vectors(vectors: DataFrame, search: Search = Search()) -> DataFrame:
    """Per vector: vec_id, n_links, component_id (least id reachable by links) and kept (the two ids agree).

    Vectors that are null, zero, of another length than most, or hold null or
    non-finite numbers are linked with nothing. Equal vectors are searched for
    once and counted each. An empty table gives no rows.
    """
    given = vectors.select(F.col("vec_id").cast("long"), "embedding")
    size = given.agg(F.mode(F.size("embedding"))).first()[0] or 0
    given = checkpointed(given.select("vec_id", packed("embedding", size).alias("vector")))
    nodes = checkpointed(given.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    count = nodes.count()
    lists = given.sparkSession.createDataFrame([], LINK)
    if count > 1:
        truth, enough = checkpointed(audit(nodes, search)), expected_rounds(count, search)
        lists = checkpointed(shortened(grouped_lists(nodes, count, size, search, 0), search))
        for turn in range(1, enough + search.rounds + 1):
            found = refined(lists, nodes, search)
            if turn > 1:
                found = found.unionAll(grouped_lists(nodes, count, size, search, turn - 1))
            lists = checkpointed(shortened(lists.unionAll(found), search))
            if turn >= enough:
                missed, recall = missed_links(truth, lists, search)
                if recall >= search.recall:
                    break
        else:
            raise RuntimeError(f"after {turn} rounds the search holds {recall:.1%} of the links of audited vectors, not {search.recall:.1%}")
    links = lists.where(F.col("cosine") >= search.cosine).select("a", "b")
    if count > 1:
        links = links.unionAll(missed)
    reached = components(links).withColumnRenamed("node", "member")
    members = nodes.join(reached, F.col("node") == F.col("member")).select("component", "node", "vector", "copies")
    links_of = counted_links(members, search)
    classes = nodes.join(reached, F.col("node") == F.col("member"), "left").drop("member").join(links_of, "node", "left")
    out = given.join(classes, "vector", "left")
    component = F.coalesce("component", "node", "vec_id")
    return out.select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"))
