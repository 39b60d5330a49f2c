"""Single-linkage clustering: a distributed minimum spanning tree and its merge order.

The single-linkage merge table is Kruskal's algorithm run on the Euclidean
minimum spanning tree. The tree is found by Borůvka rounds: each component
takes the shortest edge to a point in another one (ties by the point ids, so
no cycle can form), and components are merged by pointer jumping over the
small table of chosen edges. Components at least halve each round, so there
are at most log2(N) rounds; the point table is checkpointed each round.

Equal points are joined to the first of them beforehand. In a tree of boxes,
a point looks for other components in its own leaf first, and then only in
leaves that are closer than the shortest edge known for its component and
aren't wholly part of it, so a round's work grows with the points and not
with their pairs.

The merge table itself is sequential by definition (each merge depends on
the ones before), so the N - 1 tree edges, sorted, are replayed by a
union-find in one task. That step holds three numbers per edge and is
refused above ``MAX_MERGE_EDGES``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tessera.operators import boxes
from tessera.operators.metric_index import SLICE
from tessera.session import cut_lineage

MAX_MERGE_EDGES = 50_000_000


def _resolve(parent: DataFrame) -> DataFrame:
    """Pointer jumping on ``(comp, parent)`` until every component points at its root."""
    while True:
        hop = (parent.alias("a").join(parent.alias("b"), F.col("a.parent") == F.col("b.comp"))
               .select(F.col("a.comp").alias("comp"), F.col("b.parent").alias("parent")))
        hop = cut_lineage(hop)
        if hop.where(F.col("parent") != F.col("comp")).join(
                hop.select(F.col("comp").alias("parent"), F.col("parent").alias("pp")), "parent"
        ).where(F.col("pp") != F.col("parent")).limit(1).count() == 0:
            return hop
        parent = hop


def _far_bounds(leaves: list[Row], dims: int) -> list[tuple[int, float]]:
    """(comp, distance): for components that have a leaf to themselves, how far at most another component is, by one point of each leaf."""
    comp, alone = np.array([r["one"]["comp"] for r in leaves]), np.array([r["low"] == r["high"] for r in leaves])
    x = np.array([r["one"]["v"] for r in leaves]).reshape(-1, dims)
    bounds: dict[int, float] = {}
    for k in np.flatnonzero(alone):
        others = x[comp != comp[k]]
        if len(others):
            bounds[int(comp[k])] = min(bounds.get(int(comp[k]), np.inf), float(np.sqrt(((others - x[k]) ** 2).sum(1).min())))
    return list(bounds.items())


def _shortest_edges(state: DataFrame, tree: boxes.Tree, leaves: list[Row]) -> DataFrame:
    """(qid, qc, rid, rc, d2) with the shortest edge of every component of ``state`` (id, comp, v, leaf) to another one."""
    spark = state.sparkSession
    rows = state.select("id", "v", "leaf", F.col("comp").alias("part"))
    home = cut_lineage(boxes.search(rows.withColumn("reach", F.lit(float("inf"))), rows, tree.metric, 1), "home")
    known = home.groupBy("part").agg(F.min(F.col("near")[0]["distance"]).alias("known"))
    far = spark.createDataFrame(_far_bounds(leaves, tree.low.shape[1]), "part long, far double")
    whole = np.full(len(tree.count), -1)  # the place of the component that has this leaf to itself
    comps = np.array([r["low"] for r in leaves])
    for at, r in enumerate(leaves):
        if r["low"] == r["high"]:
            whole[r["leaf"]] = at

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, len(b), SLICE)):
            row, leaf = tree.close(boxes.matrix(batch["v"]), batch["reach"].to_numpy())
            own = (whole[leaf] >= 0) & (comps[whole[leaf]] == batch["part"].to_numpy()[row])
            other = ~own & (leaf != batch["leaf"].to_numpy()[row])
            sent = batch.take(pa.array(row[other]))
            yield pa.RecordBatch.from_arrays([sent["id"], sent["v"], pa.array(leaf[other]), sent["part"], sent["reach"]],
                                             names=["id", "v", "leaf", "part", "reach"])

    bounded = rows.join(known, "part", "left").join(F.broadcast(far), "part", "left").select(
        "id", "v", "leaf", "part", F.least("known", "far").alias("reach")).sortWithinPartitions("leaf")
    sent = bounded.mapInArrow(visit, "id long, v array<double>, leaf long, part long, reach double")
    found = home.unionByName(boxes.search(sent, rows, tree.metric, 1)).select("id", "part", F.col("near")[0].alias("r"))
    order = F.struct("r.key", F.least("id", "r.rid"), F.greatest("id", "r.rid"))
    best = found.groupBy("part").agg(F.min_by(F.struct("id", "r"), order).alias("e")).select(
        F.col("e.id").alias("qid"), F.col("part").alias("qc"), F.col("e.r.rid").alias("rid"), F.col("e.r.key").alias("d2"))
    return best.join(state.select(F.col("id").alias("rid"), F.col("comp").alias("rc")), "rid")


def minimum_spanning_tree(points: DataFrame, max_rounds: int = 64, leaf_rows: int = boxes.LEAF_ROWS) -> DataFrame:
    """``(u, v, distance)``: Euclidean minimum spanning forest of ``points`` (``id long, v array<double>``)."""
    points = cut_lineage(points.select("id", "v"), "points")
    firsts = cut_lineage(points.groupBy("v").agg(F.min("id").alias("id")), "firsts")
    edges = points.join(firsts.withColumnRenamed("id", "u"), "v").where("id != u").select(
        "u", F.col("id").alias("v"), F.lit(0.0).alias("distance"))
    if firsts.isEmpty():
        return edges
    dealt, tree = boxes.build(firsts, leaf_rows=leaf_rows)
    state = dealt.withColumn("comp", F.col("id"))
    for _ in range(max_rounds):
        leaves = state.groupBy("leaf").agg(F.min("comp").alias("low"), F.max("comp").alias("high"),
                                           F.min_by(F.struct("comp", "v"), "id").alias("one")).collect()
        if len({c for r in leaves for c in (r["low"], r["high"])}) < 2:
            break
        best = _shortest_edges(state, tree, leaves).select(F.col("qc").alias("comp"), "qid", "rid", "rc", "d2")
        best = cut_lineage(best)
        chosen = best.select(F.least("qid", "rid").alias("u"), F.greatest("qid", "rid").alias("v"),
                             F.sqrt("d2").alias("distance")).distinct()
        edges = cut_lineage(edges.unionByName(chosen))
        # Each component points at the component across its chosen edge; of a mutual pair the
        # smaller id becomes the root, which leaves a forest of rooted trees.
        ptr = best.select("comp", F.col("rc").alias("to"))
        back = ptr.select(F.col("comp").alias("to"), F.col("to").alias("back"))
        parent = (ptr.join(back, "to", "left")
                  .select("comp", F.when((F.col("back") == F.col("comp")) & (F.col("comp") < F.col("to")), F.col("comp"))
                          .otherwise(F.col("to")).alias("parent")))
        root = _resolve(cut_lineage(parent))
        state = cut_lineage(state.join(root, "comp", "left")
                            .select("id", F.coalesce("parent", "comp").alias("comp"), "v", "leaf"))
    return edges


def merge_table(edges: DataFrame, n_points: int, cut_clusters: int | None = None):
    """Kruskal replay of the sorted tree edges: ``(step, left_id, right_id, distance, size)``.

    With ``cut_clusters`` = t it also returns ``(id, root)`` for the clusters
    after the first N - t merges (root = smallest id of the cluster).
    """
    m = edges.count()
    if m > MAX_MERGE_EDGES:
        raise ValueError(f"{m} tree edges exceed the merge-table limit of {MAX_MERGE_EDGES}")
    stop = None if cut_clusters is None else max(n_points - cut_clusters, 0)

    def run(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        e = pd.concat(frames, ignore_index=True).sort_values(["distance", "u", "v"], kind="mergesort")
        parent: dict = {}
        low: dict = {}
        size: dict = {}

        def find(a):
            root = a
            while parent.get(root, root) != root:
                root = parent[root]
            while parent.get(a, a) != root:
                parent[a], a = root, parent[a]
            return root

        out = []
        for step, (u, v, dist) in enumerate(zip(e["u"].to_numpy(), e["v"].to_numpy(), e["distance"].to_numpy()), 1):
            ru, rv = find(u), find(v)
            lu, lv = low.get(ru, ru), low.get(rv, rv)
            su, sv = size.get(ru, 1), size.get(rv, 1)
            parent[rv] = ru
            low[ru] = min(lu, lv)
            size[ru] = su + sv
            out.append(("merge", step, min(lu, lv), max(lu, lv), float(dist), su + sv))
            if stop is not None and step == stop:
                for node in list(parent) + list(low):
                    r = find(node)
                    out.append(("cut", 0, int(node), int(low.get(r, r)), 0.0, 0))
        yield pd.DataFrame(out, columns=["kind", "step", "a", "b", "distance", "size"])

    # The replay is one sequential task over the bounded edge list.
    rows = edges.coalesce(1).mapInPandas(run, "kind string, step long, a long, b long, distance double, size long")
    rows = cut_lineage(rows)
    merges = rows.where(F.col("kind") == "merge").select("step", F.col("a").alias("left_id"),
                                                        F.col("b").alias("right_id"), "distance", "size")
    cut = rows.where(F.col("kind") == "cut").select(F.col("a").alias("id"), F.col("b").alias("root")).distinct()
    return merges, cut
