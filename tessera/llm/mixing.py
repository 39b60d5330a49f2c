"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Among all ways to repeat or drop documents that meet it, entropy balancing takes the
one closest to using each document once: document rates exp(lambda * size), with one dual variable lambda per source. Newton
steps, one aggregate over all sources each, solve the convex dual. Documents with the same source and size have the same rate, so
the steps run over a table of counts by size, not over the documents. No document is taken more than ``MOST`` times.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.text import ordered_index
from tessera.session import cut_lineage
from tessera.sources.tables import table_path

WEIGHTS = (1.0, 2.0, 3.0)  # of the sources in code-point order, repeating
MOST = 3
SALTS = 32  # parts of a group of documents with the same source and size, so that no task ranks a large one alone


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """(place, source, source_size, target) per source of ``sizes`` (source, source_size).

    The sources share the sum of all sizes by weight. A target stops at ``most`` times its source's size; what is left over goes
    to the other sources by weight until no target is above.
    """
    placed = cut_lineage(ordered_index(sizes, [F.col("source").asc_nulls_last()], "place"), "sources")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    level, full = 0.0, -1
    while True:
        above = weight * F.lit(level) > most * F.col("source_size")
        row = placed.agg(F.sum("source_size").alias("total"), F.sum(F.when(above, most * F.col("source_size"))).alias("fixed"),
                         F.sum(F.when(~above, weight)).alias("free"), F.count_if(above).alias("full")).first()
        if row["full"] == full or not row["free"]:
            return placed.withColumn("target", F.when(above, (most * F.col("source_size")).cast("double"))
                                     .otherwise(weight * F.lit(level)))
        full, level = row["full"], (row["total"] - (row["fixed"] or 0)) / row["free"]


def balance(cells: DataFrame, most: int = MOST) -> DataFrame:
    """(place, tilt): the dual variable of each source, from ``cells`` (place, size, n, source_size, target).

    Newton steps kept inside a bracket run until every source is within half a word, or a billionth, of its target. Sources
    without words, or with a target of ``most`` times their size, have no finite solution and need none.
    """
    sized = cells.where((F.col("source_size") > 0) & (F.col("target") < (most - 1e-9) * F.col("source_size")))
    start = sized.groupBy("place", "source_size", "target").agg((F.sum(F.col("n") * F.col("size") * F.col("size"))
                                                                 / F.col("source_size")).alias("mean"))
    state = cut_lineage(start.select("place", "target", "mean", (F.log(F.col("target") / F.col("source_size")) / F.col("mean"))
                                     .alias("tilt"), F.lit(None).cast("double").alias("low"),
                                     F.lit(None).cast("double").alias("high"), F.lit(False).alias("done")), "tilts")
    step = 0
    while not state.where("NOT done").isEmpty():
        step += 1
        rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size")))
        words = F.col("n") * F.col("size") * rate
        sums = (sized.select("place", "size", "n").join(state, "place").groupBy("place", "target", "mean", "tilt", "low", "high")
                .agg((F.sum(words) - F.col("target")).alias("over"),
                     F.sum(F.when(rate < most, words * F.col("size")).otherwise(0.0)).alias("slope")))
        near = F.abs("over") <= F.greatest(F.lit(0.5), F.col("target") * 1e-9)
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") >= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.col("over") / F.nullif(F.col("slope"), F.lit(0.0))
        # Outside the bracket, and at every fourth step, halve it; beyond an open end, move on by the mean size's scale.
        halved = F.coalesce((low + high) / 2, F.when(low.isNull(), high - 2 / F.col("mean")).otherwise(low + 2 / F.col("mean")))
        inside = F.coalesce(newton > low, newton.isNotNull()) & F.coalesce(newton < high, F.lit(True))
        following = F.when(inside & F.lit(step % 4 != 0), newton).otherwise(halved)
        state = cut_lineage(sums.select("place", "target", "mean", F.when(near, F.col("tilt")).otherwise(following).alias("tilt"),
                                        low.alias("low"), high.alias("high"), near.alias("done")), "tilts")
    return state.select("place", "tilt")


def _copies(cells: pd.DataFrame) -> pd.DataFrame:
    """Round the copies of each group of equal documents, largest first, and carry the words left over to the next group."""
    cells = cells.sort_values(["size", "salt"], ascending=[False, True], kind="stable")
    copies, carry = np.zeros(len(cells), np.int64), 0.0
    for k, (size, n, rate) in enumerate(zip(cells["size"], cells["n"], cells["rate"], strict=True)):
        if size == 0:
            copies[k] = n
            continue
        wanted = n * size * rate + carry
        copies[k] = min(MOST * n, max(0, round(wanted / size)))
        carry = wanted - copies[k] * size
    return cells.assign(copies=copies).drop(columns=["place", "rate"])


def mix(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(row, size, source_size, target, copies) per row of ``docs``; ``row`` holds the columns in ``keep`` (all by default).

    ``size`` is the number of words between white space, ``copies`` how often the mix takes the document (0 to ``MOST``). Null
    texts and texts without words have size 0 and are taken once. A null source is a source of its own, the last. Rows that
    repeat a doc_id are documents of their own. Which of several equally sized documents are taken depends on their ids only.
    """
    group = ["name", "nameless", "size", "salt"]  # a null source differs from an empty one
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
                       F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("nameless"),
                       F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
                       F.struct(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).alias("turn"))
    counted = cut_lineage(rows.groupBy(*group).agg(F.count("*").alias("n")), "cells")
    sizes = counted.groupBy("name", "nameless").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes.withColumn("source", F.when(~F.col("nameless"), F.col("name"))))
    cells = cut_lineage(counted.join(targets, ["name", "nameless"]), "cells")
    tilts = balance(cells.groupBy("place", "size", "source_size", "target").agg(F.sum("n").alias("n")))
    rate = F.coalesce(F.least(F.lit(float(MOST)), F.exp(F.col("tilt") * F.col("size"))), F.lit(float(MOST)))
    # One source's groups: at most SALTS for each distinct size, however many documents there are.
    copies = (cells.join(tilts, "place", "left").select(*group, "place", "n", "source_size", "target", rate.alias("rate"))
              .groupBy("place").applyInPandas(_copies, "name string, nameless boolean, size long, salt long, n long,"
                                              " source_size long, target double, copies long"))
    turn = F.row_number().over(Window.partitionBy(*group).orderBy("turn"))
    extra = F.when(F.col("turn") <= F.col("copies") % F.col("n"), 1).otherwise(0)
    return (rows.withColumn("turn", turn).join(cut_lineage(copies, "copies"), group)
            .select("row", "size", "source_size", "target", (F.floor(F.col("copies") / F.col("n")) + extra).alias("copies")))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, with its columns unchanged."""
    taken = mix(docs).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each of ``documents`` the mix of all sources takes."""
    mixed = mix(spark.read.parquet(table_path(base, "documents")), ["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
