"""Frequent itemsets and association rules with multi-item consequents.

Itemsets come from Spark's parallel FP-growth. Rules are derived from the
itemset table by listing, for every frequent set S, each non-empty proper
subset X as an antecedent (a higher-order function over a bit mask, one row
per split) and joining X back to the itemset table for its count. Every
subset of a frequent set is frequent, so the join always finds it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

# Largest frequent set whose splits are listed (2^k - 2 rules per set).
MAX_RULE_SET_SIZE = 20


def frequent_itemsets(transactions: DataFrame, items: str, min_support: float) -> DataFrame:
    """``(items, size, count, support)`` for every non-empty set with support >= min_support.

    ``transactions`` must hold each item once per row; empty rows count in N.
    FP-growth turns the support into a count threshold by rounding up, which
    floating point can push one too high, so it is given a slightly lower
    support and the exact threshold is applied afterwards.
    """
    n = transactions.count()
    if n == 0:
        return transactions.sparkSession.createDataFrame([], "items array<int>, size int, count long, support double")
    min_count = max(1, math.ceil(min_support * n - 1e-9))
    fp = FPGrowth(itemsCol=items, minSupport=max(min_count - 0.5, 0.5) / n, minConfidence=1.0)
    model = fp.fit(transactions.select(items))
    freq = model.freqItemsets.where(F.col("freq") >= min_count)
    return freq.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("long").alias("count"), (F.col("freq") / F.lit(n)).alias("support"))


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """``(antecedent, consequent, support, confidence)`` for every split of every frequent set."""
    big = itemsets.where(F.col("size") >= 2)
    too_big = big.where(F.col("size") > MAX_RULE_SET_SIZE).limit(1).count()
    if too_big:
        raise ValueError(f"a frequent set has more than {MAX_RULE_SET_SIZE} items; raise min_support")
    masks = F.expr("sequence(1, shiftleft(1, size) - 2)")
    splits = big.select("items", "count", "support", F.explode(masks).alias("_m"))
    pick = F.expr("filter(items, (x, i) -> ((_m >> i) & 1) = 1)")
    rest = F.expr("filter(items, (x, i) -> ((_m >> i) & 1) = 0)")
    rules = splits.select(pick.alias("antecedent"), rest.alias("consequent"), "count", "support")
    lhs = itemsets.select(F.col("items").alias("antecedent"), F.col("count").alias("_xc"))
    return (rules.join(lhs, "antecedent")
            .select("antecedent", "consequent", "support", (F.col("count") / F.col("_xc")).alias("confidence"))
            .where(F.col("confidence") >= F.lit(min_confidence) - F.lit(1e-12)))


def contained_sets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """(basket_id, items) for every set of ``itemsets`` that a basket (basket_id, items) holds.

    The sets form a prefix tree: with a set, all that it begins with are listed too. A basket follows its branches, one item
    further at each step, so it never meets a set whose beginning it doesn't hold.
    """
    tree = cut_lineage(itemsets.select(F.expr("slice(items, 1, size(items) - 1)").alias("start"), F.element_at("items", -1).alias("item"),
                                       "items"), "itemsets")
    longest = tree.agg(F.max(F.size("items"))).first()[0] or 0
    reached = baskets.select("basket_id", F.array_sort("items").alias("left"), F.array().cast(tree.schema["items"].dataType).alias("start"))
    found = []
    for _ in range(longest):
        steps = reached.select("basket_id", "start", "left", F.posexplode("left").alias("at", "item"))
        reached = cut_lineage(steps.join(tree, ["start", "item"]).select(
            "basket_id", F.expr("slice(left, at + 2, size(left))").alias("left"), F.col("items").alias("start")), "contained")
        found.append(reached.select("basket_id", F.col("start").alias("items")))
    empty = reached.select("basket_id", F.col("start").alias("items")).where("false")
    return reduce(DataFrame.unionByName, found, empty)
