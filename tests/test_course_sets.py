"""Which frequent sets a basket holds, and how the students fared who took them."""

import random

from oracle import assert_same

from tessera.operators import rules
from tessera.plans import baskets


def test_contained_sets_match_brute_force(spark, small):
    rng = random.Random(6)
    held = {i: sorted({min(rng.randrange(12), rng.randrange(12)) for _ in range(rng.randrange(8))}) for i in range(200)}
    df = spark.createDataFrame([*held.items()], "basket_id long, items array<int>").repartition(3)
    sets = rules.frequent_itemsets(df, "items", 0.05)
    expected = {(i, tuple(s["items"])) for i, items in held.items() for s in sets.collect() if set(s["items"]) <= set(items)}
    found = [(r["basket_id"], tuple(r["items"])) for r in rules.contained_sets(df, sets).collect()]
    assert len(found) == len(expected) > 300 and set(found) == expected
    assert rules.contained_sets(df, sets.where("false")).count() == 0


def test_course_set_outcomes_match_sql(spark, small):
    assert_same(baskets.course_set_outcomes(spark, small), baskets.COURSE_SET_OUTCOMES_SQL, small)
