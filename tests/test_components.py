"""Connected groups: hand-made graphs, a long shuffled chain and a large star."""

import random

from marketlens.operators.components import connected_components


def groups(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_small_graph_with_nulls_and_self_links(spark):
    got = groups(spark, [(3, 2), (2, 7), (2, 3), (9, 9), (None, 4), (10, 11)])
    assert got == {2: 2, 3: 2, 7: 2, 10: 10, 11: 10}


def test_no_links(spark):
    assert groups(spark, []) == {}


def test_shuffled_chain_and_star(spark):
    ids = list(range(1, 3001))
    random.Random(5).shuffle(ids)
    chain = list(zip(ids, ids[1:]))
    star = [(5000 + i, 9999) for i in range(2000)]
    got = groups(spark, chain + star)
    assert {got[i] for i in ids} == {1}
    assert {v for k, v in got.items() if k >= 5000} == {5000}
