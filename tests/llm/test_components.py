from __future__ import annotations

from brainframe.llm.components import connected_components


def test_chains_stars_loops_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1000, i) for i in range(1001, 1101)]
    links = [*chain, *star, *star, (5, 5), (8, 9), (9, 8)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = {}
    for node, root in found.items():
        groups.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [[8, 9], [*range(100, 161)], [*range(1000, 1101)]]


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(3, 3)], "a long, b long")).count() == 0
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
