"""Connected components against a plain union of sets."""

import random

import pytest

from mailyard.llm.components import smallest_reachable


def plain_labels(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return sorted((x, root(x)) for x in parent if root(x) != x)


def random_links():
    rng = random.Random(1)
    return [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]


@pytest.mark.parametrize("links", [[], [(5, 5), (None, 3), (2, 1), (1, 2)], [(k, k + 1) for k in range(60)], random_links()], ids=["empty", "odd", "chain", "random"])
def test_labels_are_the_smallest_ids_in_reach(spark, links):
    got = smallest_reachable(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(tuple(r) for r in got) == plain_labels(links)
