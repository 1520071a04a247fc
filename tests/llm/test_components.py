"""Components of links, and their merging, against a plain union-find."""

import random

import pytest

from huddle.llm.components import link_components, merge_components


def _plain(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def _frame(spark, links):
    return spark.createDataFrame(links, "a long, b long")


def _dict(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.fixture
def links():
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(7, i) for i in range(2000, 2050)]
    return chain + star + [(b, a) for a, b in star[:9]] + [(rng.randrange(200), rng.randrange(200, 400)) for _ in range(150)]


def test_components_match_union_find(spark, links):
    assert _dict(link_components(_frame(spark, links))) == _plain(links)


def test_no_links_give_no_components(spark):
    assert _dict(link_components(_frame(spark, []))) == {}
    assert _dict(link_components(_frame(spark, [(3, 3)]))) == {}


def test_merging_equals_all_links_at_once(spark, links):
    groups = link_components(_frame(spark, links))
    more = [(1060, 7), (5000, 5001), (5001, 2003), (6000, 6001), (1003, 1004)]
    assert _dict(merge_components(groups, _frame(spark, more))) == _plain(links + more)
