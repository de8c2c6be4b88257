"""Groups of linked items, against a plain search through the links."""

import glob
import random
import time

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import components
from ledgerlens.llm.common import pin


@pytest.mark.parametrize("in_one_task", [50_000, 100, 0])
def test_groups_match_a_plain_search(spark, monkeypatch, in_one_task):
    monkeypatch.setattr(components, "BROADCAST_ROWS", in_one_task)
    random.seed(5)
    links = [(random.randrange(900), random.randrange(900)) for _ in range(400)]
    links += [(n, n + 1) for n in range(1000, 1060)] + [(2000, n) for n in range(2001, 2100)] + links[:50]
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected, seen = set(), set()
    for start in near:
        if start not in seen:
            group, todo = set(), [start]
            while todo:
                item = todo.pop()
                if item not in group:
                    group.add(item)
                    todo += near[item]
            seen |= group
            expected.add(frozenset(group))
    found = {}
    for row in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        assert row.item not in found.get(row.root, ())
        found.setdefault(row.root, set()).add(row.item)
    assert {frozenset(group) for group in found.values()} == expected
    assert all(root in group for root, group in found.items())


def test_no_links_give_no_groups(spark):
    assert components.connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).isEmpty()


def test_stored_rows_leave_no_shuffled_data(spark):
    def shuffled() -> set[str]:
        return set(glob.glob(f"{spark.conf.get('spark.local.dir')}/**/shuffle_*.data", recursive=True))

    before = shuffled()
    stored = pin(spark.range(10_000).groupBy(F.col("id") % 1000).count())
    limit = time.monotonic() + 10  # Spark deletes in the background
    while shuffled() - before and time.monotonic() < limit:
        time.sleep(0.1)
    assert not shuffled() - before and stored.count() == 1000
