"""Row order and feature drift, against plain Python."""

import math
import random
from collections import Counter

import pytest
from pitlane.operators.row_order import numbered, order_differences, require_same_order


def test_numbers_follow_the_order_over_all_partitions(spark):
    ids = [f"LD{k % 700:05d}" for k in range(2000)]
    rows = numbered(spark.createDataFrame([(i,) for i in ids], "lead_id string").repartition(7), "lead_id").collect()
    assert sorted(r.position for r in rows) == list(range(1, 2001))
    assert [r.lead_id for r in sorted(rows, key=lambda r: r.position)] == sorted(ids)


def test_a_missing_row_shifts_the_later_ones(spark):
    frame = lambda ids: spark.createDataFrame(list(enumerate(ids, 1)), "position bigint, lead_id string")
    expected, submitted = frame(["a", "b", "c", "d"]), frame(["a", "c", "d"])
    found = order_differences(expected, submitted).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(2, "b", "c"), (3, "c", "d"), (4, "d", None)]
    require_same_order(expected, expected)
    with pytest.raises(ValueError, match="row 2"):
        require_same_order(expected, submitted)


def plain_psi(old, new):
    missing = lambda v: v is None or math.isnan(v)
    known = sorted(v for v in old if not missing(v))
    edges = {known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)} if known else set()
    place = lambda v: -1 if missing(v) else sum(e < v for e in edges)
    a, b = Counter(map(place, old)), Counter(map(place, new))
    share = lambda c, k, n: (c[k] + 0.5) / (n + 1)
    pairs = [(share(b, k, len(new)), share(a, k, len(old))) for k in a | b]
    return sum((p - q) * math.log(p / q) for p, q in pairs)
