from collections import Counter

import numpy as np

from pitlane.llm import embedding_copies as ec


def cosine(a, b):
    a, b = (np.pad(np.array(x, float), (0, 16 - len(x))) for x in (a, b))
    return a @ b / (np.linalg.norm(a) * np.linalg.norm(b))


def usable(row):
    return row[2] is not None and bool(row[1]) and None not in row[1] and np.isfinite(row[1]).all() and any(row[1])


def all_pairs(rows):
    """The result for every row, by comparing all rows with each other."""
    alike = lambda a, b: usable(a) and usable(b) and a[2] == b[2] and cosine(a[1], b[1]) >= 0.98
    links = [[j for j in range(len(rows)) if j != i and alike(rows[i], rows[j])] for i in range(len(rows))]
    found = Counter()
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        lowest = min(rows[j][0] for j in seen)
        found[row[0], len(links[i]), lowest, row[0] == lowest] += 1
    return found


def grouped_vectors(rng, groups, most, noise):
    """Made-up vectors around common centres."""
    rows = []
    for _ in range(groups):
        centre = rng.normal(size=16)
        for _ in range(rng.integers(1, most)):
            rows.append((len(rows), (centre + noise * rng.normal(size=16)).tolist(), int(rng.integers(2))))
    return rows


def test_links_equal_comparing_all_pairs(spark):
    rows = grouped_vectors(np.random.default_rng(3), 60, 12, 0.15)
    rows += [(900 + k, rows[5][1], rows[5][2]) for k in range(3)] + [rows[5]]
    rows += [(910, None, 1), (911, [], 1), (912, [0.0] * 16, 1), (913, [0.0] * 16, 1), (914, rows[5][1], None)]
    rows += [(915, [1.0, None], 1), (916, [float("nan"), 1.0], 1), (917, [float("inf")], 1), (918, [1.0, 2.0], 1), (919, [2.0, 4.0, 0.0], 1)]
    df = spark.createDataFrame([(*r, "k", 3) for r in rows], "vec_id bigint, embedding array<double>, label int, key string, part int")
    assert Counter(map(tuple, ec.near_vectors(df.repartition(5)).collect())) == all_pairs(rows)


def test_large_groups_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(ec, "BUCKET_ROWS", 16)
    rows = grouped_vectors(np.random.default_rng(4), 3, 150, 0.13)
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    assert Counter(map(tuple, ec.near_vectors(df).collect())) == all_pairs(rows)


def test_tables_without_usable_rows(spark):
    df = spark.createDataFrame([(1, None, 3), (2, [0.0], 3)], "vec_id bigint, embedding array<float>, label int")
    assert sorted(map(tuple, ec.near_vectors(df).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert ec.near_vectors(df.limit(0)).collect() == []


def test_codes_let_pairs_at_the_threshold_meet():
    rng = np.random.default_rng(8)
    for shift in (0, 20):  # spread out, and close together
        sample = ec.unit(rng.normal(size=(4000, 64)) + shift)
        codes = ec.learn_codes(sample[:2000], 1_000_000)
        aside = rng.normal(size=sample.shape)
        aside = ec.unit(aside - (aside * sample).sum(axis=1, keepdims=True) * sample)
        near = 0.98 * sample + (1 - 0.98**2) ** 0.5 * aside
        assert (codes.parts(sample) == codes.parts(near)).any(axis=1).mean() > 0.99
