import math

import numpy as np

from pitlane.llm.vector_search import best_matches, whole_vectors


def brute_force(rows, queries, k):
    found = []
    for query_id, query in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, query)), i) for i, v in rows if i != query_id)
        found += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_equals_scoring_every_pair(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(0, 0.3, (3000, 12))
    vectors[100:180] = vectors[100]  # ties beyond the best ten
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    whole = whole_vectors(df, 1024)
    rows = [(r.vec_id, r.vector) for r in whole.collect()]
    source = {r.vec_id: r.embedding for r in df.collect()}
    assert all(v == [math.floor(1024 * x) for x in source[i]] for i, v in rows)
    found = best_matches(whole, whole.where("vec_id % 100 = 0")).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, [r for r in rows if r[0] % 100 == 0], 10)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [-1.0, 0.5]), (6, [0.0, 0.0]), (None, [1.0, 1.0]), (7, [3.0, 0.0]), (7, [3.0, 0.0])]
    whole = whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 1)
    found = best_matches(whole, whole.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(7, 3), (7, 3), (6, 0), (5, -1)]
    assert best_matches(whole.limit(0), whole).collect() == [] and best_matches(whole, whole.limit(0)).collect() == []
