import random
from collections import Counter, defaultdict

from pitlane.llm import near_copies as nc


def shingles(text):
    words = (text or "").split()
    size = min(5, len(words))
    return frozenset(tuple(words[k : k + size]) for k in range(len(words) - size + 1)) if words else frozenset()


def all_pairs(rows):
    """Class and number of links of every row, by comparing all rows with each other."""
    sets = [shingles(text) for _, text in rows]
    alike = lambda a, b: a == b or bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [[j for j in range(len(rows)) if j != i and alike(sets[i], sets[j])] for i in range(len(rows))]
    found = Counter()
    for i, (doc_id, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        found[doc_id, min(rows[j][0] for j in seen), len(links[i])] += 1
    return found


def test_links_and_classes_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for group in range(25):
        text = rng.choices(words, k=rng.randrange(8, 120))
        for copy in range(rng.randrange(1, 9)):
            rows.append((len(rows), " ".join(text)))
            text = list(text)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = rng.choice(words)
    rows += [(900, None), (901, ""), (902, "  "), (903, "a b"), (904, "a b"), (905, "a c"), rows[3], (7, "same id, other text")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    assert Counter(map(tuple, nc.near_copies(df).collect())) == all_pairs(rows)


def test_buckets_that_no_split_makes_small(spark, monkeypatch):
    monkeypatch.setattr(nc, "BUCKET_ROWS", 8)
    monkeypatch.setattr(nc, "DEPTH", 1)
    common = " ".join(f"w{k}" for k in range(200))
    rows = [(k, f"{common} end{k}") for k in range(60)]
    found = nc.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 59)} and len(found) == 60


def test_large_groups_measured_against_a_centre_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nc, "BUCKET_ROWS", 12)
    monkeypatch.setattr(nc, "RECALL", 0.99999)
    rng = random.Random(8)
    rows = []
    for group in range(2):
        text = [f"w{group}x{k}" for k in range(150)]
        for copy in range(90):
            changed = list(text)
            for _ in range(rng.choice((0, 1, 1, 2, 3, 5, 8))):
                changed[rng.randrange(len(text))] = f"new{rng.randrange(10_000)}"
            rows.append((len(rows), " ".join(changed)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert Counter(map(tuple, nc.near_copies(df).collect())) == all_pairs(rows)


def test_texts_close_to_their_centre_meet_in_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(nc, "BUCKET_ROWS", 8)
    common = " ".join(f"w{k}" for k in range(200))
    df = spark.createDataFrame([(k, f"{common} end{k}") for k in range(100)], "doc_id bigint, text string")
    documents = nc.sketches(df)
    sets = documents.selectExpr("key", "doc_id as doc", "1L as copies", "sketch")
    first = nc.first_buckets(sets)
    centres = nc.near_centres(df, sets, first)
    assert centres.where("apart <= 100").count() == 100
    assert nc.buckets(sets, first, centres).count() <= 100  # comparing all would take 2400 for each run
    assert {r.links for r in nc.proven_links(sets, centres).collect()} == {99}


def test_odd_and_empty_tables(spark, odd_documents):
    found = nc.near_copies(odd_documents).collect()
    assert len(found) == odd_documents.count()
    by_class = defaultdict(set)
    for row in found:
        by_class[row.class_id].add(row.doc_id)
    assert {0, 1, 2} in by_class.values() and {4, 5} in by_class.values()
    assert nc.near_copies(odd_documents.limit(0)).collect() == []


def test_distances_need_one_python_step(spark, capsys):
    rows = [(1, "a b c d e f"), (2, "a b c d e g")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    sets = nc.sketches(df).selectExpr("key", "doc_id as doc").checkpoint()
    centre = nc.with_shingles(df, sets.where("doc = 1")).selectExpr("key as centre", "shingles as centre_shingles").checkpoint()
    found = nc.distances(df, sets.crossJoin(centre))
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert sorted(r.apart for r in found.collect()) == [0, 667]  # two shingles each, one in common
