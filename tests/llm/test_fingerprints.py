import hashlib

import numpy as np
import pytest

from pitlane.llm import fingerprints as fp
from pitlane.llm.shingles import ShingleHasher


def test_edited_copies_take_the_start_of_the_next_document(spark, odd_documents):
    documents = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = [r.text or "" for r in sorted(documents.collect(), key=lambda r: r.doc_id)]
    rows = fp.fingerprint_edits(documents).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text, following in zip(rows, texts, texts[1:] + texts[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert rows[4].fingerprint == rows[5].fingerprint and rows[4].near_next == 1


def test_every_row_once_and_tiny_tables(spark, odd_documents):
    assert fp.fingerprint_edits(odd_documents).count() == odd_documents.count()
    assert fp.fingerprint_edits(odd_documents.limit(0)).collect() == []
    one = fp.fingerprint_edits(odd_documents.where("doc_id = 6")).collect()
    assert len(one) == 1 and one[0].near_next == 1


def test_sketches_tell_containment_of_very_unequal_texts():
    words = [f"w{k}" for k in range(20_000)]
    hasher = ShingleHasher()
    long, short = (fp.sketch(hasher.hashes(" ".join(x))) for x in (words, words[5_000:7_000]))
    assert fp.containment(short, long) == 1 and fp.containment(long, short) == pytest.approx(0.1, abs=0.03)
    assert fp.resemblance(long, short) == pytest.approx(0.1, abs=0.03)
    both = fp.sketch(hasher.hashes(" ".join(words[:9_000]) + " . " + " ".join(words[9_000:])))
    parts = [fp.sketch(hasher.hashes(" ".join(x))) for x in (words[:9_000], words[9_000:])]
    assert len(np.setdiff1d(np.union1d(*parts), both)) == 0


def test_with_every_hash_kept_short_texts_have_exact_likeness_and_fingerprints_of_their_own(spark):
    texts = [" ".join(f"w{k * step % 97}" for k in range(1, 13)) for step in range(1, 41)]
    rows = fp.fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), scale=1).orderBy("doc_id").collect()
    shingles = lambda text: {tuple(text.split()[k : k + 5]) for k in range(len(text.split()) - 4)}
    for row, text, following in zip(rows, texts, texts[1:] + texts[:1]):
        cut = len(text) // 4
        a, b = shingles(text), shingles(text[: len(text) - cut] + following[:cut])
        assert row.near_edited == pytest.approx(len(a & b) / len(a | b))
    assert len({row.fingerprint for row in rows}) == len(texts)


def test_the_threshold_halves_fingerprints_and_keeps_likeness_near_the_truth(spark):
    texts = [" ".join(f"w{k * step % 997}" for k in range(1, 401)) for step in range(1, 41)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rough, exact = (fp.fingerprint_edits(documents, scale=s).orderBy("doc_id").collect() for s in (fp.SCALE, 1))
    size = lambda rows: sum(len(r.fingerprint) for r in rows)
    assert size(rough) == pytest.approx(size(exact) / fp.SCALE, rel=0.05)
    errors = [r.near_edited - e.near_edited for r, e in zip(rough, exact)]
    assert np.abs(errors).max() < 0.12 and abs(np.mean(errors)) < 0.02
