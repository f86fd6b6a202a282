import re
from types import SimpleNamespace

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pitlane.llm import personal_data as pd_

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
    return total % 10 == 0


def plain_search(text):
    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m)),
        "phone": lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if checks[kind](m[0])]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from([*"0123456789@.+-() a%é", "4111 1111 1111 1111", "a@b.co", "10.0.0.1", "+1 555"]), max_size=30).map("".join))
def test_strict_spans_equal_plain_pattern_search(text):
    assert pd_.base_spans(text) == plain_search(text)


def made_documents(spark):
    """Invented people and numbers; none is real."""
    line = "mail user{0}@example.com or call +49 30 {1:08d} from 10.0.{2}.7 with card 4111 1111 1111 1111, lot {1} of {0}"
    rows = [(k, line.format(k, k * 7919 % 10**8, k % 256)) for k in range(300)]
    return spark.createDataFrame([*rows, (300, None), (301, ""), (301, ""), (None, "a@b.co")], "doc_id bigint, text string")


def test_added_spans_keep_the_strict_ones(spark):
    documents = made_documents(spark)
    model = pd_.learn(documents)
    assert model.trees
    rows = pd_.find_personal_data(documents, model).collect()
    assert len(rows) == documents.count()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for row in rows:
        base = plain_search(texts[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in base) for k in PATTERNS]
        assert {f"{k}:{s}:{e}" for k, s, e in base} <= set(row.spans.split(","))


def test_redaction_takes_the_data_and_leaves_the_rest(spark):
    documents = made_documents(spark)
    rows = {r.doc_id: r.text for r in pd_.redact(documents, pd_.learn(documents)).collect()}
    assert rows[300] is None and rows[301] == ""
    assert rows[5].startswith("mail [EMAIL] or call [PHONE] from [IP] with card [CARD], lot ")


def test_without_proof_nothing_is_added(spark, odd_documents):
    for documents in (odd_documents, odd_documents.limit(0)):
        model = pd_.learn(documents)
        assert not model.trees and pd_.find_personal_data(documents, model).count() == documents.count()


def test_spelt_out_addresses_are_found_where_the_sample_holds_them(spark):
    # Invented people; none is real.
    forms = ("user{0} (at) example (dot) com", "user{0}[at]mail[dot]example[dot]org")
    rows = [(1000 + k, f"please write to {forms[k % 2].format(k)} today") for k in range(200)]
    spelt = spark.createDataFrame(rows, "doc_id bigint, text string")
    documents = made_documents(spark).union(spelt)
    texts = {r.doc_id: r.text for r in pd_.redact(documents, pd_.learn(documents)).collect()}
    assert {texts[doc_id] for doc_id, _ in rows} == {"please write to [EMAIL] today"}


def test_a_kind_that_is_rare_in_the_table_is_learned(spark):
    # Invented numbers; none is real.
    rare = [(k, f"call +49 30 {k * 7919 % 10**8:08d} now") for k in range(0, 20_000, 200)]
    rare += [(k + 1, f"lot {k} of {k * 31}") for k in range(0, 20_000, 4)]
    documents = spark.createDataFrame(rare, "doc_id bigint, text string")
    model = pd_.learn(documents, most_texts=500)
    assert "phone" in model.trees
    assert model.spans("call 30 12345678 now") == [("phone", 5, 16)]
    assert pd_.training_texts(documents, 500, 20).count() < 700


def test_a_number_beside_an_address_is_proposed_and_found(spark):
    # Invented numbers; none is real.
    text = "call +1 (555) 010-0000 10.0.0.1 now"
    base = pd_.base_spans(text)
    assert base == [("ip", 23, 31)] and (5, 22) in pd_.free_spans(text, base)
    rows = [(k, f"call +1 (555) {k:03d}-{k * 7919 % 10**4:04d} now, or lot {k * 7919} of 10.0.0.{k % 256} at {k}.{k}.{k * 31}") for k in range(300)]
    model = pd_.learn(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert model.spans(text) == [("ip", 23, 31), ("phone", 5, 22)]


def test_ordinary_words_spelt_like_an_address_stay(spark):
    # Invented people; none is real.
    names, words = ("ann.lee", "bo", "carla", "d.fox", "eve7"), "we saw the old red car and then a big dog ran over to see her new green house by the lake".split()
    tail = lambda k: " ".join(words[(k * 7 + j * 5) % len(words)] for j in range(12))
    rows = [(k, f"write to {names[k % 5]}@{('example', 'mail', 'shop')[k % 3]}.{('com', 'org')[k % 2]} {tail(k)}") for k in range(600)]
    model = pd_.learn(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert model.spans("we meet (at) noon (dot) bring food") == []
    assert model.spans("ask ann.fox (at) example (dot) com today") == [("email", 4, 34)]


def test_texts_are_redacted_in_small_batches():
    # The mail address is made up for this test.
    rows = SimpleNamespace(schema=None, mapInArrow=lambda step, schema: step)
    step = pd_.redact(rows, SimpleNamespace(spans=pd_.base_spans))
    found = list(step(iter([pa.RecordBatch.from_pydict({"text": ["to ann@example.org", None] * 1000})])))
    assert max(map(len, found)) <= 500
    assert pa.Table.from_batches(found).column("text").to_pylist() == ["to [EMAIL]", None] * 1000
