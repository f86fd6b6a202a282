import re

from pitlane.llm.licenses import PHRASES, license_summary

#: Made-up files with licence notices, near misses and odd spellings.
TEXTS = [
    None, "", "GNU General Public License", "the gnu  general-public LICENSE, and the GNU general public licenses", "Apache License Apache License",
    "Licensed under CC-BY 4.0", "accby 4 cc bye cc by", "Released under the MIT license.", "émit license mit licenseé (MIT License)",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "Licensed under the Apache License, Version 2.0", "permission to copy", "word " * 30_000 + "mit license",
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
]


def expected(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for phrase, label in PHRASES:
        parts = phrase.split()
        places += [(k, label) for k in range(len(words)) if words[k : k + len(parts)] == parts]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_every_phrase_is_placed_and_notices_are_labelled(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)) + [(4, TEXTS[4])], "doc_id bigint, text string")
    rows = license_summary(df).collect()
    assert len(rows) == len(TEXTS) + 1
    labels = {}
    for row in rows:
        assert tuple(row)[1:6] == expected(TEXTS[row.doc_id]), TEXTS[row.doc_id]
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
        labels[row.doc_id] = row.labels
    assert (labels[9], labels[10], labels[13], labels[11]) == ("mit", "apache", "lgpl", "")


def test_odd_and_empty_tables(spark, odd_documents):
    assert license_summary(odd_documents).count() == odd_documents.count()
    assert license_summary(odd_documents.limit(0)).collect() == []
