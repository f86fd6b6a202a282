"""Licence notices in documents, found by the relative position of rare words.

Each licence has a template, a few words of its usual notice. The words that occur in the fewest
templates are its anchors. An anchor found in a text says where the template would begin; where enough
anchors of one template agree on that place, and the licence's key phrase is in the text, it is labelled.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import read, whole_text

#: Label, key phrase that must be in the text, and the words of a notice.
TEMPLATES = (
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("apache", "apache license", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "cc by", "licensed under cc by 4 0"),
    ("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("gpl", "gnu general public license", "licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
)
#: Phrases whose every place counts, with their labels.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
ANCHORS = 4
AGREEING = 0.75
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[\p{Alnum}\x{80}-\x{10FFFF}]++"
BETWEEN = r"[^\p{Alnum}\x{80}-\x{10FFFF}]++"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def postings(templates=TEMPLATES, anchors: int = ANCHORS) -> list[tuple[str, int, int]]:
    """Word, template and position of each template's words of highest inverse document frequency."""
    notices = [notice.split() for _, _, notice in templates]
    spread = Counter(word for words in notices for word in set(words))
    rarity = {word: log(len(notices) / n) for word, n in spread.items()}
    found = []
    for template, words in enumerate(notices):
        rarest = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], -len(words[i]), i))[:anchors]
        found += [(words[i], template, i) for i in sorted(rarest)]
    return found


def _mentions(text: Column, phrases: list[str]) -> Column:
    """Whether a text can hold one of the phrases; a quick test on the text as it is."""
    any_phrase = "|".join(BETWEEN.join(map(re.escape, phrase.split())) for phrase in phrases)
    return text.rlike(f"(?i)(?<!{WORD.rstrip('+')})(?:{any_phrase})")


def _places(words: Column, phrase: str) -> Column:
    """Positions, from 0, where the phrase's words stand one after another."""
    parts = phrase.split()
    starts = F.sequence(F.lit(0), F.size(words) - len(parts))

    def stands(offset: int, part: str):
        return lambda start: F.get(words, start + offset) == part

    found = F.when(F.size(words) >= len(parts), starts)
    for offset, part in enumerate(parts):
        found = F.filter(found, stands(offset, part))
    return F.coalesce(found, F.array().cast("array<int>"))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda start: F.struct(start.cast("long").alias("word"), F.lit(label).alias("label")))


def find_licenses(df: DataFrame, templates=TEMPLATES, phrases=PHRASES) -> DataFrame:
    """Licences in every whole text.

    Returns for each row ``doc_id``, ``n_words``, ``places`` (start word of every phrase found, with its
    label), ``labels`` (of phrases and templates, distinct and sorted) and ``score``, the share of a
    template's anchors that agree, at its best, among templates whose key phrase is there. A missing or
    empty text has no words, no places and a score of 0. Rows that repeat get the same answer each.
    """
    text = df.select("doc_id", whole_text())
    keys = sorted({phrase for phrase, _ in phrases} | {key for _, key, _ in templates})
    lowered = F.translate("text", UPPER, LOWER)
    words = F.when(_mentions(F.col("text"), keys), F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)))
    text = text.select(
        "doc_id", F.xxhash64("text").alias("_hash"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.coalesce(words, F.array().cast("array<string>")).alias("_words"),
    )
    places = [_labelled(_places(F.col("_words"), phrase), label) for phrase, label in phrases]
    joined = F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" "))
    present = F.array_compact(F.array(*(F.when(joined.contains(f" {key} "), F.lit(n)) for n, (_, key, _) in enumerate(templates))))
    index = df.sparkSession.createDataFrame(postings(templates), "word string, template int, place int")
    sizes = Counter(template for _, template, _ in postings(templates))
    needed = F.create_map(*(F.lit(x) for item in sorted(sizes.items()) for x in item))
    label = F.create_map(*(F.lit(x) for n, (name, _, _) in enumerate(templates) for x in (n, name)))

    hits = text.where(F.size("_words") > 0).withColumn("_present", present)
    hits = hits.select("doc_id", "_hash", "_present", F.posexplode("_words").alias("_at", "word"))
    hits = hits.join(F.broadcast(index), "word").where(F.array_contains("_present", F.col("template")))
    agreeing = hits.groupBy("doc_id", "_hash", "template", (F.col("_at") - F.col("place")).alias("_start")).agg(F.countDistinct("place").alias("n"))
    scored = agreeing.withColumn("score", F.col("n") / needed[F.col("template")]).where(F.col("score") >= AGREEING)
    matched = scored.groupBy("doc_id", "_hash").agg(F.collect_set(label[F.col("template")]).alias("_matched"), F.max("score").alias("score"))
    matched = matched.withColumnsRenamed({"doc_id": "_id", "_hash": "_text"})

    rows = text.select("doc_id", "_hash", "n_words", F.concat(*places).alias("places"))
    rows = rows.join(matched, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text")), "left")
    both = F.array_union(F.col("places.label"), F.coalesce("_matched", F.array().cast("array<string>")))
    return rows.select("doc_id", "n_words", "places", F.array_sort(both).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def license_summary(df: DataFrame) -> DataFrame:
    """``find_licenses`` with phrase places as a count, first and last, and labels as text."""
    return find_licenses(df).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``license_summary`` of the documents table."""
    return license_summary(read(spark, data_dir, "documents"))
