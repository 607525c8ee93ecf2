"""Find licence notices in texts, by set similarity with templates.

A text holds a template if a run of its words, somewhat longer than the template
and across line breaks, has most of the template's words. The join works on words
that are ordered by how often they occur in all texts: a run that holds enough of
a template has one of its few rarest words, so only blocks with such a word are
compared. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.url_filter import ascii_lower

#: Words that make a notice of each licence.
TEMPLATES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "released under the bsd license"),
    ("cc", "licensed under cc by"),
    ("cc", "licensed under a creative commons attribution license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("proprietary", "all rights reserved"),
)
#: Part of a template's words that a run must have.
CONTAINMENT = 0.85
#: Words in a run for each different word of the template.
RUN_LENGTH = 1.5
#: Phrases that name a licence by themselves.
PHRASES = (("mit", ("mit", "license")), ("apache", ("apache", "license")), ("gpl", ("general", "public", "license")))

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Letters and digits; everything above ASCII counts as a letter."""
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))


def template_table(spark: SparkSession, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    rows = [(place, label, sorted(set(text.split()))) for place, (label, text) in enumerate(templates)]
    return spark.createDataFrame(rows, "template int, label string, words array<string>")


def word_ranks(documents: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Order the templates' words by the number of texts that have them, rarest first."""
    known = F.array_distinct(F.filter(words_of(ascii_lower(F.col("text"))), lambda word: word.isin(vocabulary)))
    counts = documents.select(F.explode(known).alias("word")).groupBy("word").count()
    found = {row.word: row["count"] for row in counts.collect()}
    return {word: rank for rank, word in enumerate(sorted(vocabulary, key=lambda word: (found.get(word, 0), word)))}


def matching_runs(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Which texts (by key) hold which template, and the largest part of its words in one run."""
    rows = templates.collect()
    vocabulary = sorted({word for row in rows for word in row.words})
    if not vocabulary:
        return documents.select("key", F.lit("").alias("label"), F.lit(0.0).alias("part")).limit(0)
    rank = word_ranks(documents, vocabulary)
    names = {number: word for word, number in rank.items()}
    ordered = []
    for row in rows:
        ranks = sorted(rank[word] for word in row.words)
        needed = math.ceil(CONTAINMENT * len(ranks))
        # A run without any of these words lacks too many.
        template = [names[number] for number in ranks]
        run = math.ceil(RUN_LENGTH * len(ranks))
        ordered += [(template[place], place, row.label, template, needed, run) for place in range(len(ranks) - needed + 1)]
    prefixes = documents.sparkSession.createDataFrame(
        ordered, "word string, place int, label string, template array<string>, needed int, run int"
    )
    rare = sorted({row[0] for row in ordered})
    mark = F.lit(rf"(?i)(?<!{WORD[:-1]})(?:{'|'.join(rare)})(?!{WORD[:-1]})")
    texts = documents.where(F.regexp_like("text", mark)).select("key", words_of(ascii_lower(F.col("text"))).alias("words"))
    # Blocks overlap by half, so that each run lies whole in one of them.
    step = max(row[-1] for row in ordered)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(step))
    blocks = texts.select("key", F.explode(F.transform(starts, lambda start: F.slice("words", start, 2 * step))).alias("block"))
    in_order = F.array(*(F.lit(names[number]) for number in range(len(names))))
    blocks = blocks.where(F.arrays_overlap("block", F.array(*map(F.lit, rare))))
    blocks = blocks.select("key", "block", F.array_intersect(in_order, "block").alias("own"))
    pairs = blocks.select("key", "block", "own", F.posexplode("own").alias("at", "word")).join(F.broadcast(prefixes), "word")
    # Length filter, then positions: what can still match from the shared word on.
    ahead = F.least(F.size("template") - F.col("place"), F.size("own") - F.col("at"))
    before = F.least("place", "at")
    pairs = pairs.where((F.size("own") >= F.col("needed")) & (ahead + before >= F.col("needed")))
    pairs = pairs.where(F.size(F.array_intersect("own", "template")) >= F.col("needed"))
    places = F.sequence(F.lit(1), F.size("block"))
    in_run = F.transform(places, lambda place: F.size(F.array_intersect(F.slice("block", place, F.col("run")), "template")))
    pairs = pairs.select("key", "label", "template", "needed", F.array_max(in_run).alias("shared"))
    return (
        pairs.where(F.col("shared") >= F.col("needed"))
        .groupBy("key", "label")
        .agg(F.max(F.col("shared") / F.size("template")).alias("part"))
    )


def phrase_places(words: Column) -> Column:
    """Start and label of every place where a phrase's words stand one after the other."""

    def at(place: Column) -> Column:
        label = None
        for name, phrase in PHRASES:
            fits = F.lit(True)
            for step, word in enumerate(phrase):
                fits = fits & (F.get(words, place + step) == word)
            label = F.when(fits, name) if label is None else label.when(fits, name)
        return F.struct(place.alias("start"), label.alias("label"))

    places = F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))), lambda place: F.get(words, place).isin([p[0] for _, p in PHRASES]))
    return F.filter(F.transform(places, at), lambda found: found.label.isNotNull())


def scan_licenses(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """The licences that each document names or carries a notice of.

    `n_base`, `first_word`, `last_word` and `base_labels` come from the plain
    phrases, `labels` adds those of templates of which one run of words has
    enough, and `score` is the largest part of a template found, 0 without one.
    A null text counts as empty. Rows come back as often as they went in; rows
    with the same id but other texts are judged apart.
    """
    text = F.coalesce("text", F.lit(""))
    documents = documents.select("doc_id", text.alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    found = matching_runs(documents, templates).groupBy("key").agg(F.collect_set("label").alias("more"), F.max("part").alias("score"))
    words = F.when(F.regexp_like("text", F.lit("(?i)license")), words_of(ascii_lower(F.col("text"))))
    n_words = F.regexp_count("text", F.lit(WORD)).cast("long")
    places = documents.select("doc_id", "key", n_words.alias("n_words"), words.alias("words"))
    places = places.withColumn("places", F.when(F.isnotnull("words"), phrase_places(F.col("words"))))
    starts = F.transform("places", lambda place: place.start.cast("long"))
    base = F.coalesce(F.array_distinct(F.transform("places", lambda place: place.label)), F.array().cast("array<string>"))
    every = F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))
    return places.join(found, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size(F.coalesce("places", F.array())), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
