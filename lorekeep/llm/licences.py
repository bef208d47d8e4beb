"""Licence scan: which licences a document names, found through its rarest licence words.

Every template is a key phrase within its usual surroundings: a licence's name where texts refer to
it, or a sentence of the notice that the licence puts into each file. Its words are posted in an index with
their positions, weighted by inverse document frequency over all documents. A document is looked up
only by the rarest words of each key phrase. Words that agree on where the phrase starts meet there,
and the phrase itself is then compared word for word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.llm.wordcols import back_to_documents, fold, identified, letter_words

#: Label, the words before the key phrase, the key phrase: how texts name a licence.
NAMES = [
    ("mit", "released", "under the mit license"),
    ("apache-2", "licensed under the", "apache license version 2"),
    ("cc-by-nc", "licensed under", "cc by nc"),
    ("gpl-3", "this work is licensed under the", "gnu general public license version 3"),
    ("gpl-2", "this work is licensed under the", "gnu general public license version 2"),
    ("lgpl-3", "licensed under the", "gnu lesser general public license version 3"),
    ("agpl-3", "licensed under the", "gnu affero general public license version 3"),
    ("mpl-2", "subject to the terms of the", "mozilla public license version 2"),
    ("cc-by-sa", "licensed under", "cc by sa"),
    ("cc0", "dedicated to the public domain under", "cc0"),
]
#: The same for the notices that licences ask to put into each file, worded as the licences word them.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software", "to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use", "this file except in compliance with the license"),
    ("bsd", "redistribution and use", "in source and binary forms with or without modification"),
    ("bsd-3", "neither the name of the copyright holder nor the names of its contributors may be used", "to endorse or promote products derived from this software"),
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of", "the gnu general public license as published by the free software foundation either version 3"),
    ("gpl-2", "this program is free software you can redistribute it and or modify it under the terms of", "the gnu general public license as published by the free software foundation either version 2"),
    ("lgpl-3", "this library is free software you can redistribute it and or modify it under the terms of", "the gnu lesser general public license as published by the free software foundation either version 3"),
    ("agpl-3", "this program is free software you can redistribute it and or modify it under the terms of", "the gnu affero general public license as published by the free software foundation either version 3"),
    ("mpl-2", "this source code form is subject to the terms of the", "mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any", "purpose with or without fee is hereby granted"),
    ("zlib", "permission is granted to anyone to use", "this software for any purpose including commercial applications"),
    ("unlicense", "this is", "free and unencumbered software released into the public domain"),
]
TEMPLATES = [*NAMES, *NOTICES]
#: Key phrases whose places are also counted.
COUNTED = [phrase for label, _, phrase in NAMES if label in ("mit", "apache-2", "cc-by-nc")]
#: Rarest words of a key phrase that a document is looked up by.
ANCHORS = 2


def licence_mentions(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences named in each document.

    Returns ``(id, n_words, n_base, first_word, last_word, base_labels, labels, score)``.
    ``n_base`` counts all places of the phrases in ``COUNTED``, ``first_word`` and ``last_word``
    are their smallest and largest word positions (from 0; null without any). ``labels`` are the
    labels of all templates found, ``base_labels`` those of the counted phrases; both sorted and
    comma-joined. ``score`` is the best share of a template's weight, surroundings included, that a
    place holds. A null text has no words. Rows that repeat an id each get their own text's result.
    """
    rows = identified(docs, id_column, text_column)
    texts = rows.select("id", "version", letter_words(F.col("text")).alias("words"))
    index = _index(docs.sparkSession, _weights(rows))

    looked_up = texts.select("id", "version", "words", F.posexplode_outer("words").alias("at", "word"))
    met = looked_up.withColumn("word", F.lower("word")).join(F.broadcast(index), "word").withColumn("start", F.col("at") - F.col("offset"))
    fits = (F.col("start") >= 0) & (F.col("start") + F.size("phrase") <= F.size("words"))
    met = met.where(fits).select("id", "version", "label", "start", "anchors", "phrase", "before", "weights", "offset", _around().alias("around"))
    agreed = (
        met.groupBy("id", "version", "label", "phrase", "start")
        .agg(F.size(F.collect_set("offset")).alias("agreeing"), *[F.first(c).alias(c) for c in ("anchors", "before", "weights", "around")])
        .where("agreeing = anchors")
    )
    there = F.slice("around", F.least(F.size("before"), F.col("start")) + 1, F.size("phrase"))
    places = agreed.where(there == F.col("phrase")).withColumn("share", _share())

    counted = F.array_join("phrase", " ").isin(*COUNTED)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = places.groupBy("id", "version").agg(
        F.count_if(counted).alias("n_base"),
        F.min(F.when(counted, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(counted, F.col("start"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(counted, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    sized = texts.select("id", "version", F.size("words").cast("long").alias("n_words"))
    return back_to_documents(sized, found).select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _weights(rows: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every template word, over all documents."""
    vocabulary = sorted({w for _, before, phrase in TEMPLATES for w in f"{before} {phrase}".split()})
    present = F.array_intersect(letter_words(F.lower("text")), F.array(*map(F.lit, vocabulary)))
    held = rows.select(F.explode(F.array_append(present, "")).alias("word")).groupBy("word").count()
    counts = {row["word"]: row["count"] for row in held.collect()}
    total = counts.get("", 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 0.5)) + 0.01 for w in vocabulary}


def _index(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    """A posting for each anchor word of each template: at most ``ANCHORS`` rows per template."""
    postings = []
    for label, before, phrase in TEMPLATES:
        words = phrase.split()
        anchors = sorted(range(len(words)), key=lambda at: (-weights[words[at]], at))[:ANCHORS]
        weighed = {w: weights[w] for w in [*before.split(), *words]}
        postings += [
            F.struct(
                F.lit(words[at]).alias("word"), F.lit(at).alias("offset"), F.lit(label).alias("label"), F.lit(len(anchors)).alias("anchors"),
                F.lit(before.split()).alias("before"), F.lit(words).alias("phrase"),
                F.map_from_arrays(F.lit(list(weighed)), F.lit(list(weighed.values()))).alias("weights"),
            )
            for at in anchors
        ]
    return spark.range(1).select(F.inline(F.array(*postings)))


def _around() -> Column:
    """The words where the phrase should stand, with as many before it as the template has."""
    begin = F.greatest(F.lit(0), F.col("start") - F.size("before"))
    return F.split(fold(F.array_join(F.slice("words", begin + 1, F.col("start") - begin + F.size("phrase")), " ")), " ")


def _share() -> Column:
    """Share of the template's weight that the words around a place hold."""
    total = lambda weights: F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    held = F.map_filter("weights", lambda word, _: F.array_contains("around", word))
    return F.least(F.lit(1.0), total(F.map_values(held)) / total(F.map_values("weights")))
