"""Find licence notices in texts by their likeness to known ones.

A text is read sentence by sentence and line by line. Each piece, and each run
of neighbouring pieces, is compared to the notices as a set of word bigrams,
in lower case and without punctuation, by the Dice coefficient: twice the
common bigrams over the bigrams of both. So a notice is found however its lines
are wrapped, behind comment marks too. Two sets can only be alike if their
sizes are, and if the text holds most of the notice's bigrams at all, so few
texts are read piece by piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import broadcast_if_small
from tillroll.session import reliable_checkpoint

LIKENESS = 0.8

# Sentences by which common licences are applied to a work, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    # Sentences of the full licence texts, which need not hold the ones above.
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("GPL-2.0", "This General Public License applies to most of the Free Software Foundation's software and to any other program whose authors commit to using it."),
    ("MPL-2.0", "\"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]

# Words that tell related licences apart. A notice has to have the same ones as a text.
TELLING_WORDS = ["1", "2", "3", "4", "affero", "lesser", "nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike"]

# Pieces end at line ends, and after closing punctuation before white space.
_BETWEEN = r"(?<=[.!?:])\s+|[\r\n]+"


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def word_bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words; none if there are fewer than two words."""
    following = F.slice(words, F.lit(2), F.size(words))
    pairs = F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))
    # The last word has none after it.
    return F.array_distinct(F.array_compact(pairs))


def telling_words(words: Column) -> Column:
    """Those of ``TELLING_WORDS`` that a text has."""
    return F.array_sort(F.array_intersect(words, F.array(*[F.lit(word) for word in TELLING_WORDS])))


def find_licenses(docs: DataFrame, notices: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """Licence notices in documents (``doc_id``, ``text``).

    ``notices`` has ``license`` and ``text``. Returns one row per document and
    licence: ``doc_id``, ``license``, ``likeness`` (of the closest run of
    pieces), ``piece`` (the number of its first piece in the text, from 0; the
    first of equals) and ``notice`` (its wording, the pieces joined by blanks). Null and wordless texts have no row, and a
    repeated document is reported once. A passage with another version number
    or condition than a notice is not taken for it, however alike they are.
    """
    # The smaller of two sets with this likeness has at least this share of the larger.
    ratio = likeness / (2 - likeness)
    words = plain_words(F.col("text"))
    known = notices.select("license", F.xxhash64("text").alias("template"), word_bigrams(words).alias("pairs"), telling_words(words).alias("telling"))
    known = reliable_checkpoint(known.withColumn("wanted", F.size("pairs")).filter("wanted > 0"))
    most_words = int((known.agg(F.max("wanted")).first()[0] or 0) / ratio) + 1

    # A run can only be alike if the whole text holds this share of the notice.
    texts = docs.select("doc_id", F.xxhash64("text").alias("document"), "text")
    pairs = texts.select("document", F.explode(word_bigrams(plain_words(F.col("text")))).alias("pair"))
    templates = reliable_checkpoint(known.select("template", "wanted", F.explode("pairs").alias("pair")).distinct())
    held = pairs.join(broadcast_if_small(templates), "pair").groupBy("document", "template", "wanted").count()
    held = reliable_checkpoint(held.filter(F.col("count") >= F.col("wanted") * ratio - 1e-9).select("document", "template"))
    holders = reliable_checkpoint(held.select("document").distinct())

    pieces = texts.join(broadcast_if_small(holders), "document").dropDuplicates(["document"])
    pieces = pieces.select("document", F.posexplode(F.split("text", _BETWEEN)).alias("piece", "notice"))
    pieces = pieces.filter(F.col("notice").rlike(r"[\p{L}\p{N}]")).withColumn("words", F.size(plain_words(F.col("notice"))))
    order = Window.partitionBy("document").orderBy("piece")
    pieces = pieces.withColumn("end", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    # Every piece has a word, so no run has more pieces than words.
    following = F.collect_list(F.struct("notice", "end")).over(order.rowsBetween(0, most_words - 1))
    pieces = pieces.select("document", "piece", (F.col("end") - F.col("words")).alias("start"), following.alias("run"))

    # The closest run starts with a piece that has a bigram of the notice.
    starts = pieces.join(held, "document").join(broadcast_if_small(known), "template")
    opening = F.concat_ws(" ", F.col("run")[0]["notice"], F.get("run", F.lit(1))["notice"])
    starts = starts.filter(F.arrays_overlap(word_bigrams(plain_words(opening)), "pairs"))
    fits = F.filter("run", lambda piece, at: (at == 0) | (piece["end"] - F.col("start") <= F.col("wanted") / ratio + 1))
    starts = starts.withColumn("run", fits)
    lengths = F.explode(F.sequence(F.lit(1), F.size("run"))).alias("length")
    runs = starts.select("document", "license", "piece", "pairs", "telling", "wanted", "run", lengths)
    runs = runs.withColumn("notice", F.concat_ws(" ", F.slice("run.notice", F.lit(1), F.col("length"))))
    runs = runs.withColumn("given", word_bigrams(plain_words(F.col("notice"))))
    dice = 2 * F.size(F.array_intersect("given", "pairs")) / (F.size("given") + F.col("wanted"))
    best = F.max(F.struct("likeness", (-F.col("piece")).alias("at"), (-F.col("length")).alias("short"), "notice")).alias("best")
    runs = runs.withColumn("likeness", dice).filter(F.col("likeness") >= likeness - 1e-9)
    runs = runs.filter(telling_words(plain_words(F.col("notice"))) == F.col("telling"))
    found = runs.groupBy("document", "license").agg(best)
    found = texts.select("doc_id", "document").distinct().join(broadcast_if_small(reliable_checkpoint(found)), "document")
    return found.select(
        "doc_id", "license", F.col("best.likeness").alias("likeness"), (-F.col("best.at")).alias("piece"), F.col("best.notice").alias("notice")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices of common licences in all documents of the data folder."""
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), notices)
