"""Licences of the files of source trees.

A file's own licence is the template that one of its passages comes closest to by the
cosine of their TF-IDF vectors.  Passages are single lines, runs of short lines (notices
are often wrapped) and, for a licence file, its whole text.  A file without a licence
inherits that of the nearest directory above it that holds a licence file.

Relatives such as two versions of one licence differ in a word or two, which hardly
moves the cosine.  Close templates are therefore compared by only the words that one of
them has and the other lacks; a passage that leaves this open names no licence.

Only passages that could reach the wanted cosine are scored: one without any of a
template's heaviest words cannot, and those words are looked for in the whole text
first, so long texts without them cost one search.  Directories are joined once each,
not once per file.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import written

LEAST_COSINE = 0.6
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([.-].*)?$"
WRAPPED_LINES = 5
WRAPPED_WIDTH = 120
# Cosines within this distance are close: the words that tell the templates apart decide.
CLOSE = 0.2


def gnu_notices(license: str, name: str, version: str) -> list[tuple[str, str]]:
    """The short and the long notice of one version of a GNU licence.

    The long one starts behind "This program is free software", as any licence may call its work a library.
    """
    return [(license, f"This work is licensed under the GNU {name}, version {version}"),
            (license, f"You can redistribute it and/or modify it under the terms of the GNU {name} as published "
                      f"by the Free Software Foundation, either version {version} of the License, or (at your option) any "
                      "later version")]


BSD_CONDITIONS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                  "following conditions are met")
# Public licence notices as they stand in file headers, and the first words of the licence texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    *gnu_notices("GPL-2.0", "General Public License", "2"),
    *gnu_notices("GPL-3.0", "General Public License", "3"),
    *gnu_notices("LGPL-2.1", "Lesser General Public License", "2.1"),
    *gnu_notices("LGPL-3.0", "Lesser General Public License", "3"),
    *gnu_notices("AGPL-3.0", "Affero General Public License", "3"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("BSD-3-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def template_vectors(files: DataFrame, templates: list[tuple[str, str]]) -> tuple[dict[str, float], list[dict[str, float]]]:
    """Inverse document frequencies over all files for the templates' words, and the templates' vectors.

    Both are as large as the templates, whatever the number of files.
    """
    cut = [re.findall(r"[^\W_]+", text.lower()) for _, text in templates]
    vocabulary = sorted({word for text in cut for word in text})
    known = files.sparkSession.createDataFrame([(word,) for word in vocabulary], "word string")
    seen = (files.select(F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
            .join(F.broadcast(known), "word").groupBy("word").count().collect())
    total, counts = files.count(), {row.word: row["count"] for row in seen}
    idf = {word: 1 + math.log((1 + total) / (1 + counts.get(word, 0))) for word in vocabulary}
    return idf, [{word: text.count(word) * idf[word] for word in set(text)} for text in cut]


def needed_words(vectors: list[dict[str, float]], least: float) -> list[str]:
    """Words of which a text must have one to reach the cosine ``least`` with any template.

    The weights outside a template's heaviest words have too small a norm.
    """
    needed = set()
    for vector in vectors:
        rest = norm = sum(weight**2 for weight in vector.values())
        for word in sorted(vector, key=lambda w: (-vector[w], w)):
            if rest < (least * least) * norm:
                break
            needed.add(word)
            rest -= vector[word] ** 2
    return sorted(needed)


def passages(needed: Column) -> Column:
    """Each file's distinct passages that hold one of the ``needed`` words: lines, runs of up to
    WRAPPED_LINES lines of at most WRAPPED_WIDTH characters, and a licence file's whole text."""
    whole = F.when(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))

    def runs(lines: Column, hits: Column) -> Column:
        """Runs that start at or before a hit and reach it, each hit with the lines around it."""
        def around(at: Column) -> Column:
            spans = [(before, length) for length in range(2, WRAPPED_LINES + 1) for before in range(length)]
            cut = F.array(*[F.when((at - before >= 1) & (at - before + length - 1 <= F.size(lines)),
                                   F.slice(lines, F.greatest(at - before, F.lit(1)), length)) for before, length in spans])
            short = F.filter(cut, lambda run: F.forall(run, lambda line: F.length(line) <= WRAPPED_WIDTH))
            return F.concat(F.array(F.element_at(lines, at)), F.transform(short, lambda run: F.array_join(run, " ")))

        return F.flatten(F.transform(hits, around))

    # Arrays of one element give lambdas the lines and hits as variables; as expressions they would be worked out for each run.
    found = F.transform(F.array(F.split("text", "\n")), lambda lines: F.flatten(F.transform(
        F.array(F.filter(F.sequence(F.lit(1), F.size(lines)), lambda at: F.arrays_overlap(words(F.element_at(lines, at)), needed))),
        lambda hits: runs(lines, hits))))
    return F.array_distinct(F.concat(F.flatten(found), whole))


def clearest(candidates: Column, held: Column) -> Column:
    """The candidates that no close one of another licence equals or beats, going by the words that tell the two apart."""
    def agreement(one: Column, other: Column) -> Column:
        """How many of the words that only ``one`` has are held, less those that are not."""
        telling = F.array_except(one.words, other.words)
        return 2 * F.size(F.array_intersect(telling, held)) - F.size(telling)

    return F.filter(candidates, lambda one: F.forall(candidates, lambda other: (
        (other.license == one.license) | (other.score < one.score - CLOSE) | (agreement(one, other) > agreement(other, one)))))


def own_licenses(files: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """(path, license, score): the closest template of each file that has one, the first by name on a tie."""
    idf, vectors = template_vectors(files, templates)
    spark = files.sparkSession
    weights = spark.createDataFrame(
        [(word, idf[word], [(k, float(v[word])) for k, v in enumerate(vectors) if word in v]) for word in idf],
        "word string, idf double, templates array<struct<template: int, weight: double>>")
    norms = spark.createDataFrame(
        [(k, name, math.sqrt(sum(w * w for w in v.values())), sorted(v)) for k, ((name, _), v) in enumerate(zip(templates, vectors))],
        "template int, license string, norm double, words array<string>")
    # Looking words up in a set takes a tenth of the time of a pattern with all of them.
    needed = F.array(*map(F.lit, needed_words(vectors, least)))
    counted = (files.where(F.col("path").isNotNull() & F.arrays_overlap(words(F.col("text")), needed))
               .select("path", F.explode(passages(needed)).alias("unit"))
               .select("path", F.xxhash64("unit").alias("unit"), F.explode(words(F.col("unit"))).alias("word"))
               .groupBy("path", "unit", "word").agg(F.count(F.lit(1)).alias("n")))
    # Words that no template has weigh as common ones, so a project's name in a notice costs little.
    weighed = counted.join(F.broadcast(weights), "word", "left").withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(1.0)))
    lengths = weighed.groupBy("path", "unit").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"),
                                                  F.collect_set(F.when(F.col("idf").isNotNull(), F.col("word"))).alias("held"))
    products = (weighed.select("path", "unit", "weight", F.explode("templates").alias("t"))
                .groupBy("path", "unit", F.col("t.template").alias("template"))
                .agg(F.sum(F.col("weight") * F.col("t.weight")).alias("product")))
    cosine = F.round(F.col("product") / (F.col("length") * F.col("norm")), 9)
    near = (products.join(lengths, ["path", "unit"]).join(F.broadcast(norms), "template").withColumn("score", cosine)
            .where(F.col("score") >= least)
            .groupBy("path", "unit").agg(F.collect_list(F.struct("score", "license", "words")).alias("candidates"), F.first("held").alias("held")))
    return (near.select("path", F.explode(clearest(F.col("candidates"), F.col("held"))).alias("found"))
            .groupBy("path").agg(F.min(F.struct((-F.col("found.score")).alias("distance"), "found.license")).alias("best"))
            .select("path", "best.license", (-F.col("best.distance")).alias("score")))


def directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def inherited(files: DataFrame, own: DataFrame) -> DataFrame:
    """(dir, license, from_dir): for every directory the licence of the nearest one above or itself that has a licence file."""
    licensed = (own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE))
                .groupBy(directory(F.col("path")).alias("from_dir"))
                .agg(F.min(F.struct((-F.col("score")).alias("distance"), "license")).alias("best"))
                .select("from_dir", "best.license"))
    above = F.transform(F.sequence(F.lit(0), F.size("parts")), lambda n: F.array_join(F.slice("parts", 1, n), "/"))
    return (files.where(F.col("path").isNotNull()).select(directory(F.col("path")).alias("dir")).distinct()
            .withColumn("parts", F.split("dir", "/")).select("dir", F.explode(F.array_distinct(above)).alias("from_dir"))
            .join(licensed, "from_dir").groupBy("dir")
            .agg(F.max(F.struct(F.length("from_dir").alias("depth"), "from_dir", "license")).alias("nearest"))
            .select("dir", F.col("nearest.license").alias("license_above"), "nearest.from_dir"))


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """One row per file row: path, license, score, basis and from_dir.

    ``basis`` is ``own`` for a licence found in the file, with its cosine in
    ``score``, ``inherited`` for one taken from ``from_dir``, and null for a file
    without licence.  Rows with a null path lie in no directory and get none; rows
    that share a path get the best licence among them.  Null and empty texts have no
    licence of their own, texts of any length are read whole, and an empty table gives an
    empty result.  Further columns are ignored, whatever their names.
    """
    own = written(own_licenses(files, templates, least), "licenses")
    return (files.select("path", directory(F.col("path")).alias("dir")).join(own, "path", "left").join(inherited(files, own), "dir", "left")
            .select("path", F.coalesce("license", "license_above").alias("license"), "score",
                    F.when(F.col("license").isNotNull(), "own").when(F.col("license_above").isNotNull(), "inherited").alias("basis"),
                    F.when(F.col("license").isNull(), F.col("from_dir")).alias("from_dir")))
