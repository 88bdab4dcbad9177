"""Licences of files, from notices in their text and from licence files above them.

Passages of a text are compared with the notices of a template table by the cosine
of their TF-IDF weights, with document frequencies counted over all files. Only
texts that share one of a notice's rarest words need to be compared: without any
of these, the cosine stays below ``SIMILARITY`` whatever else they share. Passages
are lines and groups of lines, and the words around a rare one that would be the
notice if the text had it there, wherever its lines break.

Notices of related licences differ in a word or two, such as a version. A passage must
therefore have one of the words that set a notice apart from each notice close to it, and
the licence's name if the notice has it. Of several notices the one counts of which most
is there and least is missing.

A file without a notice takes the licence of the nearest directory above it that has
a licence file with one. Directories are joined by their paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored

SIMILARITY = 0.6
# Words and numbers; the v of a version such as v2.1 is left out.
WORD = r"(?!v\p{N})[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"
# Statements that something is not under a licence.
DENIED = r"(?i)\b(?:not|never)\s+(?:\w+\s+)?(?:licensed|released|distributed|available)\s+under\b[^.;\n]*"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"
# A notice may run over several lines: how many lines before one with a rare
# word to begin at, and how many to take.
WINDOWS = [(0, 1), (0, 3), (2, 8), (6, 16)]

NOTICES_SQL = """
SELECT * FROM VALUES
    ('AGPL-3.0', 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version'),
    ('AGPL-3.0', 'This work is licensed under the GNU Affero General Public License, version 3'),
    ('Apache-2.0', 'Licensed under the Apache License, Version 2.0'),
    ('Apache-2.0', 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ('BSD-2-Clause', 'Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.'),
    ('BSD-3-Clause', 'Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met'),
    ('BSD-3-Clause', 'Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.'),
    ('CC-BY-4.0', 'Licensed under CC BY 4.0'),
    ('CC-BY-4.0', 'This work is licensed under a Creative Commons Attribution 4.0 International License'),
    ('CC-BY-NC-4.0', 'Licensed under CC BY-NC 4.0'),
    ('CC-BY-NC-4.0', 'This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License'),
    ('CC-BY-SA-4.0', 'Licensed under CC BY-SA 4.0'),
    ('CC-BY-SA-4.0', 'This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License'),
    ('GPL-2.0', 'This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version'),
    ('GPL-2.0', 'This work is licensed under the GNU General Public License, version 2'),
    ('GPL-3.0', 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version'),
    ('GPL-3.0', 'This work is licensed under the GNU General Public License, version 3'),
    ('ISC', 'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies'),
    ('LGPL-2.1', 'This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version'),
    ('LGPL-2.1', 'This work is licensed under the GNU Lesser General Public License, version 2.1'),
    ('LGPL-3.0', 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version'),
    ('LGPL-3.0', 'This work is licensed under the GNU Lesser General Public License, version 3'),
    ('MIT', 'Released under the MIT License'),
    ('MIT', 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ('MPL-2.0', 'This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0')
AS notices(license, notice)
"""


def notices(spark: SparkSession) -> DataFrame:
    """Short notices of common licences."""
    return spark.sql(NOTICES_SQL)


def file_licenses(files: DataFrame, templates: DataFrame) -> DataFrame:
    """One row per row of ``files``: ``doc_id, path, license, score, license_path``.

    ``files`` needs ``doc_id``, ``path`` and ``text``, ``templates`` a
    ``license`` and its ``notice``. ``license_path`` is the file itself if it
    has a notice, else the directory it takes its licence from; all three are
    null if neither exists. Of several notices the one counts of which most is
    there, then the most similar, then the first licence by name. A null text has no notice and a null path no
    directory; repeated rows each get a result.
    """
    own = stored(own_licenses(files, templates), "licenses")
    parent = F.regexp_extract("path", "^(.*)/", 1)
    is_license_file = F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENSE_FILE)
    declared = own.filter(is_license_file & F.col("license").isNotNull())
    declared = declared.groupBy(parent.alias("above")).agg(F.min(best()).alias("best"))
    folders = own.filter("license is null and path is not null").select(parent.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(declared, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "best")).alias("near"))
    )
    rows = own.withColumn("folder", F.when(F.col("license").isNull(), parent))
    return rows.join(stored(nearest, "licenses"), "folder", "left").select(
        "doc_id",
        "path",
        F.coalesce("license", "near.best.license").alias("license"),
        F.coalesce("score", "near.best.score").alias("score"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("license_path"),
    )


def best() -> Column:
    """The most similar notice first, then the first licence by name."""
    return F.struct((-F.col("score")).alias("order"), "license", "score")


def own_licenses(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id, path, license, score`` by the notices in the texts themselves."""
    count = files.count()
    counted = files.select(F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    counted = stored(counted.groupBy("word").agg(F.count("*").alias("files")), "licenses")
    known = templates.distinct().select("license", F.monotonically_increasing_id().alias("notice"), words(F.col("notice")).alias("words"))
    known = stored(known, "licenses")
    notice_words = known.select("license", "notice", F.explode("words").alias("word"))
    notice_words = notice_words.groupBy("license", "notice", "word").agg(F.count("*").alias("times"))
    rarity = word_rarity(counted, notice_words.select("word").distinct(), count)
    weighted = stored(template_weights(notice_words.join(rarity, "word")), "licenses")
    keys = weighted.filter("is_key").join(known, "notice").select("word", "words").collect()  # from templates only
    places: dict[str, set[tuple[int, int]]] = {}
    for word, notice in keys:
        places.setdefault(word, set()).update((i, len(notice)) for i, other in enumerate(notice) if other == word)
    passages = notice_passages(F.col("text"), places).alias("passages")
    rows = stored(files.select("doc_id", "path", F.monotonically_increasing_id().alias("row"), passages), "licenses")
    passages = rows.select("row", F.explode("passages").alias("passage"))
    # Words are counted by the short number of a passage, not by its text.
    noticed = passages.select("passage").distinct().withColumn("number", F.monotonically_increasing_id())
    noticed = stored(noticed, "licenses")
    vocabulary = noticed.select(F.explode(words(F.col("passage"))).alias("word")).distinct()
    scored = score_passages(noticed, weighted, setting_apart(weighted), word_rarity(counted, vocabulary, count))
    found = passages.join(scored.join(noticed, "number"), "passage")
    found = found.groupBy("row", "license").agg(F.max("fit").alias("fit"), F.max("score").alias("score"))
    found = found.groupBy("row").agg(F.min(F.struct(-F.col("fit"), -F.col("score"), "license", "score")).alias("best"))
    return rows.join(found, "row", "left").select("doc_id", "path", "best.license", "best.score")


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def rarity_of(files_with_word: Column, count: int) -> Column:
    """Inverse document frequency; a word that no file has weighs the most."""
    return F.log((1 + count) / (1 + files_with_word)) + 1


def word_rarity(counted: DataFrame, vocabulary: DataFrame, count: int) -> DataFrame:
    """``word, rarity`` of each word of the vocabulary over all files."""
    files_with_word = F.coalesce("files", F.lit(0))
    return vocabulary.join(counted, "word", "left").select("word", rarity_of(files_with_word, count).alias("rarity"))


def template_weights(known: DataFrame) -> DataFrame:
    """Weights of each notice's words, of length one together, and which of them are its rarest.

    The words that are not, taken together, are shorter than ``SIMILARITY``. A
    passage that shares only these cannot be more similar than that.
    """
    own = F.col("times") * F.col("rarity")
    notice = Window.partitionBy("notice")
    commoner = notice.orderBy("rarity", "word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = known.withColumn("weight", own / F.sqrt(F.sum(own * own).over(notice)))
    is_key = F.sum(F.col("weight") * F.col("weight")).over(commoner) >= SIMILARITY**2 - 1e-9
    whole = F.sum(F.col("times") * F.col("rarity")).over(notice)
    return known.select("license", "notice", "word", "times", "weight", whole.alias("whole"), is_key.alias("is_key"))


def setting_apart(weighted: DataFrame) -> DataFrame:
    """``notice, apart``: lists of words of which a passage must have one each.

    They are the words that a close notice of another licence lacks, for each such
    notice, and each part of the licence's own name that the notice has.
    """
    other = weighted.select("word", *(F.col(c).alias(f"other_{c}") for c in ("license", "notice", "weight")))
    close = weighted.join(other, "word").filter("license <> other_license").groupBy("notice", "other_notice")
    close = close.agg(F.sum(F.col("weight") * F.col("other_weight")).alias("cosine")).filter(F.col("cosine") >= SIMILARITY)
    vocabulary = weighted.groupBy("notice").agg(F.collect_set("word").alias("words"))
    others = vocabulary.select(F.col("notice").alias("other_notice"), F.col("words").alias("other_words"))
    apart = close.join(vocabulary, "notice").join(others, "other_notice")
    apart = apart.select("notice", F.array_except("words", "other_words").alias("only")).filter(F.size("only") > 0)
    named = weighted.filter(F.array_contains(F.split(F.lower("license"), "-"), F.col("word")))
    apart = apart.union(named.select("notice", F.array("word")))
    return apart.groupBy("notice").agg(F.collect_set("only").alias("apart"))


def notice_passages(text: Column, places: dict[str, set[tuple[int, int]]]) -> Column:
    """Groups of lines and windows of words around each of the key words.

    ``places`` has for each key word how many words a notice has before it and in all.
    """
    wanted = F.array(*map(F.lit, places)).cast("array<string>")
    has_key = F.arrays_overlap(words(text), wanted)
    text = F.regexp_replace(text, DENIED, " ")
    lines = F.split(text, "\r?\n")
    with_key = F.filter(F.sequence(F.lit(1), F.size(lines)), lambda n: F.arrays_overlap(words(lines[n - 1]), wanted))

    def around(n: Column) -> Column:
        first = [F.greatest(F.lit(1), n - before) for before, _ in WINDOWS]
        return F.array(*[F.array_join(F.slice(lines, a, size), " ") for a, (_, size) in zip(first, WINDOWS)])

    def windows(found: Column) -> Column:
        """For each word of a text, the windows around it if it is a key word."""
        return F.transform(found, lambda word, i: F.when(F.array_contains(wanted, word), F.transform(
            near[word], lambda place: F.array_join(F.slice(found, F.greatest(F.lit(1), i + 1 - place["before"]), place["size"]), " ")
        )))

    groups = F.transform(with_key, around)
    if places:
        near = F.create_map(*(column for word, known in places.items() for column in (
            F.lit(word), F.array(*(F.struct(F.lit(a).alias("before"), F.lit(n).alias("size")) for a, n in sorted(known)))
        )))
        # Within the outer array the words are taken from the text only once.
        by_word = F.transform(F.array(words(text)), windows)[0]
        groups = F.concat(groups, F.filter(by_word, lambda found: found.isNotNull()))
    return F.when(has_key, F.array_distinct(F.flatten(groups)))


def score_passages(passages: DataFrame, known: DataFrame, apart: DataFrame, rarity: DataFrame) -> DataFrame:
    """``number, license, score, fit`` of passages that are similar enough to a notice.

    ``fit`` is the weight of the notice's words that are there, less that of the missing ones.
    """
    counted = passages.select("number", F.explode(words(F.col("passage"))).alias("word"))
    counted = stored(counted.groupBy("number", "word").agg(F.count("*").alias("n")).join(rarity, "word"), "licenses")
    own = F.col("n") * F.col("rarity")
    lengths = counted.groupBy("number").agg(F.sqrt(F.sum(own * own)).alias("length"))
    only = apart.select("notice", F.explode(F.flatten("apart")).alias("word")).distinct().withColumn("telling", F.col("word"))
    shared = counted.join(known.join(only, ["notice", "word"], "left"), "word").groupBy("number", "license", "notice", "whole")
    shared = shared.agg(
        F.sum(own * F.col("weight")).alias("product"),
        F.sum(F.least("n", "times") * F.col("rarity")).alias("there"),
        F.collect_set("telling").alias("telling"),
    )
    scored = shared.join(lengths, "number").withColumn("score", F.col("product") / F.col("length"))
    scored = scored.filter(F.col("score") >= SIMILARITY).join(apart, "notice", "left")
    scored = scored.filter(F.expr("apart is null or forall(apart, only -> arrays_overlap(only, telling))"))
    return scored.select("number", "license", "score", F.round(2 * F.col("there") - F.col("whole"), 6).alias("fit"))
