"""Finding licence texts by the Dice coefficient over word bigrams.

A document is normalised to one run of words, whatever its line breaks, and
any part of it can match a licence template.  A template first meets the
documents that have enough of its bigrams anywhere.  There, the best passage
from each of the template's bigrams on is found.  Documents that lack the
words which every match must have are left out before that.

Licences of one family share most of their wording.  Where passages of several
licences overlap, the licence with the most bigrams in common has the passage.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.9

# What the BSD licences have in common.
BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met:"
)
BSD_NOTICE_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided with the"
    " distribution."
)

# Notices and key passages of common public licences: (identifier, text).
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    # all variants begin like this, so without the clauses that follow it names none
    ("BSD", BSD_OPENING),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", f"{BSD_OPENING} {BSD_NOTICE_CLAUSES}"),
    (
        "BSD-3-Clause",
        f"{BSD_OPENING} {BSD_NOTICE_CLAUSES} 3. Neither the name of the copyright holder nor the names of its"
        " contributors may be used to endorse or promote products derived from this software without specific prior"
        " written permission.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
        " option) any later version.",
    ),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation; either version 2.1 of the License, or"
        " (at your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or"
        " (at your option) any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or"
        " (at your option) any later version.",
    ),
)


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), " ")


def _bigrams(words: Column) -> Column:
    """The pairs of neighbouring words."""
    return F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.size(words)),
        lambda a, b: F.concat_ws(" ", a, b),
    )


def template_table(like: DataFrame, templates=TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``(license, template, least, most)``: each template's distinct bigrams
    and the bounds of a match.

    A coefficient of ``t`` between sets of ``a`` and ``b`` elements needs
    ``b`` between ``a * t / (2 - t)`` and ``a * (2 - t) / t``, and at least
    the former number in common.
    """
    texts = like.sparkSession.createDataFrame(list(templates), "license string, text string")
    sized = texts.select("license", F.array_distinct(_bigrams(_words(F.col("text")))).alias("template"))
    least, most = F.size("template") * threshold / (2 - threshold), F.size("template") * (2 - threshold) / threshold
    return sized.withColumn("least", F.ceil(least - 1e-9).cast("int")).withColumn("most", F.floor(most + 1e-9).cast("int"))


def _best_passages(bigrams: Column, template: Column, least: Column, most: Column) -> Column:
    """``(at, similarity, common, n)`` of the best passage from each of the
    template's bigrams on, where one has ``least`` of them: where it begins, its
    coefficient, the bigrams it shares and the distinct ones it has.

    A passage that begins with a bigram it has again later is no better than
    the one without its beginning, so it ends before that.  Its distinct
    bigrams in order are then the beginnings of one array.
    """

    # Nearly every passage ends within this many bigrams; only for the rest
    # is the whole text after their beginning looked at.
    reach = most * 4

    def distinct_from(run: Column) -> Column:
        return F.slice(
            F.array_distinct(F.when(run["again"] > 0, F.slice(run["near"], 1, run["again"])).otherwise(run["near"])), 1, most
        )

    def until_again(at: Column, length: Column) -> Column:
        near = F.slice(bigrams, at, length)
        again = F.array_position(F.slice(bigrams, at + 1, length - 1), F.get(bigrams, at - 1))
        return F.struct(at.alias("at"), near.alias("near"), again.cast("int").alias("again"))

    def whole(run: Column) -> Column:
        """The distinct bigrams of a run that ended too early."""
        open_ = (run["again"] == 0) & (F.size(run["found"]) < most) & (run["at"] + reach <= F.size(bigrams))
        rest = F.transform(F.array(run["at"]), lambda at: until_again(at, F.size(bigrams)))
        return F.when(open_, F.get(F.transform(rest, distinct_from), 0)).otherwise(run["found"])

    def passage(similarity: Column, common: Column, n: Column) -> Column:
        return F.struct(similarity.alias("similarity"), common.alias("common"), n.alias("n"))

    def longer(acc: Column, hit: Column) -> Column:
        n, common = acc["n"] + 1, acc["common"] + hit
        return F.struct(
            n.alias("n"),
            common.alias("common"),
            F.greatest(acc["best"], passage(2 * common / (n + F.size(template)), common, n)).alias("best"),
        )

    def best(found: Column) -> Column:
        return F.aggregate(
            found,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("common"), passage(F.lit(0.0), F.lit(0), F.lit(0)).alias("best")),
            lambda acc, pair: longer(acc, F.array_contains(template, pair).cast("int")),
            lambda acc: acc["best"],
        )

    starts = F.filter(
        F.transform(bigrams, lambda pair, i: F.when(F.array_contains(template, pair), i + 1)), lambda at: at.isNotNull()
    )
    near = F.transform(starts, lambda at: until_again(at, reach))
    ended = F.transform(near, lambda run: F.struct(run["at"], run["again"], distinct_from(run).alias("found")))
    runs = F.transform(ended, lambda run: F.struct(run["at"].alias("at"), whole(run).alias("found")))
    enough = F.filter(runs, lambda run: F.size(F.array_intersect(run["found"], template)) >= least)
    found = F.transform(enough, lambda run: F.struct(run["at"].alias("at"), best(run["found"]).alias("best")))
    return F.transform(found, lambda run: F.struct(run["at"].alias("at"), *(run["best"][c].alias(c) for c in ("similarity", "common", "n"))))


def _separate(passages: Column) -> Column:
    """The best of the passages that overlap, in the order of the text."""

    def add(acc: Column, p: Column) -> Column:
        last = F.get(acc, F.size(acc) - 1)
        overlap = p["at"] < last["at"] + last["n"]
        return (
            F.when(overlap & (p["similarity"] > last["similarity"]), F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(p)))
            .when(overlap, acc)
            .otherwise(F.concat(acc, F.array(p)))
        )

    # a typed empty array; naming the passages again would search for them twice
    none = F.array().cast("array<struct<at:int, similarity:double, common:int, n:int>>")
    return F.aggregate(passages, none, add)


def _own_passages(found: Column) -> Column:
    """``found(license, passages)`` of one text without the passages
    that overlap one of another licence with more bigrams in common."""

    def beaten(p: Column, rivals: Column) -> Column:
        return F.exists(
            rivals,
            lambda q: (q["common"] > p["common"]) & (q["at"] < p["at"] + p["n"]) & (p["at"] < q["at"] + q["n"]),
        )

    def own(one: Column) -> Column:
        others = F.filter(found, lambda other: other["license"] != one["license"])
        rivals = F.flatten(F.transform(others, lambda other: other["passages"]))
        return F.struct(
            one["license"].alias("license"),
            F.filter(one["passages"], lambda p: ~beaten(p, rivals)).alias("passages"),
        )

    return F.transform(found, own)


def _template_pairs(text: str) -> set[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def needed_words(templates=TEMPLATES, threshold: float = THRESHOLD) -> list[str]:
    """Words of which any matching passage has at least one.

    A match shares at least ``b * t / (2 - t)`` of a template's ``b`` bigrams.
    Of any larger number of bigrams than can be missing, one is shared; the
    longer word of each of them stands for it.
    """
    found = set()
    for _, text in templates:
        pairs = sorted(_template_pairs(text), key=lambda p: (-max(map(len, p)), p))
        missing = len(pairs) - ceil(len(pairs) * threshold / (2 - threshold) - 1e-9)
        found |= {max(pair, key=len) for pair in pairs[: missing + 1]}
    return sorted(found)


def scan_licenses(docs: DataFrame, templates=TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, license, similarity, n_passages)`` for ``docs(doc_id, text)``.

    One row per document and licence found, with the highest coefficient of
    any run of words and the number of separate passages that reach
    ``threshold``.  A passage that fits several licences counts for the one
    with which it shares the most bigrams, or for all that tie.  Documents without a licence, null and empty texts give no
    rows; rows repeated in ``docs`` count as one document's passages.  Other
    columns are ignored.
    """
    needed = "|".join(needed_words(templates, threshold))
    table = template_table(docs, templates, threshold)
    every = F.lit(sorted({" ".join(pair) for _, text in templates for pair in _template_pairs(text)}))
    passages = _best_passages(*map(F.col, ("bigrams", "template", "least", "most")))
    return (
        docs.where(F.rlike("text", F.lit(f"(?i)(?<![\\p{{L}}\\p{{N}}])(?:{needed})")))
        .select("doc_id", F.monotonically_increasing_id().alias("_row"), _words(F.col("text")).alias("words"))
        .select("doc_id", "_row", _bigrams(F.col("words")).alias("bigrams"))
        # most of a text's bigrams are in no template, so each template meets only the others
        .select("doc_id", "_row", "bigrams", F.array_intersect("bigrams", every).alias("known"))
        .join(F.broadcast(table), F.size(F.array_intersect("known", "template")) >= F.col("least"))
        .select(
            "doc_id",
            "_row",
            "license",
            F.filter(passages, lambda p: p["similarity"] >= threshold).alias("passages"),
        )
        # at most one entry for each template; a filter here would search for the passages twice
        .groupBy("_row", "doc_id")
        .agg(F.collect_list(F.struct("license", _separate(F.col("passages")).alias("passages"))).alias("found"))
        .select("doc_id", F.inline(_own_passages(F.col("found"))))
        .where(F.size("passages") > 0)
        .select("doc_id", "license", F.array_max(F.col("passages.similarity")).alias("similarity"), F.size("passages").alias("n"))
        .groupBy("doc_id", "license")
        .agg(F.max("similarity").alias("similarity"), F.sum("n").alias("n_passages"))
    )
