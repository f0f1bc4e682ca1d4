"""Find the licence of every file in a tree, from notices in the files and in their folders.

Lines, and stretches of long lines that begin like a template, are compared with licence
templates by the cosine of sparse TF-IDF vectors.  A file takes the licence of its best matching line; a file without one
inherits from the nearest folder above it that holds a licence file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ratinglens.llm.text import let, words
from ratinglens.session import materialize

# Usual one-line notices by SPDX identifier.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "SPDX-License-Identifier: GPL-3.0-or-later",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
}
MIN_COSINE = 0.7
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[^/]*)?$"


def _terms(text: Column) -> Column:
    """Lower-case words without the punctuation around them; versions and hyphens stay whole."""
    return F.array_remove(F.transform(words(F.lower(text)), lambda w: F.regexp_replace(
        w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")), "")


def template_lines(df: DataFrame, templates: Mapping[str, list[str]]) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [(name, i, text) for name, texts in templates.items() for i, text in enumerate(texts)],
        "license string, line int, text string")


def template_vectors(df: DataFrame, templates: Mapping[str, list[str]]) -> DataFrame:
    """(term, idf, postings): per term the templates that hold it, with their unit weights."""
    lines = template_lines(df, templates)
    n = sum(map(len, templates.values()))
    counts = (lines.select("license", "line", F.explode(_terms(F.col("text"))).alias("term"))
              .groupBy("license", "line", "term").agg(F.count(F.lit(1)).alias("tf")))
    idf = counts.groupBy("term").agg((F.log(F.lit(n + 1.0) / (F.count(F.lit(1)) + 1)) + 1).alias("idf"))
    weighted = counts.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(W.partitionBy("license", "line")))
    return weighted.withColumn("w", F.col("w") / norm).groupBy("term", "idf").agg(
        F.collect_list(F.struct("license", "line", "w")).alias("postings"))


def notice_windows(terms: Column, templates: DataFrame) -> Column:
    """Parts of a line to compare, as arrays of terms: a short line as a whole, and from every word
    that begins a template as many words as that template has.

    A line of over twice the longest template's words is too long to match as a whole.
    """
    begins = [(row["first"], row["n"]) for row in templates.select(_terms(F.col("text")).alias("terms")).select(
        F.col("terms")[0].alias("first"), F.size("terms").alias("n")).distinct().collect()]
    known = F.array(*(F.struct(F.lit(first).alias("first"), F.lit(n).alias("n")) for first, n in sorted(begins)))
    firsts, longest = F.array(*(F.lit(first) for first in sorted({b[0] for b in begins}))), max(n for _, n in begins)

    def windows(own: Column) -> Column:
        places = F.filter(F.sequence(F.lit(1), F.greatest(F.size(own), F.lit(1))),
                          lambda i: F.array_contains(firsts, F.get(own, i - 1)))
        found = F.flatten(F.transform(places, lambda i: F.transform(
            F.filter(known, lambda b: b["first"] == F.get(own, i - 1)), lambda b: F.slice(own, i, b["n"]))))
        return F.when(F.size(own) <= 2 * longest, F.array_append(found, own)).otherwise(found)

    return let(terms, windows)


def may_match(terms: Column, vectors: DataFrame, min_cosine: float) -> Column:
    """Whether a line shares enough terms with some template to reach ``min_cosine``.

    The cosine is at most the length of the template's part that the line
    shares, so a line needs as many of its terms as the heaviest ones take to get there.
    """
    templates: dict[tuple, dict[str, float]] = {}
    for row in vectors.collect():  # as many rows as the templates have terms
        for p in row["postings"]:
            templates.setdefault((p["license"], p["line"]), {})[row["term"]] = p["w"] ** 2
    needs = []
    for weights in templates.values():
        least, reached = 0, 0.0
        for weight in sorted(weights.values(), reverse=True):
            if reached >= min_cosine ** 2 - 1e-9:
                break
            least, reached = least + 1, reached + weight
        needs.append(F.struct(F.array(*map(F.lit, sorted(weights))).alias("terms"), F.lit(max(2, least)).alias("least")))
    return let(terms, lambda own: F.exists(
        F.array(*needs), lambda t: F.size(F.array_intersect(t["terms"], own)) >= t["least"]))


def license_lines(files: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES,
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """(path, license, cosine): the best matching line of each file that has one above ``min_cosine``."""
    vectors = materialize(template_vectors(files, templates), "license_terms")
    unseen = float(vectors.agg(F.max("idf")).first()[0])
    parts = notice_windows(_terms(F.col("text")), template_lines(files, templates))
    lines = (files.where("path IS NOT NULL").select("path", F.explode_outer(F.split("text", "\n")).alias("text"))
             .select("path", F.explode(parts).alias("terms")).where(may_match(F.col("terms"), vectors, min_cosine))
             .select("path", F.xxhash64("terms").alias("line_"), "terms").distinct())
    counts = (lines.select("path", "line_", F.explode("terms").alias("term"))
              .groupBy("path", "line_", "term").agg(F.count(F.lit(1)).alias("tf")))
    # The template table is as large as the templates, whatever the corpus.
    weighted = counts.join(F.broadcast(vectors), "term", "left").withColumn(
        "w", F.col("tf") * F.coalesce("idf", F.lit(unseen)))
    norms = weighted.groupBy("path", "line_").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    dots = (weighted.select("path", "line_", "w", F.explode("postings").alias("p"))
            .groupBy("path", "line_", "p.license", "p.line").agg(F.sum(F.col("w") * F.col("p.w")).alias("dot"), F.count(F.lit(1)).alias("n_shared"))
            .where(F.col("n_shared") > 1))  # a word alone, such as the German "mit", states nothing
    matches = dots.join(norms, ["path", "line_"]).withColumn("cosine", F.round(F.col("dot") / F.col("norm"), 9))
    best = F.max(F.struct("cosine", "license"))
    return (matches.where(F.col("cosine") >= min_cosine).groupBy("path").agg(best.alias("best"))
            .select("path", "best.license", "best.cosine"))


def scan_licenses(files: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES,
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """``files`` with license, cosine and license_from added: the path of the file that states the licence.

    ``files`` has a unique path, with ``/`` between folders, and text.  All
    three columns are null where neither the file nor a licence file in a folder
    above states one.  Ties go to the licence whose name sorts last.  Files with a null path and null
    texts state nothing; columns named like the new ones are replaced.
    """
    files = files.drop("license", "cosine", "license_from")
    stated = materialize(license_lines(files, templates, min_cosine), "stated_licenses")
    own = stated.select(F.col("path").alias("own_path"), F.col("license").alias("own_license"),
                        F.col("cosine").alias("own_cosine"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    rules = (stated.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("folder"))
             .agg(F.max(F.struct("cosine", "license", "path")).alias("rule")))
    # Folders are far fewer than files: each looks up its ancestors once, and files join their folder.
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    inherited = (files.where("path IS NOT NULL").select(folder.alias("folder")).distinct()
                 .select(F.col("folder").alias("in_folder"), F.explode(F.array_distinct(ancestors)).alias("folder"))
                 .join(rules, "folder").groupBy("in_folder")
                 .agg(F.max_by("rule", F.length("folder")).alias("rule")))
    inherited = materialize(inherited, "folder_licenses")
    # The input travels as one column, so its names cannot clash with the helpers'.
    return (files.select("path", F.struct("*").alias("file")).withColumn("folder", folder)
            .join(own, F.col("path") == F.col("own_path"), "left")
            .join(inherited, F.col("folder") == F.col("in_folder"), "left")
            .select("file.*", F.coalesce("own_license", "rule.license").alias("license"),
                    F.coalesce("own_cosine", "rule.cosine").alias("cosine"),
                    F.coalesce("own_path", "rule.path").alias("license_from")))
