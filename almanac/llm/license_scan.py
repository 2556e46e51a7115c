"""License notices in documents, by MinHash bands over overlapping text windows.

Documents are cut into windows of a few shingles that overlap, and so are the notices sought, there
at every position.  Each window has one MinHash value per band; a document and a notice that agree in
a band of any window are compared by the exact share of the notice's shingles in the document.

``window_for`` chooses windows so short that a document which holds 80% of a notice's shingles, however
the changed ones are spread, holds a whole window of it unchanged.  Equal windows agree in every band, so
such a notice is always retrieved; more bands than one find windows that are themselves a little changed.
"""

from __future__ import annotations

from math import ceil, floor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.shingles import MIN_CONTAINMENT, verified, with_shingles
from almanac.llm.tables import written

# Notices, standard headers and telling passages of public licenses, with the license's SPDX name.  Passages are
# cut so that those of another version or a sister license share less than 80% of their shingles.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    # Opens the licenses of two and of three clauses alike; the passages below tell them apart.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("GPL-2.0", "the terms of the GNU General Public License as published by the Free Software Foundation; either "
                "version 2 of the License"),
    ("GPL-2.0", "the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "the terms of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works. The "
                "licenses for most software"),
    ("AGPL-3.0", "the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License"),
    ("AGPL-3.0", "specifically designed to ensure cooperation with the community in the case of network server "
                 "software"),
    ("LGPL-2.1", "the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License"),
    ("LGPL-2.1", "This is the first released version of the Lesser GPL. It also counts as the successor of the GNU "
                 "Library Public License"),
    ("LGPL-3.0", "the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
                 "version 3 of the GNU General Public License"),
    ("Apache-2.0", '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined '
                   'by Sections 1 through 9 of this document'),
    ("BSD-2-Clause", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT "
                     "HOLDERS"),
    ("BSD-2-Clause", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE AUTHOR"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior "
                     "written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("MPL-2.0", "means each individual or legal entity that creates, contributes to the creation of, or owns Covered "
                "Software"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", 'the person associating CC0 with a Work (the "Affirmer"), to the extent that he or she is an owner of '
                'Copyright and Related Rights in the Work'),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Zlib", "The origin of this software must not be misrepresented; you must not claim that you wrote the original "
             "software"),
)


def notice_table(spark: SparkSession) -> DataFrame:
    """The notices as a table: notice_id, license, text."""
    rows = [(n, license_name, text) for n, (license_name, text) in enumerate(NOTICES)]
    return spark.createDataFrame(rows, "notice_id int, license string, text string")


def window_for(shingles: int, min_containment: float = MIN_CONTAINMENT) -> tuple[int, int]:
    """Shingles in a window, and shingles from one window's start to the next, for a notice of this size.

    If as many shingles are missing as may be, each by itself, the longest run of those left still
    covers a full window wherever the windows of the document start.
    """
    missing = floor(shingles * (1 - min_containment) + 1e-9)
    run = ceil((shingles - missing) / (missing + 1))
    return (2, 2) if run >= 3 else (1, 1)


def _windows(shingles: str, width: int, step: int) -> str:
    """SQL of the band values of every window of ``shingles``.

    The two bands order all hashes upwards and downwards, so their MinHash values are a window's least
    and greatest hash.  A complement keeps the values of wider windows apart from single shingles.
    """
    if width == 1:
        return shingles
    starts = f"sequence(0, size({shingles}) - 2, {step})"
    pair = f"{shingles}[i], {shingles}[i + 1]"
    return (f"CASE WHEN size({shingles}) >= 2 THEN flatten(transform({starts}, i -> array(~least({pair}), ~greatest({pair})))) "
            "ELSE CAST(array() AS array<bigint>) END")


def _rivals(templates: DataFrame, min_containment: float) -> DataFrame:
    """``notice_id``, ``rival``: notices of other licenses so alike that a text with one seems to hold the other."""
    shingles = templates.select("notice_id", "license", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    others = shingles.select(F.col("notice_id").alias("rival"), F.col("license").alias("other"), "shingle")
    shared = shingles.join(others, "shingle").filter("license <> other").groupBy("notice_id", "rival", "size").count()
    return shared.filter(F.col("count") >= F.col("size") * min_containment).select("notice_id", "rival")


def license_notices(docs: DataFrame, notices: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """doc_id, license, notice_id, containment for every notice that a document contains.

    Of notices that differ in a word or two, such as those of two versions of a license, only the one that the
    document holds more of is listed; both are if it holds as much of each.

    ``notices`` has notice_id, license and text, and is small: it is sent to every task.  Case and
    punctuation don't matter.  Notices of fewer than five words match nothing; null and empty documents
    contain nothing.  Rows of ``docs`` with equal ids count as one document.
    """
    templates = written(
        with_shingles(notices.select("notice_id", "license", F.col("text").alias("__text")), "__text", "all")
        .select("notice_id", "license", "all", F.array_distinct("all").alias("shingles")), "notices").filter("size(all) > 0")
    sizes = [row[0] for row in templates.select(F.size("all")).distinct().collect()]
    plans = {size: window_for(size, min_containment) for size in sizes}
    plans = plans or {1: (1, 1)}

    def of_size(size: int) -> F.Column:
        return F.expr(_windows("all", plans[size][0], 1))

    keys = F.coalesce(*(F.when(F.size("all") == size, of_size(size)) for size in plans), F.expr("CAST(array() AS array<bigint>)"))
    sought = templates.select("notice_id", F.explode(F.array_distinct(keys)).alias("value"))
    # The notices' windows are few: each document is held against all of them where it is read, and
    # only values that agree leave the row.
    values = F.array(*(F.lit(row[0]) for row in sought.select("value").distinct().collect())).cast("array<bigint>")
    windows = F.expr("concat(" + ", ".join(_windows("all", *plan) for plan in sorted(set(plans.values()))) + ")")
    candidates = (
        with_shingles(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("__text")), "__text", "all")
        .select("doc_id", F.explode_outer(F.array_intersect(windows, values)).alias("value"))
        .join(F.broadcast(sought), "value").select("doc_id", "notice_id").distinct()
    )
    found = verified(docs, written(candidates, "candidates"), templates.select("notice_id", "shingles"), "notice_id",
                     doc_id, text, min_containment)
    found = written(found, "notices-found")
    better = found.select("doc_id", F.col("notice_id").alias("rival"), F.col("containment").alias("rival_containment"))
    beaten = (found.join(_rivals(templates, min_containment), "notice_id")
              .join(better.withColumnRenamed("doc_id", "other_doc"), "rival")
              .filter(F.col("doc_id").eqNullSafe(F.col("other_doc")) & (F.col("rival_containment") > F.col("containment")))
              .select(F.col("doc_id").alias("beaten_doc"), F.col("notice_id").alias("beaten_notice")))
    found = found.join(beaten, F.col("doc_id").eqNullSafe(F.col("beaten_doc")) & (F.col("notice_id") == F.col("beaten_notice")), "left_anti")
    return found.join(templates.select("notice_id", "license"), "notice_id").select(
        "doc_id", "license", "notice_id", "containment")
