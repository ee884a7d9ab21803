"""Licence of every file: notices compared with templates by TF-IDF cosine, and
licence files that hold for the folders below them."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, functions as F

from textlens.llm.components import saved

# Notices as they stand in file headers and licence files, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0 public domain."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}
# Near relatives share most words. A notice has the words in the last place exactly if its licence's name has the part before them.
_TOLD_APART_BY = [
    ("GPL", "LGPL", r"(?i)\blesser\b|\blibrary general\b|\blgpl"),
    ("GPL", "AGPL", r"(?i)\baffero\b|\bagpl"),
    ("CC-BY", "-NC", r"(?i)non-?commercial|\bby-nc"),
    ("CC-BY", "-SA", r"(?i)share-?alike|-sa\b"),
    ("CC-BY", "-ND", r"(?i)no-?deriv|-nd\b"),
    ("BSD", "BSD-3", r"(?i)\bneither\b.{1,20}\bname|\b3-clause"),
]
# versions and numbers of clauses, but not years
_NUMBER = r"(?<![0-9.])([0-9](?:\.[1-9])?)(?![0-9])"
# every notice names itself by one of these
_CUE = r"(?i)licen[cs]|copyright|permission|permitted|public domain|SPDX"
# "under the X License, version N" or ", X License": a licence's name without the names and years around it
_GAP = r"""[\s/*#"'-]{1,12}"""
_NAMED = (r"(?i)(?:\bunder|[,:;(])(?:GAP)?(?:(?!licen[cs]e|under\b)[\p{L}\p{N}.]+GAP){1,10}licen[cs]e\b"
          r"(?:[\s/*#,(-]{0,12}v(?:ersion)?[\s/*#.]{0,12}[0-9]+(?:\.[0-9]+)*)?").replace("GAP", _GAP)
# a tag names its licence, or several joined by operators, exactly
_ID = r"(?:[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?|\([^()\n]+\))"
_TAG = rf"(?i:SPDX-License-Identifier):[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"\bv(?=[0-9])", "version "), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def _notices(text: Column) -> Column:
    """Lines, paragraphs, their sentences and named licences of the whole text that may be licence notices."""
    text = F.coalesce(text, F.lit(""))
    blocks = F.filter(F.concat(F.split(text, "\n"), F.split(text, r"\n[\s/*#;-]*\n")), lambda p: p.rlike(_CUE))
    sentences = F.flatten(F.transform(blocks, lambda p: F.split(p, r"(?<=[.!?])\s+")))
    parts = F.array_distinct(F.concat(blocks, sentences, F.regexp_extract_all(text, F.lit(_NAMED), F.lit(0))))
    return F.when(text.rlike(_CUE), F.filter(parts, lambda p: p.rlike(_CUE))).otherwise(F.array().cast("array<string>"))


def _agrees(notice: Column, licence: Column) -> Column:
    """Whether nothing in ``notice`` contradicts ``licence``: neither the words that tell relatives apart nor its number.

    The GPL and its relatives need a number, as texts without one name no version.
    """
    number = F.regexp_extract(licence, _NUMBER, 1)
    numbers = F.regexp_extract_all(notice, F.lit(_NUMBER), F.lit(1))
    same = (number == "") | F.array_contains(numbers, number) | ((F.size(numbers) == 0) & ~licence.contains("GPL"))
    for family, part, words in _TOLD_APART_BY:
        same &= ~licence.contains(family) | (licence.contains(part) == notice.rlike(words))
    return same


def _template_terms() -> tuple[list[tuple], float]:
    """Rows ``(term, idf, licence, template, weight)`` with unit template vectors, and the idf of a term in no template."""
    texts = [(name, i, Counter(re.findall(r"[^\W_]+", text.lower()))) for name, all_ in TEMPLATES.items() for i, text in enumerate(all_)]
    found_in = Counter(t for *_, counts in texts for t in counts)
    idf = {t: 1 + math.log((1 + len(texts)) / (1 + n)) for t, n in found_in.items()}
    rows = []
    for name, i, counts in texts:
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in counts.items()))
        rows += [(t, idf[t], name, i, n * idf[t] / norm) for t, n in counts.items()]
    return rows, 1 + math.log(1 + len(texts))


def notice_licences(notices: DataFrame, min_cosine: float = 0.6) -> DataFrame:
    """``(notice, licence, cosine)``: the closest template of each distinct ``notice``, if it is close enough.

    Templates that a notice contradicts don't count, so a relative without a
    template has no licence. Of equally close licences, the last name counts.
    A notice with an SPDX tag has the licence that the tag names, with or without a template, at cosine 1.
    Inverse document frequencies come from the templates, so a file's result
    doesn't depend on the other files.
    """
    rows, other_idf = _template_terms()
    spark = notices.sparkSession
    templates = spark.createDataFrame(rows, "term string, idf double, licence string, template int, weight double")
    known = F.create_map(*[F.lit(x) for name in TEMPLATES for x in (name.lower(), name)])
    tag = F.regexp_extract("notice", _TAG, 1)
    tagged = notices.where(tag != "").select("notice", F.coalesce(known[F.lower(tag)], tag).alias("licence"), F.lit(1.0).alias("cosine"))
    texts = notices.where(tag == "").select("notice", F.md5("notice").alias("id"))  # a row per term carries the digest, not the text
    counts = texts.select("id", F.explode(_terms(F.col("notice"))).alias("term")).groupBy("id", "term").count()
    # the templates are constants of this module, so both sides of these joins that are broadcast have a fixed size
    weighted = counts.join(F.broadcast(templates.select("term", "idf").distinct()), "term", "left").withColumn(
        "own", F.col("count") * F.coalesce("idf", F.lit(other_idf))).drop("idf")
    norms = weighted.groupBy("id").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("norm"))
    products = (weighted.join(F.broadcast(templates.drop("idf")), "term").groupBy("id", "licence", "template")
                .agg(F.sum(F.col("own") * F.col("weight")).alias("product")))
    cosine = F.round(F.col("product") / F.col("norm"), 9)
    best = F.max(F.struct("cosine", "licence"))
    close = products.join(norms, "id").where(cosine >= min_cosine).select("id", "licence", cosine.alias("cosine"))
    found = texts.join(close, "id").where(_agrees(F.col("notice"), F.col("licence"))).groupBy("notice").agg(best.alias("best"))
    return found.select("notice", "best.licence", "best.cosine").union(tagged)


def file_licences(files: DataFrame, path_col: str = "path", text_col: str = "text", min_cosine: float = 0.6) -> DataFrame:
    """``files`` without their text, with ``licence``, ``licence_from`` and ``cosine``.

    A notice in the file itself counts first (``notice``). Otherwise the file
    inherits from the nearest folder above it that holds a licence file
    (``folder``); of several in one folder the closest match counts. Files
    with neither, and those without a path or text and a notice, have nulls.
    Repeated rows stay repeated. Input columns named like the three new ones
    are replaced. A text with the first conditions of the BSD licences and the
    third has the 3-clause one.
    """
    new = ("licence", "licence_from", "cosine")
    notices = _notices(F.col(text_col))
    rows = files.select(F.struct(F.lit(0).alias("_"), *[c for c in files.columns if c not in (text_col, *new)]).alias("row"), F.col(path_col).alias("path"),
                        F.when(F.size(notices) > 0, notices).alias("notices")).withColumn("key", F.md5(F.to_json("notices")))
    rows = saved(rows.select("row", F.regexp_replace("path", "[^/]*$", "").alias("folder"), F.regexp_extract("path", "[^/]*$", 0).alias("name"),
                             "key", "notices"))
    lists = rows.where("key is not null").select("key", F.explode("notices").alias("notice")).distinct()
    licences = notice_licences(lists.select("notice").distinct(), min_cosine)
    best = F.struct("cosine", "licence")
    own = saved(lists.join(licences, "notice").groupBy("key").agg(
        F.when(F.bool_or(F.col("licence") == "BSD-3-Clause"), F.max(F.when(F.col("licence") != "BSD-2-Clause", best)))
        .otherwise(F.max(best)).alias("own")))
    found = rows.drop("notices").join(own, "key", "left")
    folders = saved(found.where(F.col("own").isNotNull() & F.col("name").rlike(_LICENCE_FILE)).groupBy("folder")
                    .agg(F.max("own").alias("licence")))
    return _inherit(found, folders).select("row.*", *[c.alias(n) for n, c in {
        "licence": F.coalesce("own.licence", "above.licence"),
        "licence_from": F.when(F.col("own").isNotNull(), "notice").when(F.col("above").isNotNull(), "folder"),
        "cosine": F.coalesce("own.cosine", "above.cosine")}.items()]).drop("_")


def _inherit(found: DataFrame, folders: DataFrame) -> DataFrame:
    """``found`` with ``above``: the licence of the nearest folder that has one, by a path join over distinct folders."""
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.struct(
        n.alias("depth"), F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))).alias("ancestor")))
    tree = found.where("folder is not null").select("folder").distinct().select("folder", F.explode(ancestors).alias("a"))
    nearest = (tree.select("folder", "a.*").join(folders.select(F.col("folder").alias("ancestor"), "licence"), "ancestor")
               .groupBy("folder").agg(F.max_by("licence", "depth").alias("above")))
    return found.join(saved(nearest), "folder", "left")
