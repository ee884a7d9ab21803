import math
import re

from textlens.llm import licences

APACHE = "Licensed under the Apache License, Version 2.0."


def test_notices_and_inheritance(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License.", "MIT", "notice"),
        ("a/x.txt", "nothing here", "MIT", "folder"),
        ("a/b/c/deep.txt", None, "MIT", "folder"),
        ("a/b/COPYING.txt", "words\n\n# This program is free software: you can redistribute it and/or modify it under the terms of the\n"
         "# GNU General Public License as published by the Free Software Foundation, either version 3 of the License,\n"
         "# or (at your option) any later version.\n\nmore", "GPL-3.0", "notice"),
        ("a/b/c/d/deeper.txt", "", "GPL-3.0", "folder"),
        ("a/b/own.py", f"# {APACHE}\ncode", "Apache-2.0", "notice"),
        ("ab/other.txt", "my driving licence is lost", None, None),
        ("top.txt", "x", None, None),
        (None, APACHE, "Apache-2.0", "notice"),
        (None, "x", None, None),
        ("a/long.txt", "long text " * 50_000 + "\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "notice"),
        ("a/twice.txt", "same", "MIT", "folder"), ("a/twice.txt", "same", "MIT", "folder"),
    ]
    rows[2] = ("a/z/c/deep.txt", None, "MIT", "folder")
    files = spark.createDataFrame([(p, t, "k") for p, t, *_ in rows], "path string, text string, folder string")
    got = sorted([(r.path, r.licence, r.licence_from) for r in licences.file_licences(files).collect()], key=repr)
    assert got == sorted([(p, name, how) for p, _, name, how in rows], key=repr)
    assert licences.file_licences(files.limit(0)).count() == 0


def test_each_template_is_closest_to_itself(spark):
    texts = [(t, name) for name, all_ in licences.TEMPLATES.items() for t in all_]
    found = {r.notice: (r.licence, r.cosine) for r in licences.notice_licences(spark.createDataFrame(texts, "notice string, name string")).collect()}
    assert found == {t: (name, 1.0) for t, name in texts}


def test_notices_with_other_text_around_them(spark):
    # made-up people and projects
    expected = {
        "Copyright (c) 2019 Jane Doe. Released under the MIT License.": "MIT",
        "Copyright (c) 2019 Jane Doe, released under the MIT License": "MIT",
        "Copyright 2021 Jane Doe and the Frob authors, MIT License": "MIT",
        "# Frob (c) 2020 Jane Doe is distributed under the terms of the MIT license, see the file beside this one": "MIT",
        "// Copyright 2018 Frob Inc. All rights reserved. Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Frob by Jane Doe, 2017, is made available under the Apache\n * License, Version 2.0, to all who ask for it": "Apache-2.0",
        "Frob, (c) 2016 Jane Doe of Frobton, is under the GNU General Public License, version 2, like all her work": "GPL-2.0",
        "Frob, (c) 2016 Jane Doe of Frobton, is under the GNU General Public License v3, like all her work": "GPL-3.0",
        "/* SPDX-License-Identifier: MIT */": "MIT",
        "# Copyright 2020 Jane Doe  SPDX-License-Identifier: apache-2.0": "Apache-2.0",
        "<!-- SPDX-License-Identifier: EUPL-1.2 -->": "EUPL-1.2",
        "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND CC-BY-4.0": "(MIT OR Apache-2.0) AND CC-BY-4.0",
        "released under the same license as the work it is based on": None,
        "software distributed under the License is distributed on an as is basis": None,
        "She drove, without a driving licence, under the bridge. Her fishing licence was lost.": None,
    }
    files = spark.createDataFrame([(f"{i}/x", t) for i, t in enumerate(expected)], "path string, text string")
    got = {int(r.path.split("/")[0]): r.licence for r in licences.file_licences(files).collect()}
    assert {t: got[i] for i, t in enumerate(expected)} == expected


def test_near_relatives_are_told_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n\n"
           "2. Redistributions in binary form must reproduce the above copyright notice.")
    expected = {
        gnu.format("library", "Lesser ", "2.1"): "LGPL-2.1",
        gnu.format("library", "Lesser ", "3"): "LGPL-3.0",
        gnu.format("program", "Affero ", "3"): "AGPL-3.0",
        gnu.format("program", "", "2"): "GPL-2.0",
        gnu.format("program", "", "3"): "GPL-3.0",
        "BSD 2-Clause License": "BSD-2-Clause",
        "BSD 3-Clause License": "BSD-3-Clause",
        "BSD 4-Clause License": None,
        bsd: "BSD-2-Clause",
        bsd + "\n\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.": "BSD-3-Clause",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": None,
        "This work is licensed under a Creative Commons Attribution 3.0 International License.": None,
        "This work is licensed under the GNU General Public License.": None,
    }
    files = spark.createDataFrame([(f"{i}/x", t, "own", 7) for i, t in enumerate(expected)], "path string, text string, licence string, cosine int")
    found = licences.file_licences(files)
    assert found.columns == ["path", "licence", "licence_from", "cosine"]
    got = {int(r.path.split("/")[0]): r.licence for r in found.collect()}
    assert {t: got[i] for i, t in enumerate(expected)} == expected


def _cosine(notice: str, template: str, idf: dict, other: float) -> float:
    def vector(text):
        words = re.findall(r"[^\W_]+", re.sub(r"\bv(?=[0-9])", "version ", text.lower()))
        return {w: words.count(w) * idf.get(w, other) for w in words}
    a, b = vector(notice), vector(template)
    return sum(x * b.get(w, 0) for w, x in a.items()) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))


def test_cosines_equal_brute_force(spark):
    texts = [t for all_ in licences.TEMPLATES.values() for t in all_]
    held = [set(re.findall(r"[^\W_]+", t.lower())) for t in texts]
    idf = {w: 1 + math.log((1 + len(texts)) / (1 + sum(w in h for h in held))) for w in set().union(*held)}
    notices = [" ".join(t.split()[i:]) + " and more" for t in texts for i in (0, 1, 3)]
    found = licences.notice_licences(spark.createDataFrame([(n,) for n in set(notices)], "notice string"), 0.5).collect()
    assert len(found) > 40
    for r in found:
        best = max(_cosine(r.notice, t, idf, 1 + math.log(1 + len(texts))) for t in licences.TEMPLATES[r.licence])
        assert abs(r.cosine - best) < 1e-6
