"""Licence notices as their publishers word and wrap them."""

from __future__ import annotations

import random
import re
import textwrap

import pytest

from lakebank.llm import licenses

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
GPL = """    This program is free software{0} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{1} either version {2} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""
NOTICES = {
    ("mit-grant", "mit-condition"): """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    ("isc-grant",): """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    ("bsd-grant", "bsd-source", "bsd-binary"): BSD,
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"): BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
""",
    ("apache-notice",): """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
""",
    ("apache-name",): """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
""",
    ("gpl-free", "gpl3-terms"): GPL.format(":", ",", 3),
    ("gpl-free", "gpl-terms", "gpl3-version"): GPL.format(";", ";", 3),
    ("gpl-free", "gpl-terms", "gpl2-version"): GPL.format(";", ";", 2),
    ("gpl-free", "lgpl-terms", "lgpl21-version"): """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
""",
    ("gpl-free", "lgpl3-terms"): GPL.replace("General", "Lesser General").format(":", ",", 3),
    ("gpl-free", "agpl3-terms"): GPL.replace("General", "Affero General").format(":", ",", 3),
    ("unlicense",): """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.
""",
    ("mpl2-notice",): """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
}


def commented(text: str, first: str, each: str, last: str) -> str:
    return "\n".join([first, *[f"{each} {line}".rstrip() for line in text.splitlines()], last, "x = 1"])


STYLES = {"plain": None, "hash": ("#!/bin/sh", "#", "#"), "slashes": ("", "//", ""), "stars": ("/*", " *", " */"),
          "javadoc": ("/**", "  *", "  **/"), "dashes": ("", "--", "")}


@pytest.mark.parametrize("style", STYLES)
def test_every_rule_fits_its_notice(spark, style):
    rows = []
    for name, rule in licenses.RULES:
        if tuple(rule) in NOTICES:
            notices = [NOTICES[tuple(rule)]]
        else:
            assert len(rule) == 1
            notices = [textwrap.fill(s, 200 if rule[0].startswith("spdx") else 30, break_long_words=False) + ".\n" for s in licenses.SENTENCES[rule[0]]]
        rows += [(name, f"Copyright (C) 2020 The Authors\n\n{n}") for n in notices]
    if STYLES[style]:
        rows = [(name, commented(text, *STYLES[style])) for name, text in rows]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r["doc_id"], r["licenses"]) for r in found] == [(name, [name]) for name, _ in rows]


def test_notices_that_name_their_owner(spark):
    # Made-up owners.
    whole = NOTICES["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]
    owners = ["Example Inc.", "Example, Ltd.", "the University of Nowhere", "the copyright holders"]
    rows = [(o, commented(whole.replace("the copyright holder nor", f"{o} nor"), "/*", " *", " */")) for o in owners]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r["doc_id"], r["licenses"]) for r in found] == [(o, ["BSD-3-Clause"]) for o in owners]


def licences_in_order(text: str | None) -> list[str]:
    """The licences of a text, found one sentence and one rule at a time."""
    known = {licenses.normalise(s): name for name, sentences in licenses.SENTENCES.items() for s in sentences}
    bare, out = re.sub(licenses.COMMENT_MARK, "", text or ""), []
    runs = [[known.get(licenses.normalise(s)) for s in re.split(cut, bare)] for cut in (licenses.SENTENCE_END, licenses.LINE_END)]
    for name, rule in licenses.RULES:
        for run in runs:
            left = iter(run)
            if all(any(s == wanted for s in left) for wanted in rule) and name not in out:
                out.append(name)
    return [n for n in out if n not in {worse for better, worse in licenses.REPLACES.items() if better in out}]


def test_mixed_and_unusual_texts_against_one_rule_at_a_time(spark):
    rng = random.Random(5)
    parts = [s for sentences in licenses.SENTENCES.values() for s in sentences] + ["The copyright is ours", "x" * 5000, "* * *", ""]
    texts = [rng.choice(["", "# ", " * "]).join(["", *[p + rng.choice([". ", ";\n", ".\n\n", "\n"]) for p in rng.choices(parts, k=12)]])
             for _ in range(150)]
    # The last one is longer before than after it is normalised.
    texts += [None, "", "copyright", "Licensed under" + " " * 100_000 + "the MIT License"]
    rows = spark.createDataFrame([(i % 100, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, sentences string")
    found = [r["licenses"] for r in licenses.scan_licenses(rows).collect()]
    assert found == [licences_in_order(t) for t in texts]
    assert found[-1] == ["MIT"] and sum(map(len, found)) > 300
    assert licenses.scan_licenses(rows.where("false")).count() == 0


@pytest.mark.parametrize("name", licenses.SENTENCES)
def test_known_sentences_are_whole(name):
    assert all(len(re.split(licenses.SENTENCE_END, s)) == 1 or name.startswith("spdx") for s in licenses.SENTENCES[name])
