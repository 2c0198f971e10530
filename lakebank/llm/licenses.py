"""Licence notices in documents, recognised sentence by sentence.

Comment marks at the starts of lines are removed, as most notices stand in
source code.  A text is then cut into sentences, each is normalised (lower case,
punctuation and line breaks become single spaces, names of owners and programs
become general ones) and looked up in a table of sentences known from licence
texts and notices.  The identifiers found, in their order, are
then held against licence rules: a rule fits if its identifiers occur in that
order, whatever stands between them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Identifier and wording of sentences that licences and licence notices consist of, cut where SENTENCE_END cuts texts.
SENTENCES = {
    "mit-name": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "mit-notice": ["Released under the MIT License", "Licensed under the MIT License",
                   "This project is licensed under the MIT License", "Distributed under the MIT License"],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and '
        'to permit persons to whom the Software is furnished to do so, subject to the following conditions'],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software"],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer"],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-endorse": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"],
    "apache-notice": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License, Version 2.0",
                      'Licensed under the Apache License, Version 2.0 (the "License")',
                      'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License")'],
    "apache-name": ["Apache License Version 2.0, January 2004",
                    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                    "Apache License Version 2.0, January 2004 https://www.apache.org/licenses/"],
    "gpl3-notice": ["This work is licensed under the GNU General Public License, version 3",
                    "Licensed under the GNU General Public License, version 3"],
    "gpl-free": ["This program is free software"],
    "gpl3-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "gpl-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation"],
    "gpl2-version": ["either version 2 of the License, or (at your option) any later version",
                     "either version 2, or (at your option) any later version"],
    "gpl3-version": ["either version 3 of the License, or (at your option) any later version"],
    "lgpl-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation"],
    "lgpl21-version": ["either version 2.1 of the License, or (at your option) any later version"],
    "lgpl3-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "agpl3-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "epl1-notice": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"],
    "epl2-notice": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at http://www.eclipse.org/legal/epl-2.0/",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "mpl2-notice": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by-nc-notice": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-notice": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0",
                     "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa-notice": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0",
                       "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "spdx-mit": ["SPDX-License-Identifier: MIT"],
    "spdx-apache": ["SPDX-License-Identifier: Apache-2.0"],
    "spdx-gpl3": ["SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"],
}

# Licence, and identifiers that must occur in this order.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]), ("MIT", ["mit-notice"]), ("MIT", ["mit-name"]), ("MIT", ["spdx-mit"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-name"]), ("Apache-2.0", ["spdx-apache"]),
    ("GPL-3.0", ["gpl3-notice"]), ("GPL-3.0", ["gpl-free", "gpl3-terms"]),
    ("GPL-3.0", ["gpl-free", "gpl-terms", "gpl3-version"]), ("GPL-3.0", ["spdx-gpl3"]),
    ("GPL-2.0", ["gpl-free", "gpl-terms", "gpl2-version"]),
    ("LGPL-2.1", ["gpl-free", "lgpl-terms", "lgpl21-version"]), ("LGPL-3.0", ["gpl-free", "lgpl3-terms"]),
    ("AGPL-3.0", ["gpl-free", "agpl3-terms"]), ("EPL-1.0", ["epl1-notice"]), ("EPL-2.0", ["epl2-notice"]),
    ("Unlicense", ["unlicense"]), ("MPL-2.0", ["mpl2-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-4.0", ["cc-by-notice"]), ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
]

# A licence whose rule holds all of another's sentences replaces it.
REPLACES = {"BSD-3-Clause": "BSD-2-Clause"}

# What a line of source code starts with before the text of a comment.
COMMENT_MARK = r"(?m)^[ \t]*(?:/\*+|\*+/|\*+|//+|#+|;+|--+|%+|<!--)[ \t]*"

# A sentence ends at a blank line or at punctuation before white space, but not after the "v." of a version or the
# short form in a company's name; a notice often has a line of its own.
SENTENCE_END = r"(?<=[.;:!?])(?<!\sv\.)(?<!\sInc\.)(?<!\sLtd\.)(?<!\sCo\.)(?<!\sCorp\.)\s+|\n\s*\n"
LINE_END = r"\n"

# Every known sentence has one of these words, so texts without them need no cutting.
HINT = r"(?i)licen[cs]e|permission|redistribution|free software|copyright|unencumbered|later version"

# Wordings that hold a name, as they stand in normalised sentences, and the wording that is listed.
NAMED = [
    ("^neither the names? of .* nor the names of (its|their|any) contributors ",
     "neither the name of the copyright holder nor the names of its contributors "),
    ("^.+ is free software$", "this program is free software"),
]


def normalise(sentence: str) -> str:
    """The Python twin of the expression that :func:`sentence_ids` applies to texts."""
    plain = re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()
    for named, general in NAMED:
        plain = re.sub(named, general, plain)
    return plain


def sentence_ids(text: Column, cut: str) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    known = {normalise(s): name for name, sentences in SENTENCES.items() for s in sentences}
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def plain(sentence: Column) -> Column:
        out = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
        for named, general in NAMED:
            out = F.regexp_replace(out, named, general)
        return out

    return F.filter(F.transform(F.split(text, cut), lambda s: F.try_element_at(table, plain(s))), lambda name: name.isNotNull())


def _rule_fits(ids: Column, rule: list[str]) -> Column:
    return F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")).rlike(".*".join(f" {re.escape(i)} " for i in rule))


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, licenses, sentences): licences found in each row's text, and the identifiers that led to them.

    Rules are held against the sentences and, on their own, against the lines
    of a text.  Both arrays are empty for null and empty texts and for texts
    without a known sentence.  Null ids and repeated rows are kept.  Other
    columns are ignored.
    """
    none = F.array().cast("array<string>")
    # Texts without a hint become null here, and so have no sentences.
    bare = F.when(F.col(text).rlike(HINT), F.regexp_replace(F.col(text), COMMENT_MARK, ""))
    rows = docs.select(F.col(id).alias("id"), bare.alias("text"))
    rows = rows.select("id", *[F.coalesce(sentence_ids(F.col("text"), cut), none).alias(name)
                               for name, cut in (("sentences", SENTENCE_END), ("lines", LINE_END))])
    found = F.array_compact(F.array_distinct(F.array(*[
        F.when(_rule_fits(F.col("sentences"), rule) | _rule_fits(F.col("lines"), rule), F.lit(name)) for name, rule in RULES])))
    rows = rows.withColumn("licenses", found)
    for better, worse in REPLACES.items():
        rows = rows.withColumn("licenses", F.when(F.array_contains("licenses", better), F.array_remove("licenses", worse))
                               .otherwise(F.col("licenses")))
    return rows.select(F.col("id").alias(id), "licenses", F.array_distinct(F.concat("sentences", "lines")).alias("sentences"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
