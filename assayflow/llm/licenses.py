"""Recognise licences in text from their sentences.

Known licence sentences are searched for wherever a sentence or line starts.
They may be wrapped over lines, also behind comment marks, but not over blank
lines.  A licence is found where the identifiers of a rule follow each other, in
order, among the document's known sentences.  A licence tag is one known sentence
too: an expression follows it, and each licence that the expression names is found.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.text import documents

# Rules: a licence and the sentences that state it, in order.  The wording is
# that of the public licence texts and of their customary notices.  ANYNAME
# stands for the name of a holder.
_BSD = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."]
_BSD_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement:"
_BSD_NAMES = "Neither the name of ANYNAME may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_END = "This software is provided by ANYNAME \"as is\" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed."
_FREE = "you can redistribute it and/or modify it under the terms of the GNU"
_BY_FSF = "as published by the Free Software Foundation"
_LATER = "of the License, or (at your option) any later version."

RULES = [
    ("MIT", ["Released under the MIT License."]),
    ("MIT", ["Licensed under the MIT License."]),
    ("MIT", ["This project is licensed under the MIT License."]),
    ("MIT", ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
             "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0."]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0 (the \"License\");",
                    "you may not use this file except in compliance with the License."]),
    ("GPL-3.0", ["This work is licensed under the GNU General Public License, version 3."]),
    ("GPL-3.0-or-later", ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
                          "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0."]),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0."]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0."]),
    ("CC-BY-4.0", ["This work is licensed under a Creative Commons Attribution 4.0 International License."]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]),
    ("MPL-2.0", ["Mozilla Public License Version 2.0"]),
    ("Apache-2.0", ["Apache License Version 2.0, January 2004"]),
    ("BSD-2-Clause", [*_BSD, _BSD_END]),
    ("BSD-3-Clause", [*_BSD, _BSD_NAMES]),
    ("BSD-4-Clause", [*_BSD, _BSD_ADVERTISING]),
    *[("ISC", [f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."])
      for both in ("and/or", "and")],
    ("Unlicense", ["This is free and unencumbered software released into the public domain."]),
    ("GPL-2.0", ["GNU General Public License Version 2, June 1991"]),
    ("GPL-3.0", ["GNU General Public License Version 3, 29 June 2007"]),
    ("LGPL-2.1", ["GNU Lesser General Public License Version 2.1, February 1999"]),
    ("LGPL-3.0", ["GNU Lesser General Public License Version 3, 29 June 2007"]),
    ("AGPL-3.0", ["GNU Affero General Public License Version 3, 19 November 2007"]),
    ("GPL-2.0-or-later", [f"{_FREE} General Public License {_BY_FSF};", f"either version 2 {_LATER}"]),
    ("GPL-2.0-only", [f"{_FREE} General Public License {_BY_FSF};", "version 2 of the License."]),
    ("GPL-2.0-only", [f"{_FREE} General Public License version 2 {_BY_FSF}."]),
    ("LGPL-2.1-or-later", [f"{_FREE} Lesser General Public License {_BY_FSF};", f"either version 2.1 {_LATER}"]),
    ("LGPL-3.0-or-later", [f"{_FREE} Lesser General Public License {_BY_FSF}, either version 3 {_LATER}"]),
    ("AGPL-3.0-or-later", [f"{_FREE} Affero General Public License {_BY_FSF}, either version 3 {_LATER}"]),
]

# Sentences of the rules end at closing punctuation before white space.
SENTENCE_GAP = r"(?<=[.!?;:])\s+|\s*\n\s*"
_MARKS = r"[^A-Za-z0-9\n]"
# A line break with the comment mark of the next line.
_NEXT_LINE = rf"\n{_MARKS}*+(?:(?:dnl|rem)\b{_MARKS}*+)?+"
# What stands between the words of one sentence, and what before and behind it.
WORD_GAP = rf"(?!{_MARKS}*[.!?;:]\s)(?:{_MARKS}++(?:{_NEXT_LINE})?+|{_NEXT_LINE})"
STARTS = rf"(?:\A|[.!?;:]\s|\n){_MARKS}*+(?:(?:dnl|rem)\b{_MARKS}*+)?+"
ENDS = rf"(?={_MARKS}*+(?:\n|\z)|{_MARKS}*?[.!?;:]\s)"
ANY_NAME = "anyname"

# A tag and its expression: names joined by AND and OR, maybe in brackets or with an exception.
_NAME = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
_TERM = rf"(?:\([ \t]*)*{_NAME}(?:[ \t]+WITH[ \t]+{_NAME})?(?:[ \t]*\))*"
TAG = rf"(?i)SPDX-License-Identifier:[ \t]*({_TERM}(?:[ \t]+(?:AND|OR)[ \t]+{_TERM})*)"
EXCEPTION = rf"(?i)[ \t]WITH[ \t]+{_NAME}"


def normal(sentence: str) -> str:
    """Lower case, with one space for everything but ASCII letters and digits."""
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def _cut(text: str) -> list[str]:
    return [s for part in re.split(SENTENCE_GAP, text) if (s := normal(part))]


def known_sentences(rules=RULES) -> tuple[dict[str, int], list[tuple[str, list[int]]]]:
    """Identifiers of all sentences in the rules, and the rules as identifier sequences."""
    cut = [(name, [s for text in texts for s in _cut(text)]) for name, texts in rules]
    ids = {s: i for i, s in enumerate(dict.fromkeys(s for _, sentences in cut for s in sentences))}
    return ids, [(name, [ids[s] for s in sentences]) for name, sentences in cut]


def _spelled(sentence: str) -> str:
    """A pattern for the sentence.  A name in it may be of any length, up to a blank line or the sentence's next start."""
    before, name, after = (WORD_GAP.join(part.split()) for part in sentence.partition(ANY_NAME))
    return rf"{before}{WORD_GAP}(?:(?!\n\s*\n|{before}\b)[\s\S])+?{WORD_GAP}{after}" if name else before


def sentence_pattern(sentences) -> str:
    """A pattern whose first group is any of the normalised ``sentences`` in a text, the longest that fits."""
    spelled = [_spelled(s) for s in sorted(sentences, key=len, reverse=True)]
    return f"(?i){STARTS}({'|'.join(spelled)}){ENDS}"


def _with_any_name(plain: Callable[[Column], Column], known: str) -> Callable[[Column], Column]:
    """``plain``, with the name in the sentence ``known`` replaced by its placeholder."""
    before, after = known.split(ANY_NAME)
    return lambda s: F.regexp_replace(plain(s), f"^{before}.+{after}$", known)


def named_in_tags(tags: Column, rules=RULES) -> Column:
    """Licences that tag expressions name, without exceptions; known ones in their usual spelling."""
    usual = F.create_map(*[F.lit(x) for name in sorted({n for n, _ in rules} | {"MIT"}) for x in (name.lower(), name)])
    parts = F.flatten(F.transform(tags, lambda t: F.split(F.regexp_replace(t, EXCEPTION, ""), r"[ \t()]+")))
    names = F.filter(parts, lambda p: ~F.lower(p).isin("", "and", "or"))
    return F.transform(names, lambda p: F.coalesce(F.try_element_at(usual, F.lower(p)), p))


def find_licenses(docs: DataFrame, rules=RULES, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` in a struct ``row``, ``sentence_ids``, ``tags`` and the sorted distinct ``licenses``.

    Sentences that no rule knows may stand between those of a rule; known ones
    may not.  ``tags`` are the expressions of licence tags.  Null and empty
    texts, and texts in which nothing is known, have empty lists.  Repeated rows
    come out repeated.  Without rules only tags are found.
    """
    ids, sequences = known_sentences(rules)
    text = F.coalesce(docs[text_col], F.lit(""))
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    tags = F.regexp_extract_all(text, F.lit(TAG), F.lit(1)).alias("tags")
    if not ids:
        return docs.select(row, F.array().cast("array<int>").alias("sentence_ids"), tags).withColumn(
            "licenses", F.array_sort(F.array_distinct(named_in_tags(F.col("tags"), rules))))
    lookup = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])
    one_line = lambda s: F.regexp_replace(s, f"(?i){_NEXT_LINE}", " ")
    plain = lambda s: F.trim(F.regexp_replace(F.lower(one_line(s)), "[^a-z0-9]+", " "))
    for sentence in ids:
        if ANY_NAME in sentence.split():
            plain = _with_any_name(plain, sentence)
    found = F.regexp_extract_all(text, F.lit(sentence_pattern(ids)), F.lit(1))
    known = F.filter(F.transform(found, lambda s: F.try_element_at(lookup, plain(s))), lambda i: i.isNotNull())
    spelled = F.concat(F.lit(","), F.array_join("sentence_ids", ","), F.lit(","))

    def rule(name: str, sequence: list[int]) -> Column:
        return F.when(F.contains(spelled, F.lit("," + ",".join(map(str, sequence)) + ",")), F.lit(name))

    stated = F.array_compact(F.array(*[rule(*r) for r in sequences]))
    stated = F.when(F.size("sentence_ids") > 0, stated).otherwise(F.array().cast("array<string>"))
    return docs.select(row, known.alias("sentence_ids"), tags).withColumn(
        "licenses", F.array_sort(F.array_distinct(F.concat(stated, named_in_tags(F.col("tags"), rules)))))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document of the corpus states."""
    found = find_licenses(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("row.doc_id", (F.size("sentence_ids") + F.size("tags")).cast("long").alias("n_sentences"), "licenses")
