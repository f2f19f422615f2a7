"""Licence recognition by sentence rules, in column expressions only.

A text's sentences are normalised and mapped to identifiers of known licence
sentences.  The sequence of identifiers is matched against ordered licence rules.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentences of public licences and of the notices that refer to them.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-title-2": "MIT License",
    "mit-title-3": "The MIT License",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy"
                      ' of this software and associated documentation files (the "Software"), to'
                      " deal in the Software without restriction, including without limitation the"
                      " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or"
                      " sell copies of the Software, and to permit persons to whom the Software is"
                      " furnished to do so, subject to the following conditions:",
    "mit-conditions": "The above copyright notice and this permission notice shall be included"
                      " in all copies or substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under"
                " the terms of the GNU General Public License as published by the Free Software"
                " Foundation, either version 3 of the License, or (at your option) any later"
                " version.",
    "gpl3-only": "you can redistribute it and/or modify it under the terms of the GNU General Public"
                 " License as published by the Free Software Foundation, version 3.",
    "gpl3-only-2": "you can redistribute it and/or modify it under the terms of the GNU General Public"
                   " License as published by the Free Software Foundation, version 3 of the License.",
    "gpl-copy": "You should have received a copy of the GNU General Public License along with"
                " this program.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    **{f"{name}-{place}": f"This work is licensed under {article} Creative Commons {title} 4.0"
                          " International License."
       for name, title in (("cc-by-nc", "Attribution-NonCommercial"), ("cc-by", "Attribution"),
                           ("cc-by-sa", "Attribution-ShareAlike"))
       for place, article in enumerate(("a", "the"), 2)},
    "bsd-redistribution": "Redistribution and use in source and binary forms, with or without"
                          " modification, are permitted provided that the following conditions"
                          " are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this"
                  " list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this"
                  " list of conditions and the following disclaimer in the documentation and/or"
                  " other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may"
                 " be used to endorse or promote products derived from this software without"
                 " specific prior written permission.",
}

# A rule holds when its sentences occur in this order, others between them allowed.
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-notice-2"]), ("MIT", ["mit-title", "mit-conditions"]),
    ("MIT", ["mit-title-2", "mit-conditions"]), ("MIT", ["mit-title-3", "mit-conditions"]),
    ("MIT", ["mit-permission", "mit-conditions"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header", "apache-compliance", "apache-copy"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-only", ["gpl3-only", "gpl-copy"]), ("GPL-3.0-only", ["gpl3-only-2", "gpl-copy"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-copy"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-2"]), ("CC-BY-NC-4.0", ["cc-by-nc-3"]), ("CC-BY-4.0", ["cc-by-2"]),
    ("CC-BY-4.0", ["cc-by-3"]), ("CC-BY-SA-4.0", ["cc-by-sa-2"]), ("CC-BY-SA-4.0", ["cc-by-sa-3"]),
    ("BSD-3-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary"]),
]

# Every sentence above has one of these; texts without them are not split.
CUES = "(?i)licen[sc]e|copyright|redistribut"
# Sentences end at punctuation, an empty line or an address, or where a line starts like a known one.
_BREAK = r"(?<=[.;:!?])\s+|\n\s*\n|\s+(?=<?https?://)|\n(?=\s*(?:{starts})\b)"
# Marks around the lines of a comment in source code.
_COMMENT = (r"(?m)^[\x20\t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--+|(?:REM|dnl)\b)[\x20\t]*"
            r"|[\x20\t]*(?:\*+/?|#+|--+>)[\x20\t]*$")


def find_licenses(docs: DataFrame, text_col: str = "text",
                  sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """``docs`` with ``license_sentences`` (identifiers in order) and ``licenses``.

    Case, punctuation, comment marks and line breaks inside a sentence do not matter.  A
    known sentence with a colon or semicolon inside is known by its longest part.  Where a rule
    holds whose sentences are part of a longer rule that also holds, only the longer
    one counts.  Null and empty texts get empty arrays.  Rows and other columns stay
    as they are, but columns with the two names are replaced.  There is no shuffle.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES

    def normal(column):
        return F.trim(F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}.]+|\.(?![0-9])", " "))

    # A title of two words also ends other sentences, so a line that starts with it breaks none.
    starts = "|".join(sorted({" ".join(x.split()[:2]) for x in sentences.values() if len(x.split()) > 2}))
    breaks = _BREAK.replace("{starts}", starts)
    known = F.create_map(*chain.from_iterable(
        (normal(F.lit(max(re.split(breaks, text), key=len))), F.lit(name))
        for name, text in sentences.items()))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    parts = F.split(F.regexp_replace(text, _COMMENT, ""), breaks)
    names = F.array_compact(F.transform(
        parts, lambda s: F.element_at(known, normal(F.regexp_replace(s, r"\s+", " ")))))
    found = docs.withColumn("license_sentences", F.when(text.rlike(CUES), names).otherwise(
        F.array().cast("array<string>")))
    line = F.concat(F.lit(","), F.array_join("license_sentences", ","), F.lit(","))

    def holds(rule: list[str]):
        # Each sentence is taken where it first follows the one before, and never looked for again.
        return line.rlike(r"\A" + "".join(f"(?>.*?,{re.escape(name)}(?=,))" for name in rule))

    matched = []
    for name, rule in rules:
        longer = [other for _, other in rules if len(other) > len(rule) and set(rule) < set(other)]
        met = holds(rule)
        for other in longer:
            met = met & ~holds(other)
        matched.append(F.when(met, F.lit(name)))
    return found.withColumn("licenses", F.array_distinct(F.array_compact(F.array(*matched))))
