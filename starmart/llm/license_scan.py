"""Recognising licences by their sentences.

A text is reduced to its lower-case words and cut at sentence ends and line breaks. Known
licence sentences, from one cut to another, are mapped to identifiers. Ordered rules then match runs of identifiers: the full
MIT text is found before its first sentence could count as a licence of its own. What a rule
has matched is used up.

Everything is a projection with built-in functions; no row meets another. Null and empty
texts have no licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of common licences and licence notices by identifier. ``*`` ends a sentence
#: that goes on with names or years.
SENTENCES = {
    "copyright": "Copyright *",
    "apache-line": "Licensed under the Apache License, Version 2.0.",
    "apache-header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "apache-copy": "You may obtain a copy of the License at *",
    "apache-unless": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ),
    "apache-see": (
        "See the License for the specific language governing permissions and limitations under the License."
    ),
    "mit-line": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."
    ),
    "mit-warranty": (
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
    ),
    "mit-liability": (
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
        "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
        "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "gpl3-line": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-later": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."
    ),
    "gpl3-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "gpl-warranty": (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ),
    "mpl2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

#: Licence and the run of sentence identifiers that states it; earlier rules match first.
RULES = [
    ("MIT", "mit-grant mit-notice mit-warranty mit-liability"),
    ("MIT", "mit-grant mit-notice mit-warranty"),
    ("MIT", "mit-grant mit-notice"),
    ("MIT", "mit-line"),
    ("MIT", "mit-licensed"),
    ("Apache-2.0", "apache-header apache-copy apache-unless apache-see"),
    ("Apache-2.0", "apache-header"),
    ("Apache-2.0", "apache-line"),
    ("ISC", "isc-grant"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-names"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    ("GPL-2.0-or-later", "gpl2-later"),
    ("GPL-3.0-or-later", "gpl3-later"),
    ("GPL-3.0-only", "gpl3-line"),
    ("MPL-2.0", "mpl2"),
    ("CC-BY-NC-4.0", "cc-by-nc"),
    ("CC-BY-SA-4.0", "cc-by-sa"),
    ("CC-BY-4.0", "cc-by"),
    ("Unlicense", "unlicense"),
]

#: Every known sentence holds one of these, so texts without them need no cutting.
STEMS = ("copyright", "licens", "permission", "permitted", "warrant", "redistribut", "public domain")

#: A sentence ends after these signs unless it goes on in lower case or with a number.
SENTENCE_END = r"(?<=[.!?])\s+(?![\p{Ll}\p{N}])"


def cut_words(text: Column) -> Column:
    """The text's words in lower case, without comment signs.

    Single line breaks stand at sentence ends and line breaks, single spaces between other words.
    """
    cut = F.regexp_replace(text, SENTENCE_END, "\n")
    words = F.regexp_replace(F.lower(cut), r"[^\p{L}\p{N}.\n]+|\.(?!\p{N})", " ")
    return F.trim(F.regexp_replace(F.regexp_replace(words, " +", " "), r" ?\n[ \n]*", "\n"))


def _known_words(sentence: str) -> str:
    return " ".join(re.sub(r"[^a-z0-9.]+|\.(?![0-9])", " ", sentence.lower()).split())


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences in the text, in their order.

    A sentence may start and end at any line break, as a notice often follows a line without a
    full stop or has none itself, and code after it starts in lower case.
    """
    names = {_known_words(sentence): name for name, sentence in SENTENCES.items()}
    patterns = []
    for name in sorted(names, key=len, reverse=True):  # a longer sentence before its own beginning
        words = re.escape(name).replace(r"\ ", r"[ \n]")
        patterns.append(words if SENTENCES[names[name]].endswith("*") else rf"{words}(?![^\n])")
    found = F.regexp_extract_all(cut_words(text), F.lit(rf"(?<![^\n])(?:{'|'.join(patterns)})"), F.lit(0))
    identifiers = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.transform(found, lambda s: identifiers[F.translate(s, "\n", " ")])


def _has_stem(text: Column) -> Column:
    lowered = F.lower(text)
    found = F.lit(False)
    for stem in STEMS:
        found = found | F.contains(lowered, F.lit(stem))
    return found


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents' columns as struct ``row``, with ``sentences`` and the ``licenses`` they state."""
    rules = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(f" {ids} ").alias("ids")) for n, ids in RULES])
    none = F.array().cast("array<string>")

    def apply(state: Column, rule: Column) -> Column:
        fits = F.contains(state["left"], rule["ids"])
        return F.struct(
            F.when(fits, F.replace(state["left"], rule["ids"], F.lit(" "))).otherwise(state["left"]).alias("left"),
            F.when(fits, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"),
        )

    # Two spaces between identifiers would hide a run, one would let neighbours share it.
    listed = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    start = F.struct(listed.alias("left"), none.alias("found"))
    return (
        docs.select(F.struct(*docs.columns).alias("row"))
        .withColumn("sentences", F.when(_has_stem(F.col(f"row.{text}")), sentence_ids(F.col(f"row.{text}"))).otherwise(none))
        .withColumn(
            "licenses",
            F.when(F.size("sentences") > 0, F.array_distinct(F.aggregate(rules, start, apply)["found"])).otherwise(none),
        )
    )
