"""Licence notices in documents, found by the Dice coefficient over word bigrams.

A template is compared with runs of words anywhere in a text, across lines and inside longer ones. Two sets of bigrams whose
Dice coefficient is at least t share at least t / (2 - t) of the bigrams of either set. The best run starts and ends with
a bigram of the template, so only places are compared where enough of its bigrams stand close together.
For the same reason one at least of any words that make up more than the rest of a template's bigrams must occur: texts without
such a word are left out before they are split into words. Everything runs as built-in SQL functions in one pass over the text.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

_GNU = (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", ("2",)), ("AGPL", "Affero General", ("3",)))
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: What notices call a licence, by SPDX identifier; the GNU and Creative Commons licences are added below.
_NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("MIT License", "MIT", "MIT/X11 License", "Expat License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache Software License 2.0",
                   "Apache Software License, Version 2.0", "Apache 2"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License", "two-clause BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License", "three-clause BSD"),
    "ISC": ("ISC License", "ISC"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, Version 2.0", "EPL 2.0"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "EPL 1.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL 1.0"),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "Unlicense": ("Unlicense",),
    "WTFPL": ("WTFPL", "Do What The Fuck You Want To Public License"),
    "OFL-1.1": ("SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "OFL 1.1"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, Version 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0", "Creative Commons Zero", "Creative Commons CC0"),
}

#: Usual notices and sentences of licence texts: the SPDX identifier (or "proprietary"; "BSD" where the number of clauses is open),
#: the words, and phrases without which they would speak of another licence or version.
_SENTENCES: tuple[tuple[str, ...], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
     "associated documentation files"),
    ("MIT", "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache License", "2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at", "License", "2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", "Apache License", "2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"),
    ("BSD-2-Clause", "in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY",
     "distribution this software"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License", "2.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                "documentation covered by this license", "accompanying documentation"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0.", "4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", "4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("proprietary", "All rights reserved."),
)


def _templates() -> Iterator[tuple[str, ...]]:
    yield from _SENTENCES
    names = dict(_NAMES)
    for short, kind, versions in _GNU:
        for version in versions:
            licence, full = f"{short}-{version if '.' in version else version + '.0'}", f"GNU {kind} Public License"
            numbers = f" version {version}", f" v{version}", f" {version}", f"v{version}"
            names[licence] = names.get(licence, ()) + tuple(name + number for name in (full, f"GNU {short}", short) for number in numbers)
            yield licence, f"This work is licensed under the {full}, version {version}.", full, f"version {version}"
            published = f"under the terms of the {full} as published by the Free Software Foundation, either version {version} of the License"
            yield licence, published, full, f"version {version} of"
            yield (licence, f"This program is free software: you can redistribute it and/or modify it {published}, or (at your option) any later version.",
                   full, f"version {version} of")
            yield licence, f"{full} Version {version}, {'29 June 2007' if version == '3' else 'June 1991'}", full, f"version {version}"
    for code, title in _CREATIVE_COMMONS.items():
        for version in ("4.0", "3.0", "2.5", "2.0"):
            licence, full = f"CC-{code}-{version}", f"Creative Commons {title} {version}"
            names[licence] = f"CC {code} {version}", full
            yield licence, f"This work is licensed under a {full} International License.", f"{title} {version}"
    for licence, own in names.items():
        for name in own:
            verbs = ("licensed",) if " " in name else ("licensed", "released", "distributed", "available", "published", "provided")
            for verb in verbs:
                yield licence, f"{verb} under {name}", f"under {name}"
            yield licence, f"licensed under the {name}", f"under the {name}"
            yield licence, f"under the terms of the {name}", f"of the {name}"
            yield licence, f"license {name}", f"license {name}"
        yield licence, f"SPDX-License-Identifier: {licence}", f"identifier {licence}"


TEMPLATES: tuple[tuple[str, ...], ...] = tuple(dict.fromkeys(_templates()))


def normalised(text: Column) -> Column:
    """The text's words in lower case, with single blanks between them and "license" in one spelling."""
    return F.replace(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit("licenc"), F.lit("licens"))


def _bigrams(text: str) -> list[str]:
    """The distinct pairs of neighbouring words of a template, normalised like the texts."""
    words = re.sub(r"[\W_]+", " ", text.lower()).replace("licenc", "licens").split()
    return list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))


def _telling_words(templates: Iterable[tuple[list[str], float]]) -> set[str]:
    """Words of which every text with at least the given share of a template's bigrams has one, long ones if possible."""
    chosen: set[str] = set()
    for grams, share in templates:
        spare = len(grams) - math.ceil(share * len(grams))
        words = sorted({word for gram in grams for word in gram.split(" ")}, key=lambda word: (word not in chosen, -len(word), [-ord(letter) for letter in word]))
        for count in range(1, len(words) + 1):
            if sum(not set(words[:count]).isdisjoint(gram.split(" ")) for gram in grams) > spare:
                chosen.update(words[:count])
                break
    return chosen


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def licence_notices(docs: DataFrame, threshold: float = 0.8, templates: tuple[tuple[str, ...], ...] = TEMPLATES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row and licence whose template some run of words resembles, with the best similarity.

    The similarity is the Dice coefficient of the sets of word bigrams, at least ``threshold``. A template is a licence, its words and
    any phrases that the run must hold word for word. Empty and NULL texts and texts of one
    word have no bigram and give no row. A NULL id is kept, repeated rows are each scanned, and other columns are ignored.
    """
    share = threshold / (2 - threshold)
    known = []
    for licence, text, *phrases in templates:
        if grams := _bigrams(text):
            needed = list(dict.fromkeys(gram for phrase in phrases for gram in reversed(_bigrams(phrase))))
            known.append({"licence": licence, "grams": grams, "needed": needed, "least": math.ceil(share * len(grams) - 1e-9), "reach": int(len(grams) / share + 1e-9)})
    table = F.from_json(F.lit(json.dumps(known)), "array<struct<licence string, grams array<string>, needed array<string>, least int, reach int>>")

    words = _telling_words((own["needed"], 1.0) if own["needed"] else (own["grams"], share) for own in known)
    spelled = "|".join(sorted(words)).replace("licens", "licen[cs]")
    promising = F.lower(F.col(text_col)).rlike(rf"(?<![\p{{L}}\p{{N}}])({spelled})(?![\p{{L}}\p{{N}}])")

    def similarity(grams: Column, places: Column, own: Column) -> Column:
        """The best Dice coefficient of the template ``own`` and a run of ``grams`` that starts and ends at two of ``places``."""
        def from_place(first: Column, number: Column) -> Column:
            ends = F.filter(F.slice(places, number + own["least"], own["reach"]), lambda last: last - first < own["reach"])
            return F.aggregate(ends, F.lit(0.0), lambda most, last: F.greatest(most, _with(F.slice(grams, first + 1, last - first + 1), lambda run: F.when(
                F.forall(own["needed"], lambda gram: F.array_contains(run, gram)),
                2 * F.size(F.array_intersect(run, own["grams"])) / (F.size(F.array_distinct(run)) + F.size(own["grams"]))).otherwise(0.0))))
        return F.coalesce(F.array_max(F.transform(places, from_place)), F.lit(0.0))

    def matches(grams: Column, hits: Column, met: Column) -> Column:
        likely = F.filter(table, lambda own: F.forall(own["needed"], lambda gram: F.array_contains(met, gram)) & (F.size(F.array_intersect(own["grams"], met)) >= own["least"]))
        return F.filter(F.transform(likely, lambda own: F.struct(own["licence"].alias("licence"), _with(
            F.transform(F.filter(hits, lambda hit: F.array_contains(own["grams"], hit["gram"])), lambda hit: hit["at"]),
            lambda places: similarity(grams, places, own)).alias("similarity"))), lambda match: match["similarity"] >= threshold)

    every = sorted({gram for own in known for gram in own["grams"]})
    split = F.split(normalised(F.col(text_col)), " ")
    pairs = _with(split, lambda own: F.zip_with(F.slice(own, 1, F.size(own) - 1), F.slice(own, 2, F.size(own)), lambda a, b: F.concat_ws(" ", a, b)))
    found = _with(pairs, lambda grams: _with(
        F.filter(F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))), lambda hit: hit["gram"].isin(every)),
        lambda hits: matches(grams, hits, F.array_distinct(hits["gram"]))))
    best = _with(found, lambda own: F.transform(F.array_distinct(own["licence"]), lambda licence: F.struct(
        licence.alias("licence"), F.array_max(F.filter(own, lambda match: match["licence"] == licence)["similarity"]).alias("similarity"))))
    return docs.where(promising).select(F.col(id_col), F.inline(best))


def scan_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
