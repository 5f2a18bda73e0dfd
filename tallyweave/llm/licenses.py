"""Licence notices found by the Dice coefficient of word bigrams against templates."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.text import text_of, words_of

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
VERBATIM = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
FSF_2007 = f"Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/> {VERBATIM}"

# Notices that authors put on their work, by SPDX name.
NOTICES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Released under the MIT License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("ISC", "Licensed under the ISC License"),
    *[
        (f"{short}-{version}.0", f"Licensed under the GNU {name} Public License, Version {version}{zero}")
        for short, name, version in (("GPL", "General", 3), ("GPL", "General", 2), ("LGPL", "Lesser General", 3), ("AGPL", "Affero General", 3))
        for zero in ("", ".0")
    ],
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, Version 2.1"),
    *[
        (f"{short}-{version}.0", f"it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version}")
        for short, name, version in (
            ("GPL", "General", 3), ("GPL", "General", 2), ("LGPL", "Lesser General", 3), ("AGPL", "Affero General", 3),
        )
    ],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[(f"CC-{code}-{version}", f"Licensed under CC {code} {version}") for code in CREATIVE_COMMONS for version in ("4.0", "3.0")],
    *[
        (f"CC-{code}-{version[:3]}", f"This work is licensed under a Creative Commons {name} {version} License")
        for code, name in CREATIVE_COMMONS.items() for version in ("4.0 International", "3.0 Unported")
    ],
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
)
# The licences themselves: the terms of short ones, and the passage that opens a long one.
TEXTS: tuple[tuple[str, str], ...] = (
    ("MIT", (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files '
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, '
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included "
        "in all copies or substantial portions of the Software."
    )),
    ("BSD-2-Clause", BSD_CLAUSES),
    ("BSD-3-Clause", (
        f"{BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    )),
    ("ISC", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies."
    )),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND "
        "DISTRIBUTION 1. Definitions."
    )),
    ("GPL-3.0", f"GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 {FSF_2007}"),
    ("LGPL-3.0", f"GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 {FSF_2007}"),
    ("AGPL-3.0", f"GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 {FSF_2007}"),
    ("GPL-2.0", f"GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc. {VERBATIM}"),
    ("LGPL-2.1", (
        f"GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc. {VERBATIM}"
    )),
    ("MPL-2.0", (
        'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates, '
        "contributes to the creation of, or owns Covered Software."
    )),
    ("CC0-1.0", (
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) "
        'upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of authorship and/or a database'
    )),
)
TEMPLATES = NOTICES + TEXTS


def bigrams(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, 1, F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _telling_words(known: list[dict]) -> list[str]:
    """Words without any of which a text has too few pairs of every template; long and particular ones first."""
    common = Counter(w for t in known for w in {w for p in t["pairs"] for w in p.split(" ")})
    telling: set[str] = set()
    for template in known:
        left = [p.split(" ") for p in template["pairs"] if telling.isdisjoint(p.split(" "))]
        while len(left) >= template["few"]:
            word = max({w for pair in left for w in pair}, key=lambda w: (len(w), -common[w], w))
            telling.add(word)
            left = [pair for pair in left if word not in pair]
    return sorted(telling)


def find_licences(
    docs: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: key and ``notices``, an array of similarity, licence and passage.

    A notice is a passage, wherever it begins and ends and across line breaks,
    whose bigrams are similar to a template's by ``least`` or more.  Passages
    that begin and end with a pair of the template are the most similar ones, so
    only these are compared.  A set of a bigrams cannot reach ``least`` with one
    of b unless the smaller, and so what they share, is at least
    ``least / (2 - least)`` of the larger; this bounds the passages' length.  Of
    passages that overlap, the one sharing most pairs with its template stays.

    Templates have two words or more.  Null and empty texts have no notices.
    """
    spark, bound = docs.sparkSession, least / (2 - least)
    parsed = spark.createDataFrame(list(templates), "licence string, template string").select(
        "licence", bigrams(words_of(F.col("template"))).alias("pairs")
    ).collect()  # the given templates themselves
    known = [
        {"licence": r["licence"], "pairs": pairs, "few": ceil(len(pairs) * bound - 1e-9), "longest": int(len(r["pairs"]) / bound)}
        for r in parsed for pairs in [list(dict.fromkeys(r["pairs"]))]
    ]
    literal = F.from_json(F.lit(json.dumps(known)), "array<struct<licence:string,pairs:array<string>,few:int,longest:int>>")

    def similar(hits: Column, every: Column, template: Column) -> Column:
        """For each place where a passage like the template begins, the best such passage."""
        few, longest = template["few"], template["longest"]

        def passages(first: Column, ahead: Column) -> Column:
            def passage(last: Column, count: Column) -> Column:
                shared = F.size(F.array_distinct(F.slice(ahead["pair"], 1, count + 1)))
                length = F.size(F.array_distinct(F.slice(every, first["at"] + 1, last["at"] - first["at"] + 1)))
                return F.when(count + 1 >= few, F.struct(
                    shared.alias("shared"), (2 * shared / (length + F.size(template["pairs"]))).alias("similarity"),
                    template["licence"].alias("licence"), first["at"].alias("first"), last["at"].alias("last"),
                ))

            return F.array_max(F.filter(F.transform(ahead, passage), lambda p: p["similarity"] >= least))

        def begin(own: Column, first: Column, number: Column) -> Column:
            ahead = F.filter(F.slice(own, number + 1, longest), lambda hit: hit["at"] < first["at"] + longest)
            return _with(ahead, lambda ahead: F.when(F.size(ahead) >= few, passages(first, ahead)))

        own = F.filter(hits, lambda hit: F.array_contains(template["pairs"], hit["pair"]))
        return _with(own, lambda own: F.array_compact(F.transform(own, lambda first, number: begin(own, first, number))))

    of_any = sorted({p for t in known for p in t["pairs"]})

    def notices(words: Column, every: Column) -> Column:
        hits = F.array_compact(F.transform(every, lambda pair, at: F.when(pair.isin(of_any), F.struct(at.alias("at"), pair.alias("pair")))))

        def all_similar(hits: Column) -> Column:
            near = F.filter(literal, lambda t: F.size(F.array_intersect(t["pairs"], hits["pair"])) >= t["few"])
            return F.flatten(F.transform(near, lambda t: similar(hits, every, t)))

        found = _with(hits, all_similar)

        def settle(kept: Column, new: Column) -> Column:
            overlaps = F.exists(kept, lambda k: (k["first"] <= new["last"] + 1) & (new["first"] <= k["last"] + 1))
            return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(new)))

        none = F.array().cast("array<struct<shared:int,similarity:double,licence:string,first:int,last:int>>")
        return F.transform(F.aggregate(F.sort_array(found, asc=False), none, settle), lambda n: F.struct(
            n["similarity"].alias("similarity"), n["licence"].alias("licence"),
            F.array_join(F.slice(words, n["first"] + 1, n["last"] - n["first"] + 2), " ").alias("passage"),
        ))

    content, telling = text_of(docs[text]), "|".join(map(re.escape, _telling_words(known)))
    worth = F.lower(content).rlike(rf"(?<![a-z0-9[^\x00-\x7F]])(?:{telling})(?![a-z0-9[^\x00-\x7F]])")
    found = _with(words_of(content), lambda words: _with(bigrams(words), lambda every: notices(words, every)))
    nothing = F.array().cast("array<struct<similarity:double,licence:string,passage:string>>")
    return docs.select(docs[key], F.when(worth, found).otherwise(nothing).alias("notices"))
