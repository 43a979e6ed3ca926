"""Licences of files, from their own notices or from the nearest directory that has one.

Every line, the title (the first two lines that are not blank), and every file as a whole are compared with
the templates by TF-IDF cosine.  Terms that no template has count as rarest, so a notice buried in other
text scores low.  Wording that fits two licences about equally well names neither.  A file
without a notice takes the licence of the licence file in its nearest ancestor directory.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import bound, field, packed, shipped_if_small, stored

MIN_COSINE = 0.6
MIN_LEAD = 0.02  # of the best licence over the second
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"

# GNU licences: SPDX identifier, name, version and date in the title.
GNU = [
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]
BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_TWO = BSD_START + """: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
BSD_END = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

# Notices, titles and short full texts by which projects state a licence (SPDX identifier, usual wording).
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD-2-Clause", BSD_START), ("BSD-3-Clause", BSD_START),
    ("BSD-2-Clause", BSD_TWO + BSD_END), ("BSD-3-Clause", BSD_TWO + BSD_NAMES + BSD_END), ("BSD-3-Clause", BSD_NAMES),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *[(f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in ("BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND")],
    *[(f"CC-{kind}-4.0", f"Creative Commons {name} 4.0 International") for kind, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))],
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"), ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"), ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("ISC", ISC + ", provided that the above copyright notice and this permission notice appear in all copies."), ("0BSD", ISC + "."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[(license, f"{name} Version {version}, {date}") for license, name, version, date in GNU],
    *[(license, f"This work is licensed under the {name}, version {version}.") for license, name, version, _ in GNU],
    *[(license, f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
                f"Software Foundation; either version {version} of the License, or (at your option) any later version.")
      for license, name, version, _ in GNU],
]


# A version is one term with its number, which by itself would tell little.
VERSION = r"(?i)\b(version) +(?=[0-9])"


def terms(text: Column) -> Column:
    """Distinct lower-case words, numbers and names with dots or hyphens inside."""
    return F.array_distinct(F.array_remove(F.transform(
        F.split(F.lower(text), r"[^\p{L}\p{N}.\-]+"), lambda t: F.btrim(t, F.lit(".-"))), ""))


def best_notice(text: Column, weights: dict[str, float], rarest: float, least: float) -> Column:
    """The best template for any line of a text or for all of it, as (cosine, license), or null.

    ``weights`` has the squared inverse document frequency of every template term.
    """
    vocabulary = F.array(*[F.lit(t) for t in weights])
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    forms: dict[str, list[list[str]]] = {}
    for license, own in template_terms():
        forms.setdefault(license, []).append(sorted(set(own)))

    def mass(found: Column) -> Column:
        return F.aggregate(found, F.lit(0.0), lambda total, t: total + weight[t])

    def cosine(unit: Column, own: list[str]) -> Column:
        return mass(F.array_intersect(unit["hits"], F.array(*map(F.lit, own)))) / F.sqrt(
            unit["norm"] * sum(weights[t] for t in own))

    def score(unit: Column) -> Column:
        each = [F.struct(F.array_max(F.array(*[cosine(unit, own) for own in owns])).alias("cosine"),
                         F.lit(license).alias("license")) for license, owns in forms.items()]
        return bound(F.sort_array(F.array(*each), asc=False), lambda best: F.when(
            best[0]["cosine"] - best[1]["cosine"] >= MIN_LEAD, best[0]))

    def parts(lines: Column) -> Column:
        title = F.array_join(F.slice(F.filter(lines, lambda x: F.trim(x) != ""), 1, 2), " ")
        return F.concat(F.array(F.array_join(lines, "\n"), title), lines)

    units = F.transform(bound(F.split(F.regexp_replace(text, VERSION, "$1-"), "\n"), parts), lambda u: bound(
        terms(u), lambda t: F.struct(F.size(t).alias("n_terms"), F.array_intersect(t, vocabulary).alias("hits"))))
    # Template terms weigh no more than others, so a smaller share of them cannot reach the cosine.
    near = F.filter(units, lambda u: (F.size(u["hits"]) > 0) & (F.size(u["hits"]) >= least**2 * u["n_terms"]))
    # Nor can a smaller share of the weight.
    weighed = F.transform(near, lambda u: bound(mass(u["hits"]), lambda known: F.struct(
        u["hits"].alias("hits"), known.alias("known"),
        (known + rarest * (u["n_terms"] - F.size(u["hits"]))).alias("norm"))))
    heavy = F.filter(weighed, lambda u: u["known"] >= least**2 * u["norm"])
    return F.array_max(F.filter(F.transform(heavy, score), lambda s: s["cosine"] >= least))


def template_terms() -> list[tuple[str, list[str]]]:
    return [(license, [t for t in (w.strip(".-") for w in re.split(r"[^\w.\-]+", re.sub(VERSION, r"\1-", text).lower())) if t])
            for license, text in TEMPLATES]


def term_weights(files: DataFrame) -> tuple[dict[str, float], float]:
    """Squared inverse document frequencies of the template terms over all files, and that of an unseen term."""
    known = sorted({t for _, own in template_terms() for t in own})
    counts = files.select(F.explode(F.concat(F.array(F.lit("")), F.array_intersect(
        terms(F.regexp_replace(F.coalesce("text", F.lit("")), VERSION, "$1-")), F.array(*map(F.lit, known))))).alias("term")).groupBy("term").count()
    seen = {r["term"]: r["count"] for r in counts.collect()}  # one row per template term at most
    total = seen.get("", 0)
    return ({t: math.log((2 + total) / (1 + seen.get(t, 0)))**2 for t in known}, math.log(2 + total)**2)


def ancestors(folder: Column) -> Column:
    """The directory and all above it, the root as an empty name, with their depths."""
    return bound(F.array_remove(F.split(folder, "/"), ""), lambda parts: F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
            n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("folder"))))


def scanned(files: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """The packed rows of ``files`` (path, text) with license, cosine and licensed_by.

    ``licensed_by`` is the path itself for an own notice, the licence file for an inherited one, and null for
    none.  Null texts have no notice, null paths inherit nothing, and repeated rows are judged alike.
    """
    weights, rarest = term_weights(files)
    clean = F.array_join(F.array_remove(F.split(field("path"), "/"), ""), "/")
    own = packed(files).select("row", clean.alias("path"), best_notice(field("text"), weights, rarest, least).alias("own"))
    # Stored, because the comparison costs far more than a copy of the texts.
    own = stored(own.withColumn("folder", F.regexp_extract("path", r"^(?:(.*)/)?[^/]*$", 1)), "own-notices")
    sources = stored(own.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy("folder").agg(
        F.max(F.struct("own", "path")).alias("source")).withColumnRenamed("folder", "above"), "licence-files")
    above = (own.select("folder").distinct().where("folder is not null")
             .select("folder", F.explode(ancestors(F.col("folder"))).alias("a"))
             .join(shipped_if_small(sources), F.col("a.folder") == F.col("above"))
             .groupBy("folder").agg(F.max(F.struct("a.depth", "source")).alias("nearest")))
    above = stored(above.select(F.col("folder").alias("inside"), "nearest.source"), "licensed-folders")
    return (own.join(shipped_if_small(above), F.col("folder") == F.col("inside"), "left").select(
        "row", F.coalesce("own.license", "source.own.license").alias("license"),
        F.coalesce("own.cosine", "source.own.cosine").alias("cosine"),
        F.when(F.col("own").isNotNull(), field("path")).otherwise(F.col("source.path")).alias("licensed_by")))
