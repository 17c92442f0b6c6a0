"""Find licence notices in documents: MinHash retrieves templates, exact shingles confirm and place them.

Everything runs as DataFrame expressions. A document's words are read in
windows of eight that start every four words. A window's set is its pairs of
adjacent words, and its MinHash values, one per band, are compared with those
of the templates' own windows. Each value comes from one of the pairs, so a
window without any pair of the templates is passed over. A notice of twelve words or more holds a whole
window, which must agree in several bands at once; for a shorter one the
number of bands follows from the least similarity of a window at its place. A
retrieved template is confirmed by the share of its five-word shingles that
occurs there. Where the words of notices overlap, the closest counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.llm.common import read_table

WINDOW_WORDS = 8
STEP = 4
PAIRS = WINDOW_WORDS - 1
SHINGLE_WORDS = 5
LEAST_SHARE = 0.8
MISSED = 1e-4
#: Bands that windows of long notices must share all at once, which common word pairs alone seldom do.
JOINT_BANDS = 4

_GNU = ("is free software you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
_SPDX = ("MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD", "ISC", "MPL-2.0", "EPL-1.0",
         "EPL-2.0", "CC0-1.0", "Unlicense", "Zlib", "BSL-1.0")

#: Notices by which documents state their terms: usual headers, short statements, and passages that mark a licence's own text.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("GPL-3.0", "under the GNU General Public License v3.0"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-2.0", "under the GNU General Public License v2.0"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("BSD", "under the BSD License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "under the ISC License"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
                "to this software to the public domain worldwide."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("GFDL", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("proprietary", "All rights reserved."),
    *((f"CC-{short}-{version}", text) for version in ("4.0", "3.0") for short, name in _CREATIVE_COMMONS
      for text in (f"Licensed under CC {short} {version}.", f"licensed under a Creative Commons {name} {version}")),
    *((name, f"SPDX-License-Identifier: {name}") for name in _SPDX),
)


def _words(text: str) -> Column:
    """Lower-cased runs of ASCII letters and digits; an empty one may stand at either end."""
    return F.split(F.lower(text), "[^a-z0-9]+")


def least_similarity(length: int) -> float:
    """Least similarity, over all places in a text, of the best window for a whole notice of so many words."""
    def similarity(start: int, own: int) -> float:
        known = set(range(own, min(own + PAIRS, length - 1)))
        shared = len(known.intersection(range(start, start + PAIRS)))
        return shared / (PAIRS + len(known) - shared)

    return min(max(similarity(start, own) for start in range(first - WINDOW_WORDS, length, STEP)
                   for own in range(max(length - WINDOW_WORDS, 0) + 1)) for first in range(STEP))


def band_count(length: int) -> int:
    """Bands needed to miss a whole notice of so many words at most once in 10,000 times."""
    similarity = least_similarity(length)
    return 1 if similarity == 1 else math.ceil(math.log(MISSED) / math.log(1 - similarity))


def _pairs(words: str) -> Column:
    """A hash for each pair of adjacent words."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda word, i: F.xxhash64(word, F.get(words, i + 1)))


def _banded(windows: DataFrame, bands: int) -> DataFrame:
    """Add a MinHash value per band for the window of ``words`` that starts ``at`` a place.

    Words beyond the end of the text add nothing to a window.
    """
    return (windows.withColumn("window", F.slice("words", F.col("at") + 1, WINDOW_WORDS)).withColumn("pairs", _pairs("window"))
            .withColumns({f"pair{i}": F.coalesce(F.get("pairs", F.lit(i)), F.get("pairs", F.lit(0))) for i in range(PAIRS)})
            .withColumns({f"band{band}": F.least(*(F.xxhash64(f"pair{i}", F.lit(band)) for i in range(PAIRS))) for band in range(bands)}))


def _likely_windows(docs: DataFrame, pairs: list[int], margin: int) -> DataFrame:
    """The windows, one every ``STEP`` words, that hold one of the word ``pairs``.

    Each comes with the ``words`` around it, ``margin`` more on both sides;
    the first of them is the text's word ``origin``, and the window starts
    ``at`` a place among them.
    """
    places = F.array_compact(F.transform(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), lambda word, i: F.when(
        F.xxhash64(word, F.get("words", i + 1)).isin(pairs), i)))
    down = lambda place: F.greatest(place - F.pmod(place, F.lit(STEP)), F.lit(0))
    starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(down(i - PAIRS + STEP), down(i), F.lit(STEP)))))
    origin = lambda start: F.greatest(start - margin, F.lit(0))
    window = lambda start: F.struct(origin(start).alias("origin"), (start - origin(start)).alias("at"), F.slice(
        "words", origin(start) + 1, start - origin(start) + WINDOW_WORDS + margin).alias("words"))
    # explode_outer, here and below, keeps Spark from filtering first by a second copy of costly expressions.
    return (docs.select("doc_id", _words("text").alias("words")).select("doc_id", F.explode_outer(F.transform(starts, window)).alias("found"))
            .where("found IS NOT NULL").select("doc_id", "found.*"))


def _shingles(words: Column) -> Column:
    """Distinct five-word shingles, or the whole of fewer words."""
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))),
        lambda i: F.array_join(F.slice(words, i, SHINGLE_WORDS), " ")))


def _placed(found: DataFrame) -> DataFrame:
    """Where and how far the template of each retrieved window occurs: ``start``, ``end`` and ``share`` are added.

    Every shingle found tells where the notice would start; shingles that
    agree on it within half the notice's length belong to one occurrence.
    """
    size = F.least(F.lit(SHINGLE_WORDS), F.col("length"))
    first = F.greatest(F.col("at") - F.col("length"), F.lit(0))
    place = lambda at: F.struct(at.alias("at"), (at + 1 - F.array_position(
        "shingles", F.array_join(F.slice("around", at + 1, F.col("size")), " "))).cast("int").alias("start"))
    near = F.filter("places", lambda x: F.abs(x["start"] - F.col("from")) <= F.col("length") / 2)
    return (found.withColumns({"size": size, "first": first, "around": F.slice("words", first + 1, 2 * F.col("length") + WINDOW_WORDS)})
            # A shingle that isn't the template's has position 0 there and seems to start behind itself.
            .withColumn("places", F.filter(F.transform(F.sequence(F.lit(0), F.greatest(F.size("around") - F.col("size"), F.lit(0))), place),
                                           lambda x: x["start"] <= x["at"]))
            .withColumn("from", F.explode_outer(F.array_distinct(F.col("places.start"))))
            .withColumn("near", near)
            .withColumn("share", F.size(F.array_distinct(F.transform("near", lambda x: F.array_join(
                F.slice("around", x["at"] + 1, F.col("size")), " ")))) / F.size("shingles"))
            .where(F.col("share") >= LEAST_SHARE)
            .withColumns({"start": F.col("origin") + F.col("first") + F.array_min("near.at"),
                          "end": F.col("origin") + F.col("first") + F.array_max("near.at") + F.col("size")}))


def _closest(matches: DataFrame) -> DataFrame:
    """Drop a match (``doc_id``, ``license``, ``start``, ``end``, ``share``) whose words a closer one of another licence holds in part."""
    before = Window.partitionBy("doc_id").orderBy("start", "end", "license")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = matches.withColumn("new", (F.col("start") >= F.coalesce(reached, F.lit(0))).cast("int"))
    rival = F.struct("share", (F.col("end") - F.col("start")).alias("size"), "license", "start", "end")
    groups = (apart.withColumn("group", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("doc_id", "group").agg(F.sort_array(F.collect_list(rival), asc=False).alias("rivals")))
    beaten = lambda kept, x: F.exists(kept, lambda k: (k["license"] != x["license"]) & (k["start"] < x["end"]) & (x["start"] < k["end"]))
    kept = F.aggregate("rivals", F.slice("rivals", 1, 0), lambda kept, x: F.when(beaten(kept, x), kept).otherwise(F.concat(kept, F.array(x))))
    return groups.select("doc_id", F.explode(kept).alias("match")).select("doc_id", "match.*")


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licences stated in each document: ``doc_id``, ``license``, ``first_word``, ``share``.

    One row per document and licence found, with the place of the first
    notice and the largest share of a template's shingles seen. Of notices
    that share words, such as two versions of a licence, the closest counts;
    all others are kept. Whole texts are scanned; a null or wordless text
    states none, and repeated document ids count as one document.
    ``templates`` is a short list of ``(licence, notice)`` of two words or
    more, since it becomes part of the plan.
    """
    templates = list(NOTICES if templates is None else templates)
    spark = docs.sparkSession
    known = (spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)],
                                   "template int, license string, text string")
             .select("template", "license", F.array_remove(_words("text"), "").alias("words"))
             .withColumns({"length": F.size("words"), "shingles": _shingles(F.col("words"))}))
    # A notice is still confirmed when it lacks some words at an end, so it must be retrieved by the rest.
    needed = {n: band_count(n - max(int((n - SHINGLE_WORDS + 1) * (1 - LEAST_SHARE) + 1e-9), 0))
              for n, in known.select("length").distinct().collect()}
    bands = max(JOINT_BANDS, *needed.values())
    key = lambda band, value: F.struct(F.lit(band).alias("band"), value.alias("value"))
    # Bands from 0 on count one by one; band -1 stands for the first ones together.
    values_of = {-1: F.xxhash64(*(F.col(f"band{i}") for i in range(JOINT_BANDS)))} | {i: F.col(f"band{i}") for i in range(bands)}
    wanted = {band: F.col("length").isin([n for n, count in needed.items() if (count == 1 if band < 0 else 1 < count > band)])
              for band in values_of}
    own = known.withColumn("at", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0)))))
    index = (_banded(own, bands)
             .select("template", "license", "length", "shingles", F.explode(F.array_compact(F.array(
                 *(F.when(wanted[band], key(band, value)) for band, value in values_of.items())))).alias("key")).distinct())
    schema = index.schema
    index = index.collect()  # a few values per word of the templates
    values: dict[int, set[int]] = {}
    for row in index:
        values.setdefault(row["key"]["band"], set()).add(row["key"]["value"])
    hit = [F.when(values_of[band].isin(sorted(found)), key(band, values_of[band])) for band, found in sorted(values.items())]
    pairs = [row["pair"] for row in known.select(F.explode(_pairs("words")).alias("pair")).distinct().collect()]
    retrieved = (_banded(_likely_windows(docs, pairs, max(row["length"] for row in index)), bands)
                 .withColumn("keys", F.array_compact(F.array(*hit)))
                 .select("doc_id", "origin", "words", "at", F.explode_outer("keys").alias("key")).where("key IS NOT NULL"))
    matches = (_placed(retrieved.join(F.broadcast(spark.createDataFrame(index, schema)), "key"))
               .groupBy("doc_id", "license", "start", "end").agg(F.max("share").alias("share")))
    return (_closest(matches).groupBy("doc_id", "license")
            .agg(F.min("start").cast("long").alias("first_word"), F.max("share").alias("share")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
