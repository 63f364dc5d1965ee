"""Finding licence notices in texts, with DataFrame functions only.

Texts and notices are cut into overlapping windows of five words.  A MinHash row
is the least of a window's words in an order of its own, and a band joins several
rows; a text and a notice that agree in some band of some window are a candidate.
A notice counts only with most of its five-word shingles, so at least one window
of it stands in the text unchanged, and equal windows agree in every band.

For the notices retrieved, exact shingles decide.  A notice is found where enough
of its shingles stand together in about its own order; where versions of a licence
compete for the same words, the best match wins.

A full licence text is told by its title and by passages that set it apart from
other licences, so a part of a text that holds none of these isn't found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.llm.shared import row_key, stored


def gnu(name: str, version: str, date: str) -> list[str]:
    """The usual headers for a GNU licence, and its title."""
    granted = "is free software: you can redistribute it and/or modify it under the terms of"
    return [
        f"This work is licensed under the {name}, version {version}.",
        f"{granted} the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"{granted} the {name} as published by the Free Software Foundation, version {version} of the License.",
        f"{granted} the {name} version {version} as published by the Free Software Foundation.",
        f"{granted} version {version} of the {name} as published by the Free Software Foundation.",
        f"{name} Version {version}, {date}",
    ]


def creative_commons(name: str, short: str) -> list[str]:
    """Statements of a Creative Commons licence 4.0, and how its text begins."""
    return [
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"This work is licensed under the Creative Commons {name} 4.0 International License.",
        f"Licensed under CC {short} 4.0.",
        f"This work is licensed under CC {short} 4.0.",
        f"By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License",
    ]


#: Common notices, as their licences ask to state them, and passages of the
#: licence texts.  Where incomplete notices match equally well, the first wins,
#: so newer versions come first.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of",
    ],
    "AGPL-3.0": [
        *gnu("GNU Affero General Public License", "3", "19 November 2007"),
        "your modified version must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version",
    ],
    "LGPL-3.0": [
        *gnu("GNU Lesser General Public License", "3", "29 June 2007"),
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    ],
    "LGPL-2.1": [
        *gnu("GNU Lesser General Public License", "2.1", "February 1999"),
        "This license, the Lesser General Public License, applies to some specially designated software packages--typically libraries--of the Free Software Foundation and other authors who decide to use it.",
    ],
    "LGPL-2.0": [
        *gnu("GNU Library General Public License", "2", "June 1991"),
        *gnu("GNU Lesser General Public License", "2", "June 1991"),
    ],
    "GPL-3.0": [
        *gnu("GNU General Public License", "3", "29 June 2007"),
        "The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses for most software and other practical works are designed to take away your freedom to share and change the works.",
    ],
    "GPL-2.0": [
        *gnu("GNU General Public License", "2", "June 1991"),
        "This General Public License applies to most of the Free Software Foundation's software and to any other program whose authors commit to using it.",
    ],
    "GPL-1.0": [
        *gnu("GNU General Public License", "1", "February 1989"),
        "is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1, or (at your option) any later version.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "means any form of the work other than Source Code Form. \"Larger Work\" means a work that combines Covered Software with other material, in a separate file or files, that is not Covered Software.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Use of this source code is governed by a BSD-style license",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
        "Licensed under the ISC License.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law, including all related and neighboring rights, to the extent allowed by law.",
        "This work is licensed under CC0 1.0 Universal",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner(s)",
    ],
    "CC-BY-4.0": creative_commons("Attribution", "BY"),
    "CC-BY-SA-4.0": creative_commons("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-ND-4.0": creative_commons("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-NC-4.0": creative_commons("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-SA-4.0": creative_commons("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    "CC-BY-NC-ND-4.0": creative_commons("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
}
SHINGLE_WORDS = 5
#: With three rows a band tells apart most windows that share only common words;
#: with two bands, half of those with one word of five changed are retrieved too.
BANDS, ROWS = 2, 3
#: Words of a text that are looked at together when matches compete.
CELL = 32


def words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    found = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(found, lambda word: word != "")


def shingle_hashes(column: str) -> Column:
    last = F.size(column) - SHINGLE_WORDS
    one = lambda i: F.xxhash64(*[F.get(F.col(column), i + k) for k in range(SHINGLE_WORDS)])
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), one))


def banded(rows: DataFrame, *keep: str) -> DataFrame:
    """A row for each window of the array ``words``, with its bands ``b0``, ``b1``, ..."""
    codes = rows.where(F.size("words") >= SHINGLE_WORDS).select(*keep, F.transform("words", lambda word: F.xxhash64(word)).alias("codes"))
    cut = lambda at: F.struct(*[F.get(F.col("codes"), at + k).alias(f"w{k}") for k in range(SHINGLE_WORDS)])
    windows = codes.select(*keep, F.inline(F.transform(F.sequence(F.lit(0), F.size("codes") - SHINGLE_WORDS), cut)))
    row = lambda order: F.least(*[F.xxhash64(F.lit(order), f"w{k}") for k in range(SHINGLE_WORDS)])
    return windows.select(*keep, *[F.xxhash64(*[row(band * ROWS + i) for i in range(ROWS)]).alias(f"b{band}") for band in range(BANDS)])


def retrieved(rows: DataFrame, notices: DataFrame) -> DataFrame:
    """(doc, notice) for the notices that agree with a text in some band.

    The bands of all notices are a constant of a few thousand numbers."""
    keys = banded(notices, "notice").select("notice", F.posexplode(F.array(*[f"b{band}" for band in range(BANDS)])).alias("band", "value")).distinct()
    known: dict[int, set[int]] = {}
    for row in keys.collect():
        known.setdefault(row.band, set()).add(row.value)
    agrees = F.lit(False)
    for band, values in known.items():
        agrees = agrees | F.col(f"b{band}").isin(list(values))
    near = banded(rows, "doc").where(agrees).select("doc", F.posexplode(F.array(*[f"b{band}" for band in range(BANDS)])).alias("band", "value"))
    return near.join(F.broadcast(keys), ["band", "value"]).select("doc", "notice").distinct()


def find_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, containment: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, license, containment, first_word) for each licence that a text
    has a notice of.

    A notice is found where the text holds at least ``containment`` of its
    shingles, with up to half its length of other words in between; case and
    punctuation don't matter.  A complete notice always counts.  An incomplete
    one doesn't where a similar notice of another licence matches better.
    first_word counts from 0.  Of several notices of a licence the fullest,
    then the first, is given.  Null and short texts hold none, and rows with
    equal id and text give one result."""
    texts = [(number, name, notice) for number, (name, notice) in enumerate((name, x) for name, all_of in notices.items() for x in all_of)]
    # The table of notices is a constant of the call, a few rows long.
    known = docs.sparkSession.createDataFrame(texts, "notice int, license string, text string")
    known = known.withColumn("words", words("text")).withColumn("hashes", shingle_hashes("words")).where("hashes is not null")
    own = {row.notice: set(row.hashes) for row in known.select("notice", "hashes").collect()}
    # Notices of other licences that hold half of a notice's shingles or more.
    alike = [(a, [b for b in own if texts[a][1] != texts[b][1] and 2 * len(own[a] & own[b]) >= len(own[a])]) for a in own]
    rivals = docs.sparkSession.createDataFrame(alike, "notice int, rivals array<int>")
    size = F.size(F.array_distinct("hashes")).alias("size")
    keys = known.join(F.broadcast(rivals), "notice").select("notice", "license", "rivals", size, F.posexplode("hashes").alias("place", "hash"))

    rows = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("doc"), F.col(text).alias("text"))
    numbered = F.transform("hashes", lambda value, at: F.struct(at.alias("at"), value.alias("hash")))
    wanted = sorted(set().union(*own.values()))
    candidates = stored(retrieved(rows.select("doc", words("text").alias("words")), known), "retrieved-notices")
    held = rows.join(candidates.select("doc").distinct(), "doc", "left_semi")
    held = held.withColumn("words", words("text")).withColumn("hashes", shingle_hashes("words"))
    hits = held.select("doc_id", "doc", F.inline(F.filter(numbered, lambda x: x["hash"].isin(wanted))))

    # Where the notice would start; starts up to half a notice apart share a slot.
    slot = F.floor((F.col("at") - F.col("place")) / F.ceil(F.col("size") / 4))
    placed = hits.join(F.broadcast(keys), "hash").join(candidates, ["doc", "notice"], "left_semi").withColumn("slot", F.explode(F.array(slot, slot - 1, slot - 2)))
    found = placed.groupBy("doc_id", "doc", "notice", "license", "rivals", "size", "slot").agg(F.size(F.collect_set("hash")).alias("found"), F.min("at").alias("first"), F.max("at").alias("last"))
    found = found.withColumn("containment", F.col("found") / F.col("size")).where(F.col("containment") >= containment)
    matches = stored(found.drop("slot", "size", "found").distinct(), "notice-matches")

    cells = F.sequence(F.floor(F.col("first") / CELL), F.floor(F.col("last") / CELL))
    others = matches.select("doc", "notice", "first", "last", "containment", F.explode(cells).alias("cell")).alias("other")
    mine = matches.withColumn("cell", F.floor(F.col("first") / CELL)).alias("mine")
    better = F.expr("other.containment > mine.containment or other.containment = mine.containment and other.notice < mine.notice")
    same_place = F.expr("other.doc = mine.doc and other.cell = mine.cell and mine.first between other.first and other.last")
    beaten = same_place & better & F.expr("mine.containment < 1 and array_contains(mine.rivals, other.notice)")
    best = F.max(F.struct("containment", (-F.col("first")).alias("place"))).alias("best")
    left = mine.join(others, beaten, "left_anti").groupBy("doc", "doc_id", "license").agg(best)
    return left.select("doc_id", "license", "best.containment", (-F.col("best.place")).cast("bigint").alias("first_word"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
