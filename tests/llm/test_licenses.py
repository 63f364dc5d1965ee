import random
import re

from climarc.llm.licenses import NOTICES, find_notices

SCHEMA = "doc_id bigint, text string, words string"


def test_notices_are_found_anywhere(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choice(["the", "license", "under", "work", "of", "ab", "cd"]) for _ in range(n))
    rows, expected = [], {}
    for i in range(300):
        name = rng.choice(list(NOTICES))
        before = rng.randint(0, 40)
        notice = rng.choice(NOTICES[name])
        rows.append((i, f"{filler(before)} \n{notice.upper() if i % 2 else notice}\n{filler(rng.randint(0, 40))}", "x"))
        expected[i] = (name, 1.0, before)
    got = {r.doc_id: (r.license, r.containment, r.first_word) for r in find_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected


def test_only_full_enough_notices_count(spark):
    gpl = "This work is licensed under the GNU General Public License, version 3."
    rows = [(1, gpl.replace("version 3", "version two"), ""), (2, " ".join(gpl.split()[:8]), ""), (3, "released under the license MIT", ""), (4, None, ""), (5, "", ""), (6, "a b", ""), (None, gpl, ""), (None, gpl, "")]
    found = find_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.license, r.containment) for r in found) == [(0, "GPL-3.0", 1.0), (1, "GPL-3.0", 0.875)]
    assert find_notices(spark.createDataFrame([], SCHEMA)).count() == 0


def test_plan_runs_no_python(spark):
    plan = find_notices(spark.createDataFrame([(1, "a", "")], SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_headers_name_their_own_version(spark):
    # Headers as projects write them; the project names are made up for the test.
    gpl = "{} is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.\n"
    texts = {
        "GPL-3.0": "# This program" + gpl.format("", "", 3),
        "GPL-2.0": "# Foo" + gpl.format("", "", 2),
        "LGPL-2.1": "# This library" + gpl.format("", "Lesser ", 2.1),
        "LGPL-2.0": "# This library" + gpl.format("", "Library ", 2),
        "AGPL-3.0": "# Foo" + gpl.format("", "Affero ", 3),
        "CC-BY-SA-4.0": "Text: this work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    }
    rows = [(i, text, name) for i, (name, text) in enumerate(texts.items())]
    rows += [(90, "This work is licensed under the GNU General Public License, version 2.", "GPL-2.0")]
    rows += [(91, texts["GPL-2.0"] + texts["LGPL-2.1"], "GPL-2.0 LGPL-2.1")]
    got = {}
    for row in find_notices(spark.createDataFrame(rows, SCHEMA)).collect():
        got.setdefault(row.doc_id, []).append(row.license)
    assert {i: " ".join(sorted(names)) for i, names in got.items()} == {i: names for i, _, names in rows}


def test_no_short_notice_is_missed_by_chance(spark):
    rows = [(i, f"Released under the MIT License. {i} {i * i} more {i}", "") for i in range(5000)]
    assert find_notices(spark.createDataFrame(rows, SCHEMA)).where("first_word = 0").count() == 5000


def test_notices_with_changed_words_are_retrieved(spark):
    """The bands find what a look at all shingles finds."""
    rng = random.Random(4)
    rows, expected = [], set()
    for i in range(400):
        name = rng.choice(list(NOTICES))
        words = re.findall(r"\w+", rng.choice(NOTICES[name]).lower())
        shingles = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
        for _ in range(rng.randint(0, 2)):
            words[rng.choice([0, -1, rng.randrange(len(words))])] = "changed"
        left = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} & shingles
        if shingles and len(left) >= 0.8 * len(shingles):
            expected.add(i)
        rows.append((i, "some words before " + " ".join(words) + " and after", ""))
    found = {r.doc_id for r in find_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert expected <= found and 100 < len(expected) < 400
