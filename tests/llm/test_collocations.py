import random
import re
from collections import Counter

import pytest

from climarc.llm import collocations as co


def brute(rows, least, top, covered=100, most=5):
    """Every phrase of every language, counted and scored with plain integers."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, most + 1):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    kept = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inside = Counter()
    for (lang, *words), a in kept.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    inside[lang, *words[i:j]] = max(inside[lang, *words[i:j]], a)
    out = []
    for lang in totals:
        scored = []
        for (own, *words), a in kept.items():
            if own == lang and not 100 * inside[lang, *words] >= covered * a:
                cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
                score, k = min((1000 * a * totals[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(words).encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("covered,top", [(100, 2000), (80, 7)])
def test_matches_brute_force(spark, covered, top):
    rng = random.Random(2)
    fixed = ["new york", "the end of the line", "É a b", "a a a a a a a", "\U0001f600 x", "ﬀ z"]
    word = lambda: rng.choice(fixed) if rng.random() < 0.3 else rng.choice(["The", "a", "of", "x\x1cy", "Été", "end", "q" + str(rng.randrange(40))])
    text = lambda: "".join(word() + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(rng.randint(0, 60)))
    rows = [(text(), rng.choice(["en", "en", "fr", None])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("", "de"), ("...", "de")] + rows[:20]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    got = co.collocations(docs, least=12, covered=covered, top=top).collect()
    expected = brute(rows, 12, top, covered)
    assert len(expected) > 12 and sorted(map(tuple, got)) == expected


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    n, a, l, r = 9 * 10**13, 8 * 10**13 - 1, 8 * 10**13 + 7, 8 * 10**13 + 1
    rows = [("en", 0, "", n, ""), ("en", 1, "a", l, ""), ("en", 1, "b", r, ""), ("en", 2, "a b", a, "a")]
    counted = spark.createDataFrame(rows, "lang string, size int, phrase string, n bigint, prefix string")
    monkeypatch.setattr(co, "frequent_phrases", lambda *_: counted)
    (row,) = co.collocations(counted).collect()
    assert tuple(row) == ("en", 1, "a b", a, l, r, n, 1000 * a * n // (l * r))


def test_an_empty_table_has_no_phrases(spark):
    assert co.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
