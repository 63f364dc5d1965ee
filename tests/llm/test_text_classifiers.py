import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from climarc.llm import quality, toxicity
from climarc.llm.classifiers import held_out
from climarc.llm.toxicity import COMMON

LABELS = "doc_id bigint, quality int, toxic int, text string"
DOCS = "doc_id bigint, text string, lang string, score string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts in four languages: toxic ones hold invented slurs, and
    poor ones shout or consist of marks."""
    rng = random.Random(7)
    docs, labels = [], []
    for i in range(3000):
        lang = rng.choice(list(COMMON))
        toxic, good = int(rng.random() < 0.15), int(rng.random() < 0.8)
        words = [rng.choice(COMMON[lang].split()) if rng.random() < 0.5 else "".join(rng.choice("aeinrstl") for _ in range(6)) for _ in range(rng.randint(8, 300))]
        for _ in range(2 * toxic + toxic * len(words) // 40):
            words[rng.randrange(len(words))] = f"{lang}grok" + rng.choice(["a", "en", "ist", "o"])
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w + rng.choice(["###", "$$$"]) for w in words]
        docs.append((i, " ".join(words), lang, "x"))
        labels.append((i, good, toxic, "x"))
    docs += [(-1, None, None, None), (-2, "", None, None), (None, "a b", None, None), (-3, "word " * 300_000, None, None)]
    labels += [(-1, None, None, None), (99_999, 1, 1, None)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)


def balanced(rows):
    rows = [(r.label, r.score >= 0.5) for r in rows]
    return np.mean([np.mean([s == bool(y) for y, s in rows if y == label]) for label in (0, 1)])


@pytest.mark.parametrize("module, label, score, folds", [(toxicity, "toxic", toxicity.with_toxicity, (5, 0)), (quality, "quality", quality.with_quality, (3, 1))])
def test_held_out_accuracy(corpus, module, label, score, folds):
    docs, labels = corpus
    scored = score(docs, module.train(docs, labels), into="score")
    assert scored.count() == docs.count() and scored.where("score is null or score not between 0 and 1").count() == 0
    known = labels.where(f"{label} is not null").select("doc_id", F.col(label).alias("label"))
    rows = scored.select("doc_id", "score").join(known, "doc_id").where(held_out("doc_id", *folds)).collect()
    assert balanced(rows) > 0.95


def test_no_labels_and_no_documents(corpus):
    docs, labels = corpus
    for module, score in ((toxicity, toxicity.with_toxicity), (quality, quality.with_quality)):
        model = module.train(docs, labels.limit(0))
        assert score(docs.limit(5), model).count() == 5
        assert score(docs.limit(0), model).count() == 0


def test_pairs_by_the_sum_of_squares():
    machine = quality.FactorisationMachine(3)
    machine.vectors = np.random.default_rng(1).normal(size=machine.vectors.shape)
    features, values = np.array([3, 9, 70, 400]), np.array([1.0, 0.5, 2.0, -1.0])
    expected = sum(values[i] * values[j] * machine.vectors[features[i]] @ machine.vectors[features[j]] for i in range(4) for j in range(i))
    assert machine.logits([(features, values)])[0] == pytest.approx(expected)


def test_long_texts_score_like_their_pieces(monkeypatch):
    network = toxicity.Network()
    network.words[:] = np.random.default_rng(2).normal(size=network.words.shape)
    text = np.random.default_rng(3).integers(0, 1 << 30, 5000)
    whole = network.logits([text])
    monkeypatch.setattr(toxicity, "CHUNK", 700)
    assert network.logits([text, text[:10]])[0] == pytest.approx(whole[0], rel=1e-4)


def test_ends_of_pieces_are_no_ends_of_texts(monkeypatch):
    network = toxicity.Network()
    falling = toxicity.word_numbers("one two three four")
    network.words[toxicity.split(falling)[0], 0] = [1, 0.75, 0.5, 0.25]
    for weights in network.filters:
        weights[:] = 0
    # The filters of two words answer to a fall from a word to the next.
    network.filters[1][0], network.filters[1][toxicity.DIMENSIONS] = 1, -1
    text = np.r_[np.repeat(falling[:1], 3000), falling]
    whole = network.logits([text])
    monkeypatch.setattr(toxicity, "CHUNK", 700)
    assert network.logits([text])[0] == pytest.approx(whole[0])
