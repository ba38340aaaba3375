"""Classifiers, judged on texts they have not seen."""

import random

import pytest

from tests.llm.texts import SCHEMA, odd_corpus
from vitalwatch.llm import languages, quality, toxicity

LETTERS = {"aa": "abcde", "bb": "vwxyz", "cc": "klmnéü"}


def made_up(spark, count=240):
    """Three invented languages, symbol-ridden junk and one invented insult."""
    rng, rows, labels = random.Random(5), [], []
    for i in range(count):
        lang, junk, toxic = rng.choice(list(LETTERS)), i % 4 == 0, i % 5 == 0
        found = ["".join(rng.choices(LETTERS[lang], k=rng.randrange(2, 8))) for _ in range(rng.randrange(40, 90))]
        if junk:
            found = [w.upper() + "$$$" for w in found[:9]] * 6
        if toxic:
            found[rng.randrange(len(found))] = "Gribblehead!"
        rows.append((i, " ".join(found), lang))
        labels.append((i, int(not junk), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_languages(spark):
    docs, _ = made_up(spark)
    model = languages.fit_languages(spark, docs.where("doc_id < 160"))
    found = languages.predict_languages(spark, docs.where("doc_id >= 160"), model)
    assert found.where("lang = lang_pred").count() == found.count() == 80
    assert found.where("score < 0 OR score > 1").count() == 0


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_labels(spark, kind):
    docs, labels = made_up(spark)
    seen = labels.where("doc_id < 160")
    if kind == "quality":
        found = quality.score_quality(spark, docs, quality.fit_quality(spark, docs, seen))
    else:
        found = toxicity.score_toxicity(spark, docs, toxicity.fit_toxicity(spark, docs, seen))
    judged = found.join(labels, "doc_id").where("doc_id >= 160")
    assert judged.where(f"(score >= 0.5) = ({kind} = 1)").count() >= 76


def test_odd_rows_and_missing_labels(spark):
    docs = odd_corpus(spark)
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    found = quality.score_quality(spark, docs, quality.fit_quality(spark, docs, none))
    assert found.columns == [c for c in docs.columns if c != "score"] + ["score"]
    assert {r.score for r in found.collect()} == {0.5}
    found = toxicity.score_toxicity(spark, docs, toxicity.fit_toxicity(spark, docs, none))
    assert {r.score for r in found.collect()} == {0.5}
    model = languages.fit_languages(spark, docs)
    found = languages.predict_languages(spark, docs, model).collect()
    assert {r.lang_pred for r in found if not any(c.isalpha() for c in r.text or "")} == {"und"}
    assert {r.lang_pred for r in found if any(c.isalpha() for c in r.text or "")} == {"en"}
    empty = spark.createDataFrame([], SCHEMA)
    assert languages.predict_languages(spark, empty, languages.fit_languages(spark, empty)).count() == 0
