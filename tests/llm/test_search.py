"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import pytest

from tests.llm.texts import SCHEMA, odd_corpus
from vitalwatch.llm import search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def ranked(docs, items, count):
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    total, words = len(held), sum(sum(c.values()) for _, c in held)
    df, out = Counter(t for _, c in held for t in c), []
    for item in {i for i, _ in items}:
        query, scores = {t for i, text in items if i == item for t in terms(text)}, []
        for doc, c in held:
            m = 50 + 50 * sum(c.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in query if t in c)
            if score:
                scores.append((-score, doc))
        out += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:count], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("count, query_bytes", [(3, 1 << 20), (50, 40)])
def test_best_documents(spark, count, query_bytes):
    docs = odd_corpus(spark)
    items = [(1, "W1 w2, w3 w3!"), (2, "ünï w7 nowhere"), (2, "w8"), (None, "ab"), (3, None), (4, " \n"), (5, "w1 w2 w3"), (5, "w1 w2 w3"), (6, "nowhere")]
    frame = spark.createDataFrame([(*r, 0) for r in items], "item_id int, text string, rank int")
    found = search.top_documents(spark, docs, frame, count, query_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = sorted((tuple(r) for r in found.collect()), key=str)
    assert rows == ranked([(r.doc_id, r.text) for r in docs.collect()], items, count)


def test_small_lots_find_the_same(spark, monkeypatch):
    """Documents indexed a few at a time keep the best of all."""
    docs = spark.createDataFrame([(i, f"tie {'common ' * (i % 7)}w{i % 3}") for i in range(300)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "common w1"), (2, "tie")], "item_id long, text string")
    whole = sorted(map(tuple, search.top_documents(spark, docs, items, 20).collect()), key=str)
    assert whole == ranked([(r.doc_id, r.text) for r in docs.collect()], [(1, "common w1"), (2, "tie")], 20)
    monkeypatch.setattr(search, "POSTINGS", 10)
    assert sorted(map(tuple, search.top_documents(spark, docs, items, 20).collect()), key=str) == whole


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "w1")], "item_id int, text string")
    assert search.top_documents(spark, docs, items).count() == 0
    assert search.top_documents(spark, odd_corpus(spark), items.limit(0)).count() == 0
