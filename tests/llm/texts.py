"""Small invented corpora with the odd rows that real ones have."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, score double, kept string"


def words(rng, count, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(count)]


def odd_corpus(spark, seed=1):
    """Texts made up for the test: shared passages, copies, periodic and very long texts, nulls, empty and repeated rows."""
    rng = random.Random(seed)
    passage = " ".join(words(rng, 90))
    texts = [" ".join(words(rng, rng.randrange(1, 200))) for _ in range(25)]
    texts += [f"{' '.join(words(rng, 30))}\n{passage[rng.randrange(60):]} é{i}  {' '.join(words(rng, 10))}" for i in range(8)]
    texts += [texts[3], texts[3], texts[4] + " end", "ab " * 700, "", " \n\t", "Ünï çödé", None, None, " ".join(words(rng, 30_000, 10**6))]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 7, 0.5, "clash") for i, t in enumerate(texts)]
    rows += [rows[2], (None, "a text without an id", "en", "s0", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)
