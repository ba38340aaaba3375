"""Substring dedup: remove word sequences that an earlier text already holds.

Stretches of text that share an anchor (see `passages`) form a small reference
shard.  A suffix automaton grows over the shard in document order; as each word
is added, the automaton gives the longest sequence ending there that occurred
before (the matching statistic).  Where that reaches `window` words, the words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.frames import map_batches, prepared, utf8
from vitalwatch.llm.passages import Shape, covered, repeated_windows, spans_by_document
from vitalwatch.llm.rolling import word_bounds

WINDOW = 20
ANCHOR_WORDS = 8
#: Most text of one shard; its automaton takes about a hundred times as much memory.
SHARD_BYTES = 2 << 20


class SuffixAutomaton:
    """Suffix automaton of a growing sequence."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        self.last = 0

    def add(self, symbol: object) -> int:
        """Append a symbol; the length of the longest suffix that had occurred before."""
        follow, link, length = self.next, self.link, self.length
        state, new = self.last, len(length)
        follow.append({})
        length.append(length[state] + 1)
        link.append(0)
        while state >= 0 and symbol not in follow[state]:
            follow[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = follow[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(length)
                follow.append(dict(follow[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and follow[state].get(symbol) == target:
                    follow[state][symbol] = copy
                    state = link[state]
                target = copy
            link[new] = target
        self.last = new
        return length[link[new]]


def matches(shard: list[list], window: int) -> Iterator[tuple[int, int, int]]:
    """Runs of windows that occur earlier in the shard: (sequence, first start, count)."""
    automaton = SuffixAutomaton()
    for which, sequence in enumerate(shard):
        first = count = 0
        for at, symbol in enumerate(sequence):
            if automaton.add(symbol) >= window:
                if not count:
                    first = at - window + 1
                count += 1
            elif count:
                yield which, first, count
                count = 0
        if count:
            yield which, first, count
        automaton.add(("end", which))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, window: int = WINDOW, keep_layout: bool = True) -> DataFrame:
    """Remove every word in a run of `window` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one,
    judged on the texts as given.  Words are what stands between ASCII white
    space.  Returns the columns of `docs` with the shortened text, and n_words and
    n_removed (added columns replace any of the same name).  With `keep_layout`
    the white space after each kept word stays; else kept words are joined by one
    space.

    A null text has no words and stays null; texts under `window` words, empty
    ones and documents with a null doc_id stay whole.  Rows that repeat a doc_id
    count as one place: they lose the same words.
    """
    prepared(spark)
    shape = Shape(window, min(ANCHOR_WORDS, window), words=True, group_bytes=SHARD_BYTES)
    found = repeated_windows(docs, shape, lambda shard: matches([x.split(b" ") for x in shard], window), keep_first=True)
    spans = spans_by_document(found, window).withColumnRenamed("spans", "__spans")
    names = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    rows = docs.select(*names, F.col("text").isNull().alias("__null"), utf8().alias("__data")).join(spans, "doc_id", "left")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, words, removed = [], [], []
        columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        for null, value, spans in zip(columns["__null"].to_pylist(), columns["__data"].to_pylist(), columns["__spans"].to_pylist()):
            cut = 0
            if spans:
                starts, ends = word_bounds(np.frombuffer(value, np.uint8))
                gone, count = covered(spans, len(starts)), len(starts)
                cut = int(gone.sum())
                stops = np.append(starts[1:], len(value)) if keep_layout else ends
                kept = [value[a:b] for a, b in zip(starts[~gone].tolist(), stops[~gone].tolist())]
                value = (b"" if keep_layout else b" ").join(kept)
            else:
                split = value.split()
                count = len(split)
                if not keep_layout:
                    value = b" ".join(split)
            texts.append(None if null else value)
            words.append(count)
            removed.append(cut)
        return pa.record_batch(
            [*(columns[c] for c in names), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
            names=[*names, "text", "n_words", "n_removed"],
        )

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    done = map_batches(rows, work, f"{kinds}, text string, n_words long, n_removed long")
    return done.select(*docs.columns, *[c for c in ("n_words", "n_removed") if c not in docs.columns])
