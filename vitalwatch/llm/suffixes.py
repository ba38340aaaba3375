"""Suffix-array dedup: remove byte strings that occur anywhere else in a corpus.

Stretches of text that share an anchor (see `passages`) are suffix-sorted around
it: once by what follows the anchor and once by what precedes it, backwards.
Prefix polynomial hashes and a binary search give the common extension of two
suffixes, so a comparison takes a logarithmic number of steps.  Neighbours in the
two orders have the longest common extensions.  Where one neighbour has both, the
repeated string is theirs, and its bytes are compared.  Where they differ after all,
or the longest extensions belong to different neighbours, the windows of that shard
are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitalwatch.llm.frames import map_batches, prepared, utf8
from vitalwatch.llm.passages import PLACE_BITS, Shape, covered, digests, repeated_windows, spans_by_document
from vitalwatch.llm.rolling import BYTE_VALUES, gram_hash, powers, prefix_hash

WINDOW = 400
ANCHOR_BYTES = 64
#: Most text of one shard; its hashes take about sixty times as much memory.
SHARD_BYTES = 4 << 20
_MASK = (1 << 64) - 1


class SuffixShard:
    """Passages around one anchor, sorted by hash-compared extensions."""

    def __init__(self, passages: list[bytes], gram: int) -> None:
        self.text = b"".join(passages)
        self.ends = np.cumsum([len(p) for p in passages]).tolist()
        self.starts = [0, *self.ends[:-1]]
        self.anchors = [start + self._anchor(p, gram) for start, p in zip(self.starts, passages)]
        self.prefix = prefix_hash(BYTE_VALUES[np.frombuffer(self.text, np.uint8)]).data
        self.powers = powers(len(self.text) + 1)[0].data

    @staticmethod
    def _anchor(passage: bytes, gram: int) -> int:
        grams = gram_hash(prefix_hash(BYTE_VALUES[np.frombuffer(passage, np.uint8)]), gram)
        return int(np.argmin(grams >> np.uint64(PLACE_BITS)))

    def _same(self, a: int, b: int, size: int) -> bool:
        """Whether the strings of `size` bytes at a and b have equal hashes; a <= b."""
        prefix = self.prefix
        ours = (prefix[a + size] - prefix[a]) * self.powers[b - a]
        return (ours - prefix[b + size] + prefix[b]) & _MASK == 0

    def common(self, i: int, j: int, back: bool) -> int:
        """Length of the common extension after the two anchors, or before them."""
        a, b = self.anchors[i], self.anchors[j]
        if a > b:
            i, j, a, b = j, i, b, a
        if back:
            low, high = 0, min(a - self.starts[i], b - self.starts[j])
        else:
            low, high = 0, min(self.ends[i] - a, self.ends[j] - b)
        while low < high:
            half = (low + high + 1) // 2
            if self._same(a - half, b - half, half) if back else self._same(a, b, half):
                low = half
            else:
                high = half - 1
        return low

    def order(self, back: bool) -> list[int]:
        """The passages, mergesorted by their extension."""

        def compare(i: int, j: int) -> int:
            size = self.common(i, j, back)
            if back:
                a, b = self.anchors[i] - size - 1, self.anchors[j] - size - 1
                over = (a < self.starts[i], b < self.starts[j])
            else:
                a, b = self.anchors[i] + size, self.anchors[j] + size
                over = (a >= self.ends[i], b >= self.ends[j])
            return over[1] - over[0] if any(over) else self.text[a] - self.text[b]

        return sorted(range(len(self.anchors)), key=cmp_to_key(compare))


def _neighbours(order: list[int]) -> list[list[int]]:
    beside: list[list[int]] = [[] for _ in order]
    for a, b in zip(order, order[1:]):
        beside[a].append(b)
        beside[b].append(a)
    return beside


def repeats(passages: list[bytes], window: int, gram: int) -> Iterator[tuple[int, int, int]]:
    """Runs of windows that two of the passages share: (passage, first start, count)."""
    if len(passages) < 2:
        return
    shard = SuffixShard(passages, gram)
    after, before = (_neighbours(shard.order(back)) for back in (False, True))
    found = []
    for i, anchor in enumerate(shard.anchors):
        reach = {j: (shard.common(i, j, True), shard.common(i, j, False)) for j in {*after[i], *before[i]}}
        left, right = (max(r[k] for r in reach.values()) for k in (0, 1))
        if left + right < window:
            continue
        twin = next((j for j, r in reach.items() if r == (left, right)), None)
        other = None if twin is None else shard.anchors[twin]
        if twin is None or shard.text[anchor - left : anchor + right] != shard.text[other - left : other + right]:
            yield from _window_runs(passages, window)
            return
        found.append((i, anchor - left - shard.starts[i], left + right - window + 1))
    yield from found


def _again(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    equal = np.diff(values[order]) == 0
    found = np.zeros(len(values), bool)
    found[order[1:][equal]] = found[order[:-1][equal]] = True
    return found


def _window_runs(passages: list[bytes], window: int) -> Iterator[tuple[int, int, int]]:
    """As `repeats`, window by window: those whose hash repeats are told apart by a digest."""
    hashes = [gram_hash(prefix_hash(BYTE_VALUES[np.frombuffer(p, np.uint8)]), window) for p in passages]
    sizes = np.array([len(h) for h in hashes])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hits = np.flatnonzero(_again(np.concatenate(hashes)))
    if len(hits):
        hits = hits[_again(digests([passages[i][x : x + window] for i, x in zip(owner[hits].tolist(), place[hits].tolist())]))]
    if len(hits):
        cuts = np.flatnonzero((np.diff(hits) != 1) | (np.diff(owner[hits]) != 0)) + 1
        for run in np.split(hits, cuts):
            yield int(owner[run[0]]), int(place[run[0]]), len(run)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every byte in a string of `window` bytes that also starts anywhere else.

    Texts are taken as UTF-8 and judged as given; matches stay inside a document,
    may overlap, and both sides of a match go.  Returns the columns of `docs` and,
    in place of any of the same name: n_bytes, n_removed, n_spans (runs removed) and
    kept, the remaining bytes.  A cut may fall inside a character, so kept is binary.

    A null text counts as empty.  Documents under `window` bytes and those with a
    null doc_id stay whole.  Rows that repeat a doc_id lose the same bytes.
    """
    prepared(spark)
    gram = min(ANCHOR_BYTES, window)
    shape = Shape(window, gram, words=False, group_bytes=SHARD_BYTES)
    found = repeated_windows(docs, shape, lambda shard: repeats(shard, window, gram), keep_first=False)
    spans = spans_by_document(found, window).withColumnRenamed("spans", "__spans")
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    names = [c for c in docs.columns if c not in added]
    rows = docs.select(*names, utf8().alias("__data")).join(spans, "doc_id", "left")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        made = []
        for value, spans in zip(columns["__data"].to_pylist(), columns["__spans"].to_pylist()):
            size, cut, runs = len(value), 0, 0
            if spans:
                gone = covered(spans, size)
                cut = int(gone.sum())
                runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                value = np.frombuffer(value, np.uint8)[~gone].tobytes()
            made.append((size, cut, runs, value))
        size, cut, runs, kept = zip(*made)
        return pa.record_batch([*(columns[c] for c in names), *(pa.array(x, pa.int64()) for x in (size, cut, runs)), pa.array(kept, pa.binary())], names=[*names, *added])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    return map_batches(rows, work, f"{kinds}, n_bytes long, n_removed long, n_spans long, kept binary")
