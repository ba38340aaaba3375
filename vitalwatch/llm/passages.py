"""Find where passages repeat across a corpus, without comparing documents pairwise.

Every window of `window` symbols (words or bytes) is filed under an anchor: the
smallest hash among the shorter grams it holds.  Equal windows have equal
anchors, and neighbouring windows mostly share theirs, so a document becomes a
few hundred *stretches* of windows instead of one row per window:

* a stretch whose anchor occurs once in the corpus holds no repeated window;
* stretches with the same content, by a cryptographic digest, are copies in full;
* only stretches that share an anchor but differ are read again and compared,
  anchor by anchor, by the caller's own method.

Anchors with more text than one task should hold are compared window by window
instead, as one more aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.frames import map_batches, stored, utf8
from vitalwatch.llm.rolling import BYTE_VALUES, gram_hash, prefix_hash, sliding_min, word_bounds, word_hashes

#: Low bits of a windowed minimum that hold the gram's position.
PLACE_BITS = 24
#: Symbols of one document handled at once; longer ones go in overlapping parts.
PART = 1 << 21


@dataclass(frozen=True)
class Shape:
    """What repeats: `window` successive bytes or words, anchored by grams of `gram`.

    Different stretches of one anchor are compared in one task up to `group_bytes`.
    """

    window: int
    gram: int
    words: bool
    group_bytes: int

    def read(self, data: bytes) -> Symbols:
        """A document's bytes, or its words with one space between them."""
        if not self.words:
            return Symbols(data, None, None)
        text = b" ".join(data.split())
        return Symbols(text, *word_bounds(np.frombuffer(text, np.uint8)))


@dataclass(frozen=True)
class Symbols:
    """A text whose symbols are its bytes, or the words that `starts` and `ends` mark."""

    text: bytes
    starts: np.ndarray | None
    ends: np.ndarray | None

    def __len__(self) -> int:
        return len(self.text if self.starts is None else self.starts)

    def values(self) -> np.ndarray:
        """64-bit values to pick anchors by; different words may share one."""
        data = np.frombuffer(self.text, np.uint8)
        return BYTE_VALUES[data] if self.starts is None else word_hashes(data)

    def contents(self, first: np.ndarray, end: np.ndarray) -> list[bytes]:
        """The text of the runs of symbols [first, end)."""
        if self.starts is not None:
            first, end = self.starts[first], self.ends[end - 1]
        return [self.text[a:b] for a, b in zip(first.tolist(), end.tolist())]


def digests(contents: list[bytes]) -> np.ndarray:
    """64 bits of a cryptographic hash: no text can be built to pass for another."""
    return np.frombuffer(b"".join([blake2b(x, digest_size=8).digest() for x in contents]), np.int64)


def _stretches(values: np.ndarray, shape: Shape) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, first window and number of windows of each stretch."""
    place = np.uint64((1 << PLACE_BITS) - 1)
    last = len(values) - shape.window
    for at in range(0, last + 1, PART):
        part = values[at : at + PART + shape.window - 1]
        grams = gram_hash(prefix_hash(part), shape.gram)
        # The leftmost of the smallest: ties break by place, so no window repeats inside a stretch.
        spot = sliding_min((grams & ~place) | np.arange(len(grams), dtype=np.uint64), shape.window - shape.gram + 1) & place
        first = np.flatnonzero(np.concatenate(([True], spot[1:] != spot[:-1])))
        yield grams[spot[first]].view(np.int64), first + at, np.diff(np.append(first, len(spot)))


def stretch_table(docs: DataFrame, shape: Shape, contents: bool = True) -> DataFrame:
    """One row per stretch: its anchor and, with `contents`, content, size (bytes), doc_id, start and windows."""
    more = ["content", "size", "doc_id", "start", "windows"] if contents else []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        parts, rows = [], []
        for row, data in enumerate(batch.column(1)):
            symbols = shape.read(data.as_py())
            if len(symbols) < shape.window:
                continue
            for anchor, first, windows in _stretches(symbols.values(), shape):
                if contents:
                    found = symbols.contents(first, first + windows + shape.window - 1)
                    parts.append((anchor, digests(found), np.array([len(x) for x in found]), first, windows))
                else:
                    parts.append((anchor,))
                rows.append(np.full(len(anchor), row))
        if not parts:
            return None
        anchor, *rest = (np.concatenate(x) for x in zip(*parts))
        if not contents:
            return pa.record_batch([pa.array(anchor)], names=["anchor"])
        content, size, start, windows = rest
        ids = batch.column(0).take(pa.array(np.concatenate(rows)))
        numbers = [pa.array(x.astype(np.int32)) for x in (size, start, windows)]
        return pa.record_batch([pa.array(anchor), pa.array(content), numbers[0], ids, *numbers[1:]], names=["anchor", *more])

    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", utf8().alias("data"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, work, f"anchor long, content long, size int, doc_id {kind}, start int, windows int" if contents else "anchor long")


def _passages(docs: DataFrame, wanted: DataFrame, shape: Shape) -> DataFrame:
    """The texts of the wanted stretches: anchor, doc_id, start, symbols."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        rows, anchors, starts, found = [], [], [], []
        for row, (data, asked) in enumerate(zip(batch.column(1), batch.column(2))):
            symbols = shape.read(data.as_py())
            anchor, start, windows = (np.array(x) for x in zip(*((x["anchor"], x["start"], x["windows"]) for x in asked.as_py())))
            end = start + windows + shape.window - 1
            # Rows that repeat a doc_id may have another text, which need not reach as far.
            there = end <= len(symbols)
            rows += [row] * int(there.sum())
            anchors += anchor[there].tolist()
            starts += start[there].tolist()
            found += symbols.contents(start[there], end[there])
        return pa.record_batch([pa.array(anchors, pa.int64()), batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32()), pa.array(found, pa.binary())], names=["anchor", "doc_id", "start", "symbols"])

    asked = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("asked"))
    joined = docs.select("doc_id", utf8().alias("data")).join(asked, "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(joined, work, f"anchor long, doc_id {kind}, start int, symbols binary")


def _by_anchor(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list, list]]:
    """Document ids, starts and symbols of each anchor, out of frames sorted by it."""
    anchor, held = None, ([], [], [])
    for frame in frames:
        anchors = frame["anchor"].to_numpy()
        columns = [frame[c].tolist() for c in ("doc_id", "start", "symbols")]
        edges = [0, *(np.flatnonzero(np.diff(anchors)) + 1).tolist(), len(anchors)]
        for start, end in zip(edges, edges[1:]):
            if start < end and anchors[start] != anchor:
                if held[0]:
                    yield held
                anchor, held = anchors[start], ([], [], [])
            for into, column in zip(held, columns):
                into += column[start:end]
    if held[0]:
        yield held


def repeated_windows(
    docs: DataFrame,
    shape: Shape,
    compare: Callable[[list[bytes]], Iterator[tuple[int, int, int]]],
    keep_first: bool,
) -> DataFrame:
    """Runs of window starts whose window also occurs elsewhere: doc_id, start, windows.

    With `keep_first`, only windows that also start earlier count: in a smaller
    doc_id, or before in the same document.  `compare` gets the texts of different
    stretches around one anchor, in that order, and yields (stretch, first window,
    number of windows) for what repeats among them.
    """
    key, place = ["anchor", "content"], F.struct("doc_id", "start")
    # Written first, so that the join can split an anchor that a large part of the rows shares.
    again = stored(stretch_table(docs, shape, contents=False).groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    shared = stored(stretch_table(docs, shape).join(again, "anchor", "left_semi"), "shared-stretches")
    contents = stored(
        shared.groupBy(*key).agg(F.min(place).alias("first"), F.count("*").alias("copies"), F.first("windows").alias("windows"), F.first("size").alias("size")),
        "stretch-contents",
    )
    copied = contents.where("copies > 1").select(*key, "first")
    copies = shared.join(copied, key)
    if keep_first:
        copies = copies.where(place != F.col("first"))
    whole = copies.select("doc_id", "start", "windows")

    mixed = stored(contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("size").alias("bytes")).where("contents > 1"), "mixed-anchors")
    wanted = contents.join(mixed, "anchor").select("anchor", "bytes", F.col("first.doc_id").alias("doc_id"), F.col("first.start").alias("start"), "windows")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start int, windows int"

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, rows = [], []
        for names, starts, symbols in _by_anchor(frames):
            for which, first, count in compare(symbols):
                ids.append(names[which])
                rows.append((starts[which] + first, count))
            if len(rows) > 50_000:
                yield pd.DataFrame({"doc_id": ids, "start": [x[0] for x in rows], "windows": [x[1] for x in rows]})
                ids, rows = [], []
        if rows:
            yield pd.DataFrame({"doc_id": ids, "start": [x[0] for x in rows], "windows": [x[1] for x in rows]})

    few = _passages(docs, wanted.where(F.col("bytes") <= shape.group_bytes), shape)
    partly = few.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInPandas(compared, schema)
    found = whole.unionByName(partly)
    if wanted.where(F.col("bytes") > shape.group_bytes).limit(1).count():
        many = _passages(docs, wanted.where(F.col("bytes") > shape.group_bytes), shape)
        found = found.unionByName(_window_by_window(many, shape, keep_first, kind))
    return found


def _window_by_window(passages: DataFrame, shape: Shape, keep_first: bool, kind: str) -> DataFrame:
    """As `repeated_windows`, by one aggregation over the digests of all windows."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, rows, starts = [], [], []
        for row, (at, data) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
            symbols = shape.read(data)
            first = np.arange(len(symbols) - shape.window + 1)
            hashes.append(digests(symbols.contents(first, first + shape.window)))
            rows.append(np.full(len(hashes[-1]), row))
            starts.append(np.arange(at, at + len(hashes[-1]), dtype=np.int32))
        return pa.record_batch(
            [pa.array(np.concatenate(hashes)), batch.column(1).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(starts))],
            names=["content", "doc_id", "start"],
        )

    windows = stored(map_batches(passages, work, f"content long, doc_id {kind}, start int"), "hot-windows")
    place = F.struct("doc_id", "start")
    repeated = windows.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    joined = windows.join(repeated, "content")
    if keep_first:
        joined = joined.where(place != F.col("first"))
    return joined.select("doc_id", "start", F.lit(1).alias("windows"))


def spans_by_document(found: DataFrame, window: int) -> DataFrame:
    """Per document, the runs of symbols that repeated windows cover, sorted: doc_id, spans."""
    span = F.struct(F.col("start"), (F.col("start") + F.col("windows") + F.lit(window - 1)).alias("end"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def covered(spans: list[dict] | None, size: int) -> np.ndarray:
    """Which of `size` symbols the spans cover."""
    steps = np.zeros(size + 1, np.int64)
    for span in spans or ():
        steps[min(span["start"], size)] += 1
        steps[min(span["end"], size)] -= 1
    return np.cumsum(steps[:-1]) > 0
