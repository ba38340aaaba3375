"""Benchmark decontamination: find test items inside documents of any length.

A short item and a long document have a tiny similarity even when the document
holds the whole item, so MinHash needs sides of like size.  Items are partitioned
by their number of shingles, and for each partition documents are read as
overlapping windows of up to four times an item's size.  A window that shares a
MinHash value with an item makes the pair a candidate; the exact share of the
item's shingles that the whole document holds decides.

MinHash can miss items of few shingles, so these are looked up shingle by shingle.
Items with fewer words than a shingle are looked up as one run of words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.frames import map_batches, prepared, utf8
from vitalwatch.llm.rolling import LOOSE_BREAKS, gram_hash, prefix_hash, word_hashes

SHINGLE = 5
CONTAINMENT = 0.8
PERMUTATIONS = 48
#: Most shingles of an item that is looked up directly; each size partition holds items up to twice as large as the one before.
SMALLEST = 8
#: Most item shingles searched for at once (8 bytes each, sent to every executor).
BLOCK_SHINGLES = 1_000_000
_FILTER_BITS = 20
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_prefix(text: bytes) -> np.ndarray:
    """Prefix hash of a text's words; punctuation separates words."""
    return prefix_hash(word_hashes(np.frombuffer(text, np.uint8), LOOSE_BREAKS))


def _filed(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A filter for hashes that may be among the values, and the values in order with their owners."""
    order = np.argsort(values, kind="stable")
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[values >> np.uint64(64 - _FILTER_BITS)] = True
    return maybe, values[order], owners[order]


def _owners(filed: tuple[np.ndarray, np.ndarray, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The owners of each different hash."""
    maybe, values, owners = filed
    hits = np.unique(hashes[maybe[hashes >> np.uint64(64 - _FILTER_BITS)]])
    first, last = np.searchsorted(values, hits, "left"), np.searchsorted(values, hits, "right")
    return np.concatenate([owners[:0], *[owners[a:b] for a, b in zip(first[first < last], last[first < last])]])


class ItemIndex:
    """The shingles of a block's short items, and MinHash signatures of the others by size partition."""

    def __init__(self, items: list[np.ndarray], threshold: float) -> None:
        self.items, self.threshold = items, threshold
        self.multipliers = np.random.default_rng(7).integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        members = defaultdict(list)
        for which, shingles in enumerate(items):
            size = SMALLEST
            while size < len(shingles):
                size *= 2
            members[size].append(which)
        self.sizes = np.array([len(x) for x in items])
        short = members.pop(SMALLEST, [])
        self.short = _filed(np.concatenate([items[i] for i in short]), np.repeat(short, self.sizes[short])) if short else None
        self.partitions = {}
        for size, group in sorted(members.items()):
            values = np.concatenate([self._permuted(items[i]).min(0) for i in group])
            self.partitions[size] = _filed(values, np.repeat(group, PERMUTATIONS))

    def _permuted(self, shingles: np.ndarray) -> np.ndarray:
        return shingles[:, None] * self.multipliers

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Longer items that share a MinHash value with a window of the document."""
        found: set[int] = set()
        if not self.partitions or not len(shingles):
            return found
        starts = np.arange(0, len(shingles), SMALLEST)
        # In parts, so that a very long text needs no more memory than its shingles.
        lows = np.concatenate([np.minimum.reduceat(self._permuted(shingles[a : a + 8192]), starts[: -(-len(shingles[a : a + 8192]) // SMALLEST)]) for a in range(0, len(shingles), 8192)])
        size = SMALLEST
        for wanted, filed in self.partitions.items():
            while size < wanted:
                lows = np.minimum.reduceat(lows, np.arange(0, len(lows), 2))
                size *= 2
            windows = np.minimum(lows[:-1], lows[1:]) if len(lows) > 1 else lows
            found.update(_owners(filed, windows).tolist())
        return found

    def held_by(self, shingles: np.ndarray, runs: Iterable[np.ndarray] = ()) -> list[tuple[int, float]]:
        """Items of which the document holds enough, with the exact share.

        runs: hashes of the document's runs of fewer words, for each length that items have.
        """
        shares: list[tuple[int, float]] = []
        if self.short:
            for hashes in (shingles, *runs):
                which, held = np.unique(_owners(self.short, hashes), return_counts=True)
                shares += zip(which.tolist(), (held / self.sizes[which]).tolist())
        if found := self.candidates(shingles):
            whole = np.unique(shingles)
            shares += [(i, float(np.isin(self.items[i], whole, assume_unique=True).mean())) for i in found]
        return sorted((i, share) for i, share in shares if share >= self.threshold)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """Pairs of document and benchmark item it holds: doc_id, item_id, containment.

    Containment is the share of the item's distinct five-word shingles found
    anywhere in the document; case and punctuation do not matter.  An item of fewer
    words is held where all of them follow each other, so a one-word item is held by
    every document with that word.  Texts without words neither leak nor hold anything.
    Repeated rows on either side each give their pairs.  The items are searched
    for in blocks of bounded size, one pass over the documents for each.
    """
    prepared(spark)

    def shingled(batch: pa.RecordBatch) -> pa.RecordBatch:
        prefixes = [word_prefix(x.as_py()) for x in batch.column(1)]
        sizes = [min(len(p) - 1, SHINGLE) for p in prefixes]
        found = [np.unique(gram_hash(p, n)).view(np.int64) if n else [] for p, n in zip(prefixes, sizes)]
        return pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64())), pa.array(sizes, pa.int32())], names=["item_id", "shingles", "size"])

    kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    items = map_batches(benchmark.select("item_id", utf8(F.lower("text")).alias("data")), shingled, f"item_id {kinds[1]}, shingles array<bigint>, size int").where("size(shingles) > 0")
    total = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = -(-total // BLOCK_SHINGLES)
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, containment double"
    texts = docs.select("doc_id", utf8(F.lower("text")).alias("data"))
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block).toArrow()
        if rows.num_rows:
            found = found.unionByName(_search(texts, rows, threshold, schema))
    return found


def _search(texts: DataFrame, items: pa.Table, threshold: float, schema: str) -> DataFrame:
    names = items.column(0).combine_chunks()
    sent = texts.sparkSession.sparkContext.broadcast([np.array(x, np.int64).view(np.uint64) for x in items.column(1).to_pylist()])
    shorter = sorted(set(items.column(2).to_pylist()) - {SHINGLE})
    index: list[ItemIndex] = []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not index:
            index.append(ItemIndex(sent.value, threshold))
        rows, which, shares = [], [], []
        for row, data in enumerate(batch.column(1)):
            prefix = word_prefix(data.as_py())
            for item, share in index[0].held_by(gram_hash(prefix, SHINGLE), (gram_hash(prefix, n) for n in shorter)):
                rows.append(row)
                which.append(item)
                shares.append(share)
        return pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), names.take(pa.array(which, pa.int64())), pa.array(shares, pa.float64())], names=["doc_id", "item_id", "containment"])

    return map_batches(texts, work, schema)


def split_by_length(benchmark: DataFrame, least_words: int) -> tuple[DataFrame, DataFrame]:
    """The benchmark items of at least so many words, and the shorter ones; a null text has none."""
    long_enough = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)) >= least_words
    return benchmark.where(long_enough), benchmark.where(~long_enough)


def drop_leaking(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, threshold: float = CONTAINMENT, least_words: int = 1, report=print
) -> DataFrame:
    """The documents that hold no benchmark item of at least ``least_words`` words.

    A common word or phrase is no proof of a leak, and an item of that length would cost
    every document that has it.  Such items are left out, and ``report`` says how many.
    """
    items, short = split_by_length(benchmark, least_words)
    if count := short.count():
        report(f"{count} benchmark items have fewer than {least_words} words and are not searched for")
    return docs.join(benchmark_leaks(spark, docs, items, threshold).select("doc_id").distinct(), "doc_id", "left_anti")
