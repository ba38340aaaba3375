"""SimHash near-dedup: documents whose 64-bit fingerprints differ in few bits.

Two fingerprints within the radius agree on most blocks of bits, so equal
fingerprints are merged first and the rest are grouped by each choice of agreeing
blocks.  Inside the groups the comparison is exact: tiles of fingerprints, sorted
by bit count, are compared by exclusive-or, and tile pairs whose bit counts
differ by more than the radius are skipped.

Groups with more fingerprints than one task should compare are linked through the
fingerprints between their members instead, as one more aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.components import connected_components
from vitalwatch.llm.frames import map_batches, prepared, stored, utf8

SHINGLE = 3
RADIUS = 2
SEED = 42
TILE = 256
#: Most different fingerprints that a single task compares tile by tile.
GROUP_LIMIT = 100_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Bitwise majority over the XXH64 hashes of a text's word shingles, repeats included.

    A text with fewer words has one shingle, all its words; one without words has
    fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    spans = zip(starts, (ends[shingle - 1 :] - 1).tolist()) if len(words) > shingle else [(0, len(joined))]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
    votes = sum(np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64) for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and print, the fingerprint as a signed 64-bit number."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64)
        return pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", utf8().alias("data")), work, f"doc_id {kind}, print long")


def _block_masks(radius: int) -> list[int]:
    """Bits to agree on: of radius + 3 blocks, every choice of 3."""
    edges = np.linspace(0, 64, radius + 4).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, 3)]


def linked_rows(prints: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the first row its group's links lead to; rows are sorted by group and bit count."""
    label = np.arange(len(prints))
    counts = np.bitwise_count(prints).astype(np.int16)
    cuts = range(0, len(prints), TILE)
    for a in cuts:
        one = slice(a, min(a + TILE, len(prints)))
        for b in range(a, len(prints), TILE):
            if b > a and groups[b] != groups[one.stop - 1]:
                break
            other = slice(b, min(b + TILE, len(prints)))
            if counts[other].min() - counts[one].max() > radius or counts[one].min() - counts[other].max() > radius:
                continue
            i, j = np.nonzero(np.bitwise_count(prints[one, None] ^ prints[None, other]) <= radius)
            i, j = i + a, j + b
            while len(i):
                apart = label[i] != label[j]
                i, j = i[apart], j[apart]
                one_root, other_root = label[i], label[j]
                # Only roots move; a row moved by itself would leave the rows it was linked to.
                np.minimum.at(label, np.maximum(one_root, other_root), np.minimum(one_root, other_root))
                while (label[label] != label).any():
                    label = label[label]
    return label


def _midway_links(nodes: DataFrame, radius: int) -> DataFrame:
    """As `near_links`, without comparing: two fingerprints within the radius share one halfway.

    Each is filed under all fingerprints up to half the radius (rounded up) away, and
    linked to the smallest node there whose own way is at most the other half.
    """
    masks = [sum(1 << b for b in bits) for n in range(-(-radius // 2) + 1) for bits in combinations(range(64), n)]
    steps = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    filed = nodes.select("node", "print", F.explode(steps).alias("step")).select("node", F.col("print").bitwiseXOR(F.col("step")).alias("midway"), (F.bit_count("step") <= radius // 2).alias("near"))
    roots = filed.groupBy("midway").agg(F.min(F.when(F.col("near"), F.col("node"))).alias("root"), F.count("*").alias("n")).where("n > 1 AND root IS NOT NULL")
    return filed.join(roots, "midway").where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))


def near_links(nodes: DataFrame, radius: int, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that connect nodes within the radius; nodes: node, print (each once)."""
    keys = [F.struct(F.lit(k).alias("choice"), F.col("print").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("bits")) for k, m in enumerate(_block_masks(radius))]
    filed = nodes.select("node", "print", F.bit_count("print").alias("ones"), F.explode(F.array(*keys)).alias("key")).select("key.*", "ones", "node", "print")
    kind = nodes.schema["node"].dataType.simpleString()

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            groups = rows.groupby(["choice", "bits"], sort=False).ngroup().to_numpy()
            label = linked_rows(rows["print"].to_numpy().view(np.uint64), groups, radius)
            at, node = np.flatnonzero(label != np.arange(len(label))), rows["node"].to_numpy()
            return pd.DataFrame({"a": node[at], "b": node[label[at]]})

        for frame in frames:
            last = (frame["choice"] == frame["choice"].iat[-1]) & (frame["bits"] == frame["bits"].iat[-1])
            if last.all():
                held.append(frame)
                continue
            yield links(pd.concat([*held, frame[~last]]))
            held = [frame[last]]
        if held:
            yield links(pd.concat(held))

    crowded = stored(filed.groupBy("choice", "bits").count().where(F.col("count") > group_limit).select("choice", "bits"), "crowded-groups")
    grouped = filed.join(crowded, ["choice", "bits"], "left_anti").repartition("choice", "bits").sortWithinPartitions("choice", "bits", "ones", "print")
    links = grouped.mapInPandas(compare, f"a {kind}, b {kind}")
    if crowded.isEmpty():
        return links
    return links.unionByName(_midway_links(filed.join(crowded, ["choice", "bits"], "left_semi").select("node", "print").distinct(), radius))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Per row of `docs`: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in `radius` bits or fewer are linked;
    component_id is the smallest doc_id that links lead to.  Case of A to Z and the
    width of white space do not matter.  Null and empty texts have fingerprint 0
    and are linked like any other.  Repeated rows stay; a null doc_id never names a
    component unless the component has no other id.
    """
    prepared(spark)
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    known = nodes.where("node IS NOT NULL")
    roots = connected_components(near_links(known, radius))
    named = nodes.join(roots, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Of rows that repeat a doc_id, one stays.  Rows without a doc_id all stay.
    """
    kept = near_duplicates(spark, docs, shingle, radius).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))
