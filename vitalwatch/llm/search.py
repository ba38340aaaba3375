"""Ranked search: the documents that best match each of many queries, with whole-number scores.

A rare term weighs more than a common one, repeats of a term count less and less, and
long documents are held to a higher standard: `impact` rises with a term's occurrences
and falls with the document's normaliser, a whole number that follows its length.

The index is stratified by that normaliser.  Within a stratum of equal normalisers an
impact depends on the number of occurrences only, so it is computed once for each, and
the highest one of a term bounds what it can add.  For each query, the strata of a task
are visited from the highest bound down, until none can reach the results any more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalwatch.llm.frames import map_batches, prepared, stored, utf8
from vitalwatch.llm.rolling import LOOSE_BREAKS

#: Most bytes of query text that are sent to the executors at once; more go in turns.
QUERY_BYTES = 256 << 10
#: Most postings that a task indexes at once.
POSTINGS = 1_000_000
_TERMS = bytes(32 if LOOSE_BREAKS[b] else b for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters, with A-Z lower-cased."""
    return text.translate(_TERMS).split()


def impact(tf: np.ndarray, normaliser: int) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 20 * normaliser)


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, its number of terms, and which of the vocabulary it holds how often."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, ids, counts = [], [], []
        for text in batch.column(1):
            found = terms(text.as_py())
            held = [(vocabulary[t], n) for t, n in Counter(found).items() if t in vocabulary]
            lengths.append(len(found))
            ids.append([t for t, _ in held])
            counts.append([n for _, n in held])
        return pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "tf"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.where("doc_id IS NOT NULL").select("doc_id", utf8().alias("data")), work, f"doc_id {kind}, n long, terms array<int>, tf array<int>")


class Stratum:
    """Documents of equal normaliser, with their postings by term."""

    def __init__(self, normaliser: int, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, size: int) -> None:
        self.ids = ids
        order = np.argsort(term, kind="stable")
        self.doc, term, tf = doc[order], term[order], tf[order]
        counts, place = np.unique(tf, return_inverse=True)
        self.impact = impact(counts, normaliser)[place]
        self.start = np.searchsorted(term, np.arange(size + 1))
        self.highest = np.zeros(size, np.int64)
        np.maximum.at(self.highest, term, self.impact)

    def scores(self, query: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of each document; sums stay below 2**53, so doubles hold them exactly."""
        starts, ends = self.start[query], self.start[query + 1]
        at = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)])
        added = self.impact[at] * np.repeat(weights[query], ends - starts)
        return np.bincount(self.doc[at], added, len(self.ids)).astype(np.int64)


def _strata(rows: pa.Table, average: tuple[int, int], size: int) -> list[Stratum]:
    documents, words = average
    normaliser = 50 + 50 * rows["n"].to_numpy() * documents // words
    lists = rows["terms"].combine_chunks()
    term, tf = lists.flatten().to_numpy().astype(np.int64), rows["tf"].combine_chunks().flatten().to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
    ids = rows["doc_id"].to_numpy()
    order = np.argsort(normaliser, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    spread = np.argsort(rank[doc], kind="stable")
    doc, term, tf = rank[doc][spread], term[spread], tf[spread]
    edges = [0, *(np.flatnonzero(np.diff(normaliser[order])) + 1).tolist(), len(order)]
    cuts = np.searchsorted(doc, edges)
    return [
        Stratum(int(normaliser[order[a]]), ids[order[a:b]], doc[i:j] - a, term[i:j], tf[i:j], size)
        for a, b, i, j in zip(edges, edges[1:], cuts, cuts[1:])
        if i < j
    ]


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def search_strata(strata: list[Stratum], queries: list[np.ndarray], weights: np.ndarray, found: list[tuple], count: int) -> None:
    """Bring the best `count` (scores, ids) found for each query up to date."""
    flat = np.concatenate(queries)
    starts = np.cumsum([0, *map(len, queries)])[:-1]
    bounds = np.array([np.add.reduceat(s.highest[flat] * weights[flat], starts) for s in strata])
    visits = np.argsort(-bounds, axis=0, kind="stable")
    for which, query in enumerate(queries):
        scores, ids = found[which]
        for at in visits[:, which]:
            least = scores[-1] if len(scores) == count else 1
            if bounds[at, which] < least:
                break
            new = strata[at].scores(query, weights)
            close = np.flatnonzero(new >= least)
            scores, ids = _best(np.concatenate([scores, new[close]]), np.concatenate([ids, strata[at].ids[close]]), count)
        found[which] = scores, ids


def _search(spark: SparkSession, docs: DataFrame, items: list[tuple[object, list[bytes]]], count: int, key: str) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, found in items for t in found}))}
    index = stored(postings(docs, vocabulary), "postings")
    documents, words = index.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the queries, whose number is bounded.
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1)))
    names = [name for name, _ in items]
    queries = [np.array([vocabulary[t] for t in found]) for _, found in items]
    kind = index.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        held, size, ids = [], 0, None
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size > POSTINGS:
                search_strata(_strata(pa.Table.from_batches(held), (documents, words), len(weights)), queries, weights, found, count)
                held, size = [], 0
            ids = batch.column(0).type
        if size:
            search_strata(_strata(pa.Table.from_batches(held), (documents, words), len(weights)), queries, weights, found, count)
        if ids is not None:
            which = np.repeat(np.arange(len(found)), [len(s) for s, _ in found])
            scores, best = (np.concatenate(x) for x in zip(*found))
            yield pa.record_batch([pa.array(which, pa.int32()), pa.array(best.tolist(), ids), pa.array(scores, pa.int64())], names=["query", "doc_id", "score"])

    # Documents of like length come together; the id keeps a common length from filling one task.
    ranged = index.where(F.size("terms") > 0).repartitionByRange("n", "doc_id")
    best = ranged.mapInArrow(work, f"query int, doc_id {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= count)
    return ranked.join(F.broadcast(spark.createDataFrame(list(enumerate(names)), f"query int, {key}")), "query").select("item_id", "rank", "doc_id", "score")


def top_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, count: int = 50, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The `count` documents with the highest score for each item: item_id, rank, doc_id, score.

    Whole texts are searched; equal scores rank by doc_id, and scores of 0 are left out.
    A doc_id is a whole number; rows without one are not searched, and a null, empty or wordless text
    matches nothing; rows that repeat a doc_id rank one by one.  The rows of an item_id
    (null is one of its own) make one query, in which each term counts once.
    """
    prepared(spark)
    texts = items.select("item_id", utf8().alias("data"))
    turns = -(-(texts.agg(F.sum(F.length("data"))).first()[0] or 0) // query_bytes) or 1
    key = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    kind = docs.schema["doc_id"].dataType.simpleString()
    answers = spark.createDataFrame([], f"{key}, rank int, doc_id {kind}, score long")
    for turn in range(turns):
        asked: dict[object, set[bytes]] = {}
        for name, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).toLocalIterator():
            asked.setdefault(name, set()).update(terms(bytes(text)))
        if found := [(name, sorted(held)) for name, held in asked.items() if held]:
            answers = answers.unionByName(_search(spark, docs, found, count, key))
    return answers
