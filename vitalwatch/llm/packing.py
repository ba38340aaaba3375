"""Pack tokenised documents into training sequences with little padding.

Documents are cut into full windows and one shorter rest each, so only the
histogram of lengths matters for packing.  Combinations of up to three lengths
that fill a window exactly are enumerated, non-negative least squares finds how
often to use each so that the histogram is used up, and after rounding down the
lengths left over are packed greedily.  Documents then take their places by their
rank among the pieces of the same length.
"""

from __future__ import annotations

import os
import sys
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalwatch.llm.frames import map_batches, prepared, stored, utf8

WINDOW = 2048
END_ID = 1
#: Words whose ids a Python worker remembers.
KNOWN_WORDS = 700_000
#: Pieces of one length that a single task numbers.
RANKED = 200_000
_ROUNDS, _STEPS = 12, 150


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that treats words one by one.

    It splits at white space before anything else, so each distinct word needs to
    be encoded only once.  A word in letters with punctuation after it is two.
    """

    def __init__(self, path: str) -> None:
        import re

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.marked = re.compile(rb"([A-Za-z\x80-\xff]*[A-Za-z])([!-&(-/:-@\[-`{-~]+)").fullmatch

    def _encode(self, words: list[bytes]) -> None:
        for at in range(0, len(words), 4096):  # what the tokenizer returns takes far more room than the ids
            some = words[at : at + 4096]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            self.known.update((w, np.array(x.ids, "<u4").tobytes()) for w, x in zip(some, found))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each UTF-8 text."""
        split = [text.split() for text in texts]
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = {w for words in split for w in words if w not in known}
        parts = {w: m.groups() for w in new if (m := self.marked(w))}
        self._encode(list({p for w in new for p in parts.get(w, (w,)) if p not in known}))
        known.update((w, known[a] + known[b]) for w, (a, b) in parts.items())
        return [b"".join(map(known.__getitem__, words)) for words in split]


def _tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process; it outlives a task when Spark reuses the process."""
    held = sys.__dict__.setdefault("_word_tokenizers", {})
    if path not in held:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        held[path] = WordTokenizer(path)
    return held[path]


def cut_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens (and ids) of each document's pieces."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, starts, lengths, sums, totals, parts = [], [], [], [], [], []
        for row, ids in enumerate(_tokenizer(tokenizer).encode(batch.column(1).to_pylist())):
            ids += END_ID.to_bytes(4, "little")
            total = len(ids) // 4
            for start in range(0, total, window):
                part = ids[start * 4 : (start + window) * 4]
                rows.append(row)
                starts.append(start)
                lengths.append(len(part) // 4)
                sums.append(zlib.crc32(part))
                totals.append(total)
                if with_ids:
                    parts.append(np.frombuffer(part, "<i4"))
        columns = [batch.column(0).take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        if with_ids:
            columns.append(pa.array(parts, pa.list_(pa.int32())))
            names.append("ids")
        return pa.record_batch(columns, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return map_batches(docs.select("doc_id", utf8().alias("data")), work, schema)


def combinations(present: np.ndarray, window: int) -> np.ndarray:
    """Two or three of the present lengths that add up to the window; 0 stands for none."""
    held = np.zeros(window + 1, bool)
    held[present] = held[0] = True
    found = []
    for a in present[present < window]:
        b = np.arange(max(a, (window - a + 1) // 2), window - a + 1)
        b = b[held[b] & held[window - a - b] & (window - a - b <= a)]
        found.append(np.stack([np.full(len(b), a), b, window - a - b], 1))
    return np.concatenate(found) if found else np.empty((0, 3), int)


def solve_repeats(counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations and how often to use each, by non-negative least squares.

    Combinations enter a few hundred at a time, those that match most of what is
    left, so the answer uses few of them, each many times.
    """
    every = combinations(np.flatnonzero(counts[:window]), window)
    used, repeats = np.empty((0, 3), int), np.empty(0)
    target = counts[: window + 1].astype(float)
    target[0] = 0
    for _ in range(_ROUNDS if len(every) else 0):
        made = np.bincount(used.ravel(), np.repeat(repeats, 3), window + 1) if len(used) else 0
        left = target - made
        left[0] = 0
        gain = np.where(every > 0, left[every], np.inf).min(1)
        taken, new = np.zeros(window + 1, bool), []
        for i in np.argsort(-gain, kind="stable")[: 20 * window]:
            if gain[i] < 1:
                break
            lengths = every[i][every[i] > 0]
            if not taken[lengths].any():
                taken[lengths] = True
                new.append(i)
        if not new:
            break
        used, repeats = np.concatenate([used, every[new]]), np.concatenate([repeats, gain[new] / 3])
        wanted = target[used].sum(1)
        for _ in range(_STEPS):  # multiplicative steps keep every repeat count non-negative
            made = np.bincount(used.ravel(), np.repeat(repeats, 3), window + 1)
            made[0] = 0
            repeats = repeats * wanted / np.maximum(made[used].sum(1), 1e-9)
    return used, repeats


@dataclass
class Places:
    """For ranges of ranks of each length: first sequence, pieces side by side, and offset."""

    keys: np.ndarray
    first: np.ndarray
    beside: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, (length << 48) + rank, "right") - 1
        past = (length << 48) + rank - self.keys[at]
        return self.first[at] + past // self.beside[at], self.offset[at] + past % self.beside[at] * length


def plan(counts: np.ndarray, window: int) -> Places:
    """Places for `counts[n]` pieces of each length n; its work depends on the window alone."""
    left, taken, rows, sequence = counts.copy(), np.zeros_like(counts), [], 0

    def use(pattern: dict[int, int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length, beside in pattern.items():
            rows.append(((length << 48) + int(taken[length]), sequence, beside, offset))
            taken[length] += beside * times
            left[length] -= beside * times
            offset += length * beside
        sequence += times

    used, repeats = solve_repeats(counts, window)
    for lengths, wanted in zip(used.tolist(), np.floor(repeats + 1e-6).astype(int).tolist()):
        pattern = {n: lengths.count(n) for n in lengths if n}
        if times := min(wanted, *(int(left[n]) // k for n, k in pattern.items())):
            use(pattern, times)
    while left.any():
        pattern, space, rest = {}, window, left.copy()
        while len(fit := np.flatnonzero(rest[: space + 1])):
            length = int(fit[-1])
            pattern[length] = min(int(rest[length]), space // length)
            rest[length] -= pattern[length]
            space -= length * pattern[length]
        use(pattern, min(int(left[n]) // k for n, k in pattern.items()))
    rows.sort()
    return Places(*(np.array(c, np.int64) for c in zip(*rows)))


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies: sequence_id and offset, beside the piece itself.

    `tokenizer` is the path of a `tokenizers` file that splits words at white space
    and encodes them one by one; every node must have it.  Each document ends with
    id 1, so a null or empty text is one token.  Returns doc_id, start, length,
    ids_crc32 (of the little-endian 32-bit ids), doc_tokens, sequence_id, offset, and
    with `with_ids` the ids.  Sequences start at offset 0 without gaps.  Repeated
    rows are packed each time.
    """
    prepared(spark)
    pieces = stored(cut_pieces(docs, tokenizer, window, with_ids), "pieces")
    counts = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    if not counts.any():
        return spark.createDataFrame([], schema)
    places = plan(counts, window)

    share = F.pmod(F.xxhash64("doc_id", "start"), F.lit(int(counts.max()) // RANKED + 1))
    pieces = pieces.withColumn("__share", share)
    before = Window.partitionBy("length").orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    shares = pieces.groupBy("length", "__share").count().select("length", "__share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("length", "__share").orderBy("doc_id", "start"))
    ranked = pieces.withColumn("__within", within).join(shares, ["length", "__share"])
    ranked = ranked.select(*[c for c in pieces.columns if c != "__share"], (F.col("__before") + F.col("__within") - 1).alias("__rank"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = dict(zip(batch.schema.names, batch.columns))
        sequence, offset = places.find(columns["length"].to_numpy(), columns.pop("__rank").to_numpy())
        return pa.record_batch([*columns.values(), pa.array(sequence), pa.array(offset)], names=[*columns, "sequence_id", "offset"])

    return map_batches(ranked, work, schema)
