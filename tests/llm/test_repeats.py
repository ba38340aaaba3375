"""Substring, suffix and near-duplicate operators against brute force."""

import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.texts import SCHEMA, by_id, odd_corpus
from vitalwatch.llm import passages, simhash, substrings, suffixes
from vitalwatch.llm.components import connected_components


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered(size, starts, window):
    gone = np.zeros(size, bool)
    for s in starts:
        gone[s : s + window] = True
    return gone


def words_left(rows, window):
    seen, out = {}, []
    for i, text in sorted({(i, t) for i, t in rows if i is not None}, key=lambda r: r[0]):
        found, again = split(text), []
        for s in range(len(found) - window + 1):
            if seen.setdefault(tuple(found[s : s + window]), (i, s)) != (i, s):
                again.append(s)
        gone = covered(len(found), again, window)
        out.append((i, int(gone.sum()), " ".join(w for w, g in zip(found, gone) if not g)))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return odd_corpus(spark).cache()


def test_repeated_passages_go_from_later_texts(spark, docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    done = substrings.remove_repeated_passages(spark, docs, keep_layout=False)
    assert done.columns == [*docs.columns, "n_removed"]
    got = {(r.doc_id, r.n_removed, r.text or "") for r in done.where("doc_id IS NOT NULL").collect()}
    assert got == set(words_left(rows, 20))
    assert done.count() == len(rows)
    assert done.where("doc_id IS NULL").first().text == "a text without an id"


def test_layout_of_kept_words_stays(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    docs = spark.createDataFrame([(1, f"one\n{passage}"), (2, f"two\t{passage}\n\nthree  four")], "doc_id int, text string")
    done = {r.doc_id: r.text for r in substrings.remove_repeated_passages(spark, docs).collect()}
    assert done == {1: f"one\n{passage}", 2: "two\tthree  four"}


def test_repeated_strings_go_everywhere(spark, docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.dropDuplicates(["doc_id"]).where("doc_id IS NOT NULL").collect()]
    counts = Counter(b[s : s + 100] for i, b in rows for s in range(len(b) - 99))
    expected = {}
    for i, b in rows:
        gone = covered(len(b), [s for s in range(len(b) - 99) if counts[b[s : s + 100]] > 1], 100)
        expected[i] = (len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), np.frombuffer(b, np.uint8)[~gone].tobytes())
    done = suffixes.remove_repeated_strings(spark, docs.dropDuplicates(["doc_id"]), window=100)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in done.where("doc_id IS NOT NULL").collect()} == expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_crowded_anchors_give_the_same_windows(spark, docs, keep_first):
    """Anchors with too many stretches for one task are compared window by window."""
    def compare(shard):
        seen = Counter()
        found = [[tuple(s[k : k + 20]) for k in range(len(s) - 19)] for s in (x.split(b" ") for x in shard)]
        everywhere = Counter(w for x in found for w in x)
        for which, windows in enumerate(found):
            for at, window in enumerate(windows):
                if seen[window] if keep_first else everywhere[window] > 1:
                    yield which, at, 1
                seen[window] += 1

    def starts(limit):
        shape = passages.Shape(20, 8, words=True, group_bytes=limit)
        found = passages.repeated_windows(docs, shape, compare, keep_first)
        return {(r.doc_id, r.start + k) for r in found.collect() for k in range(r.windows)}

    assert starts(0) == starts(10**9) != set()


def test_suffix_orders_agree_with_plain_sorting():
    rng = np.random.default_rng(3)
    anchor = b"@@@@anchor@@@@@@"
    parts = [rng.choice([b"a", b"b"], 40) for _ in range(30)]
    texts = [b"".join(p[:20]) + anchor + b"".join(p[20:]) for p in parts]
    shard = suffixes.SuffixShard(texts, len(anchor))
    shard.anchors = [s + 20 for s in shard.starts]
    assert [texts[i][20:] for i in shard.order(False)] == sorted(t[20:] for t in texts)
    assert [texts[i][:20][::-1] for i in shard.order(True)] == sorted(t[:20][::-1] for t in texts)


def test_near_duplicates_are_exact(spark, docs):
    def bits(text):
        found = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [found[k : k + 3] for k in range(len(found) - 2)] or [found] * bool(found)
        hashes = [xxhash.xxh64(" ".join(g).encode(), seed=42).intdigest() for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, bits(r.text)) for r in docs.where("doc_id IS NOT NULL").collect()]
    root = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            root[i] = min(root[j] for j, b in rows if (a ^ b).bit_count() <= 2)
    got = by_id(simhash.near_duplicates(spark, docs).where("doc_id IS NOT NULL"), "doc_id", "fingerprint", "component_id")
    assert got == sorted(((i, f"{f:016x}", root[i]) for i, f in rows), key=str)
    kept = simhash.keep_one_of_each(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(root.values()))


def test_dense_fingerprints_link_across_tiles():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(base[rng.integers(0, 40, 900)] ^ (np.uint64(1) << rng.integers(0, 12, 900).astype(np.uint64)))
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    label = simhash.linked_rows(prints, np.zeros(len(prints), int), 2)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    assert all(label[i] == label[j] for i, j in zip(*np.nonzero(near)))
    assert len(set(label)) == 40


def test_sparse_chains_stay_whole():
    """Rows that only a chain of links connects keep one label, in whatever order the links are followed."""
    chain = [0x3001C10000000000, 0x4C16000000000000, 0x5404410000000000, 0x5414400000000000, 0x5405C10000000000, 0x5C16400000000000, 0x7401C10000000000]
    cases = [np.array(chain, np.uint64)]
    rng = np.random.default_rng(11)
    for size in rng.integers(5, 600, 200):
        steps = (np.uint64(1) << rng.integers(0, 64, (size, 2)).astype(np.uint64)).sum(1, dtype=np.uint64)
        cases.append(np.unique(np.bitwise_xor.accumulate(steps)))
    for prints in cases:
        prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
        near = np.bitwise_count(prints[:, None] ^ prints) <= 2
        first, before = np.arange(len(prints)), None
        while before is None or (first != before).any():
            before, first = first, np.where(near, first, len(first)).min(1)
        assert simhash.linked_rows(prints, np.zeros(len(prints), int), 2).tolist() == first.tolist()


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_crowded_groups_give_the_same_components(spark, radius):
    """Groups with too many fingerprints for one task are linked by an aggregation."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 10, dtype=np.uint64) * np.uint64(2)
    flips = rng.integers(0, 2, (120, 3), dtype=np.uint64) << rng.integers(0, 64, (120, 3), dtype=np.uint64)
    prints = np.unique(base[rng.integers(0, 10, 120)] ^ np.bitwise_xor.reduce(flips, 1))
    nodes = spark.createDataFrame(list(enumerate(prints.view(np.int64).tolist())), "node long, print long")

    def moved(limit):
        return {r.node: r.component for r in connected_components(simhash.near_links(nodes, radius, limit)).collect() if r.node != r.component}

    root = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= radius
    for _ in root:
        root = np.where(near, root, len(root)).min(1)
    assert moved(0) == moved(10**6) == {i: r for i, r in enumerate(root.tolist()) if i != r} != {}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert substrings.remove_repeated_passages(spark, empty).count() == 0
    assert suffixes.remove_repeated_strings(spark, empty).count() == 0
    assert simhash.near_duplicates(spark, empty).count() == 0


def thue_morse(size, letters="ab"):
    """A sequence that no polynomial hash modulo a power of two tells from its mirror image."""
    return "".join(letters[i.bit_count() % 2] for i in range(size))


@pytest.mark.parametrize("size", [2048, 4096])
def test_texts_with_equal_hashes_stay(spark, size):
    one, other = thue_morse(size), thue_morse(size, "ba")
    rest = " ".join(f"p{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"{one} {rest}"), (2, f"{other} {rest}")], "doc_id int, text string")
    done = {r.doc_id: r.n_removed for r in substrings.remove_repeated_passages(spark, docs).collect()}
    assert done == {1: 0, 2: 30}
    around = "x" * 50 + "".join(map(str, range(200)))
    texts = [f"{around}{one}{around}", f"{around}{other}{around}!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    window = 1500
    counts = Counter(t[s : s + window] for t in texts for s in range(len(t) - window + 1))
    expected = {i: int(covered(len(t), [s for s in range(len(t) - window + 1) if counts[t[s : s + window]] > 1], window).sum()) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_removed for r in suffixes.remove_repeated_strings(spark, docs, window=window).collect()} == expected


def test_shards_with_equal_hashes():
    """Passages that differ only where hashes cannot tell fall back to comparing windows."""
    one, other = (thue_morse(2048, x).encode() for x in ("ab", "ba"))
    shard = [b"#" * 16 + one + b"0" * 100, b"#" * 16 + other + b"1" * 100]
    assert list(suffixes.repeats(shard, 2000, 16)) == []
    assert len(list(suffixes.repeats([*shard, shard[0] + b"2"], 2000, 16))) == 2


def test_memory_of_a_full_shard():
    """One shard at its limit of text stays under 500 MB."""
    code = """
import resource, sys
import numpy as np
from vitalwatch.llm import substrings, suffixes
rng = np.random.default_rng(1)
if sys.argv[1] == "suffixes":
    passages = [rng.bytes(250) + b"@" * 64 + rng.bytes(250) for _ in range(suffixes.SHARD_BYTES // 564)]
    assert list(suffixes.repeats(passages, 400, 64)) == []
else:
    passages = [b" ".join(b"w%d" % i for i in rng.integers(0, 10**4, 26)) for _ in range(substrings.SHARD_BYTES // 150)]
    assert list(substrings.matches([x.split(b" ") for x in passages], 20)) == []
print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024)
"""
    for kind in ("suffixes", "substrings"):
        used = int(subprocess.run([sys.executable, "-c", code, kind], capture_output=True, text=True, check=True).stdout)
        assert used < 500, (kind, used)
