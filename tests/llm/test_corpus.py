"""Archives, quality rules, decontamination and packing."""

import datetime as dt
import hashlib
import os
import re
import zlib
from base64 import b32encode
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import SCHEMA, odd_corpus
from vitalwatch.llm import decontaminate, packing, rules, warc


@pytest.mark.parametrize("least", [0, 5])
def test_archives_round_trip(spark, scratch, least):
    # Payloads made up to hold what separates records and headers.
    html = ["<p>a</p>", "<p>a</p>", "\r\n\r\n", "x\r\n", "x\r\n\r\n\r\n", "", None, "WARC/1.1\r\nContent-Length: 9\r\n\r\né", "<p>a</p>", "ab", "ab"]
    pages = spark.createDataFrame([(9 - i, f"http://h/{i} x", h, "extra") for i, h in enumerate(html)] + [(None, None, "ab", "")], "page_id long, url string, html string, digest string")
    warc.write_archives(spark, pages, f"{scratch}/archives", least)
    first = {}
    for i, h in enumerate(html):
        if len((h or "").encode()) >= least:
            first[h or ""] = min(first.get(h or "", 99), 9 - i)
    expected = {}
    for i, h in enumerate(html):
        data, to = (h or "").encode(), first.get(h or "", 9 - i)
        same = to == 9 - i
        expected[9 - i] = ("response" if same else "revisit", len(data), b32encode(hashlib.sha1(data).digest()).decode(), None if same else to, data if same else None)
    found = warc.read_archives(spark, f"{scratch}/archives").collect()
    assert {r.page_id: (r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found if r.page_id is not None} == expected
    assert [(r.url, bytes(r.payload)) for r in found if r.page_id is None] == [("about:blank", b"ab")]


def test_archive_dates_are_utc(spark, scratch):
    pages = spark.createDataFrame([(1, "http://h/", "a")], "page_id long, url string, html string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    warc.write_archives(spark, pages, f"{scratch}/archives")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    head = spark.read.option("lineSep", warc.END).text(f"{scratch}/archives").first().value
    date = dt.datetime.fromisoformat(re.search("WARC-Date: (.*)", head)[1].strip())
    assert abs(dt.datetime.now(dt.UTC) - date) < dt.timedelta(minutes=10)


def test_text_statistics(spark):
    docs = odd_corpus(spark)
    for r in rules.text_statistics(docs.withColumn("whole", docs.text)).collect():
        text = r.whole or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_limits_follow_each_kind_of_text(spark):
    # Made-up sources: symbols are normal in code, and a sign of junk in prose.
    prose, code = (" ".join(f"word{i}x{k}{end}" for k in range(60)) for i, end in ((1, ""), (2, "#")))
    rows = [(i, f"p{i} {prose}", "en", "prose") for i in range(400)] + [(1000 + i, f"c{i} {code}", "en", "code") for i in range(400)]
    rows += [(2000, code, "en", "prose"), (2001, code, "en", "code"), (2002, "too short", "en", "prose"), (2003, None, None, None)]
    found = {r.doc_id: r.kept for r in rules.apply_rules(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [found.pop(i) for i in range(2000, 2004)] == [False, True, False, False]
    assert all(found.values())
    assert rules.apply_rules(spark, spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("count", [200, 299, 300])
def test_limits_of_a_small_source_are_mostly_its_own(spark, count):
    # Made-up sources: a little code with many symbols, beside much prose without any.
    prose, code = (" ".join(f"word{k}{end}" for k in range(60)) for end in ("", "#"))
    rows = [(i, f"p{i} {prose}", "en", "prose") for i in range(1500)] + [(2000 + i, f"c{i} {code}", "en", "code") for i in range(count)]
    rows += [(5000, code, "en", "prose")]
    judged = rules.apply_rules(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in judged.where("NOT kept").collect()] == [5000]


def test_short_items_are_found_in_long_texts(spark):
    docs = odd_corpus(spark)
    rows = {r.doc_id: r.text for r in docs.collect() if r.text}
    long = max(rows.values(), key=len).split()
    items = [(1, " ".join(long[20_000:20_015]).upper()), (2, ", ".join(long[9000:9060])), (3, " ".join([*long[100:130], *(f"other{k}" for k in range(25))])), (4, "too short"), (5, None), (None, " ".join(long[:9])), (1, " ".join(long[20_000:20_015]))]
    found = decontaminate.benchmark_leaks(spark, docs, spark.createDataFrame(items, "item_id long, text string"))
    holder = next(i for i, t in rows.items() if t.split() == long)
    assert sorted(((r.doc_id, r.item_id, r.containment) for r in found.collect()), key=str) == [(holder, 1, 1.0), (holder, 1, 1.0), (holder, 2, 1.0), (holder, None, 1.0)]
    assert decontaminate.benchmark_leaks(spark, docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_items_of_few_words_are_found(spark):
    long = [f"w{k}" for k in range(9000)]
    docs = spark.createDataFrame([(1, " ".join(long)), (2, "W7, w8"), (3, "w8 w7"), (4, None)], "doc_id long, text string")
    items = [(k, " ".join(long[k * 20 : k * 20 + 5])) for k in range(400)] + [(1000, "w7 w8!"), (1001, "w50 w51 w52 w53"), (1002, "w50 w52"), (1003, "?"), (1004, "w8")]
    found = decontaminate.benchmark_leaks(spark, docs, spark.createDataFrame(items, "item_id long, text string"))
    expected = [(1, k, 1.0) for k in [*range(400), 1000, 1001, 1004]] + [(2, 1000, 1.0), (2, 1004, 1.0), (3, 1004, 1.0)]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_items_too_short_to_prove_a_leak_are_left_out(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat"), (2, "the end"), (3, "One, two - THREE four!"), (None, "no id"), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "The"), (2, "one two three-four"), (3, None), (4, "...")], "item_id long, text string")
    told = []
    kept = decontaminate.drop_leaking(spark, docs, items, least_words=4, report=told.append)
    assert {r.doc_id for r in kept.collect()} == {1, 2, None, 5}
    assert told == ["3 benchmark items have fewer than 4 words and are not searched for"]
    assert {r.doc_id for r in decontaminate.drop_leaking(spark, docs, items, report=told.append).collect()} == {None, 5}


def test_every_item_is_found_by_search():
    rng = np.random.default_rng(1)
    items = [rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in rng.integers(1, 80, 300)]
    index = decontaminate.ItemIndex(items, 0.8)
    for i, item in enumerate(items):
        text = np.concatenate([rng.integers(0, 1 << 63, 3000 + i, dtype=np.uint64), item, rng.integers(0, 1 << 63, 2000, dtype=np.uint64)])
        assert index.held_by(text) == [(i, 1.0)]


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = odd_corpus(spark).dropDuplicates(["doc_id"])
    rows = packing.pack(spark, docs, path, with_ids=True).orderBy("sequence_id", "offset").collect()
    ids, filled = {}, Counter()
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and len(r.ids) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
    tokenizer = Tokenizer.from_file(path)
    assert ids == {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    for r in rows:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048


def test_words_are_encoded_as_whole_texts_are():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Don't stop!! it's a,b c.", "é́x ́y Áb... z q r 12ab34", "<|endoftext|> a<|startoftext|>, ##$$ x&&& İstanbul ΣΑΣ, '' 's", "\x85a\x1cb"]
    found = packing.WordTokenizer(path).encode([t.encode() for t in texts])
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_plan_uses_the_window_fully():
    counts = np.zeros(2049, np.int64)
    np.add.at(counts, np.random.default_rng(2).gamma(1.5, 400, 20_000).astype(int).clip(1, 2048), 1)
    used, repeats = packing.solve_repeats(counts, 2048)
    assert set(used.sum(1)) == {2048} and (repeats >= 0).all()
    places = packing.plan(counts, 2048)
    length = np.repeat(np.arange(2049), counts)
    sequence, offset = places.find(length, np.concatenate([np.arange(c) for c in counts]))
    totals = np.bincount(sequence, length)
    assert (totals > 0).all() and totals.max() <= 2048
    assert len(totals) * 2048 < 1.001 * length.sum() + 2048
    order = np.lexsort([offset, sequence])
    assert (offset[order][1:][np.diff(sequence[order]) == 0] == (offset + length)[order][:-1][np.diff(sequence[order]) == 0]).all()
