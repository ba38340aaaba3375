"""The ready-made corpus jobs and the pipeline, run whole over small tables made up for the test."""

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from tests.llm.texts import words
from vitalwatch.llm import jobs

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def _write(spark, folder, rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Sound texts, junk, copies, a shared passage, a leaked benchmark item, nulls and a repeated row."""
    rng = random.Random(2)
    sound = [" ".join(f"{w.capitalize()}," if i % 9 == 0 else w for i, w in enumerate(words(rng, 120, 4000))) for _ in range(60)]
    junk = [" ".join(["$$$ WIN#", *words(rng, 2, 5)] * 15) for _ in range(30)]
    item, passage = " ".join(words(rng, 20, 10**6)), " ".join(words(rng, 80, 10**6))
    texts = [*sound, *junk, sound[0], sound[1], f"{sound[2]} {item}", f"{sound[3]} {passage}", f"{sound[4]} {passage}", None, ""]
    documents = [(i, t, "en" if i % 2 else "de", "s", len(t or "")) for i, t in enumerate(texts)]
    labels = [(i, int(i < 60), int(i % 7 == 0)) for i in range(90)]
    pages = [(i, f"http://h/{i}", html) for i, html in enumerate(["a", "b", "a", None, ""])]
    folder = str(tmp_path_factory.mktemp("tables"))
    return _write(spark, f"{folder}/full", {"documents": documents + documents[5:6], "labels": labels, "benchmark": [(1, item), (2, None)], "pages": pages})


def _crc(i):
    return zlib.crc32(str(i).encode())


@pytest.mark.parametrize("job, parts, part", [(jobs.language_id, 4, 2), (jobs.toxicity_scores, 5, 0), (jobs.quality_scores, 3, 1)])
def test_held_out_documents_are_marked(spark, tables, job, parts, part):
    rows = job(spark, tables).collect()
    assert len(rows) == 98
    assert all(r.held_out == (_crc(r.doc_id) % parts == part) and 0 <= r.score <= 1 for r in rows)
    if job is not jobs.language_id:
        assert all(r.predicted == (r.score >= 0.5) for r in rows)


def test_digests_are_those_of_what_is_left(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for r in jobs.substring_dedup(spark, tables).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        assert r.n_words == len(found)
        if not r.n_removed:
            assert r.kept_sha256 == hashlib.sha256(" ".join(found).encode()).hexdigest()
    for r in jobs.suffix_dedup(spark, tables).collect():
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())
        assert r.kept_sha256 == hashlib.sha256(r.text.encode()).hexdigest()
        assert len(r.text) == r.n_bytes - r.n_removed


def test_other_jobs_cover_every_row(spark, tables):
    for job, name in [(jobs.simhash_dedup, "documents"), (jobs.quality_rules, "documents"), (jobs.license_scan, "documents"), (jobs.warc_revisits, "pages")]:
        assert job(spark, tables).count() == spark.read.parquet(f"{tables}/{name}.parquet").count()
    assert {r.item_id for r in jobs.ranked_search(spark, tables).collect()} == {1}
    assert {r.doc_id for r in jobs.benchmark_leaks(spark, tables).collect()} == {92}


def test_each_filtering_stage_does_its_part(spark, tables):
    """Junk, copies, repeated passages and leaks go, one after the other; sound texts stay."""
    docs = jobs.table(spark, tables, "documents").dropDuplicates(["doc_id"])
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert not set(range(60, 90)) & set(kept[0]) and set(range(60)) <= set(kept[0])
    assert {90, 91} <= set(kept[0]) and not {90, 91} & set(kept[1])
    assert len(kept[2][94].split()) == len(kept[1][94].split()) - 80 - len(kept[1][4].split()) * (4 in kept[1])
    assert 92 not in kept[3] and set(kept[2]) - set(kept[3]) == {92}


def test_filtering_stages_take_empty_tables(spark, scratch):
    empty = _write(spark, f"{scratch}/none", {})
    docs = jobs.table(spark, empty, "documents")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, empty)
        assert docs.count() == 0, name
