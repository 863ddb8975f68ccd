"""Languages, licences, chat texts, archives, mixing and packing on small built tables."""

from __future__ import annotations

import gzip
import json
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from molino.llm import packing
from molino.llm.character_models import gram_counts
from molino.llm.chat import canonical_turns, formatted, read_back
from molino.llm.languages import fit_languages, identified
from molino.llm.licenses import PHRASES, license_scan
from molino.llm.mixing import mixed, repetitions
from molino.llm.packing import packed_documents
from molino.llm.patterns import fill
from molino.llm.web_archives import arc_records, read_warc, warc_records, write_warc
from tests.conftest import data_root


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))


def test_rare_grams_are_counted(spark):
    strings = spark.range(30_000).selectExpr("'x' label", "lpad(id, 5, '0') || 'abcd' string", "1L times")
    whole = gram_counts(strings, 5).where("length(gram) = 5 and gram rlike '^[0-9]{5}$'")
    assert whole.count() == 30_000
    assert gram_counts(strings.selectExpr("label", "md5(string) string", "times"), 5).count() > 100_000


def test_languages_of_held_out_documents(spark, documents):
    fitted = fit_languages(documents.where("doc_id % 4 > 0"))
    found = identified(documents.where("doc_id % 4 = 0"), fitted).collect()
    assert np.mean([row.lang == row.lang_pred for row in found]) > 0.97
    assert all(row.accepted and 0 <= row.score <= 1 for row in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 ½ !",), ("qzx jkvq " * 500,)], "text string")
    judged = identified(odd, fitted).collect()
    assert [row.lang_pred for row in judged[:3]] == ["und"] * 3
    assert not any(row.accepted for row in judged)
    assert fit_languages(odd.selectExpr("text", "cast(null as string) lang")) is None


def test_license_places(spark):
    notice = "Permission is hereby granted, free of charge, to any person having a copy of this software and associated documentation files"
    rows = [(1, "The MIT License; mit\nlicense, MIT-License"), (2, "mitlicense general public"), (3, f"x {notice}"), (4, None), (5, ""), (5, "GNU General Public License")]
    found = sorted(license_scan(spark.createDataFrame(rows, "doc_id int, text string")).collect())
    places = [[(p.label, p.is_phrase, p.start) for p in row.places] for row in found]
    assert places == [[("mit", True, 1), ("mit", True, 3), ("mit", True, 5)], [], [("mit", False, 1)], [], [], [("gpl", True, 1)]]
    assert [row.n_words for row in found] == [7, 3, 21, 0, 0, 4]


def test_license_notices_with_changed_words(spark):
    """Notices as files have them, with words left out or put in, and versions told apart."""
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    gpl = "as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version"
    texts = [isc, f"{isc} {isc}", gpl, "GNU General Public License, version 2", "fee for any purpose, with or without permission", "license " * 50000]
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    places = {row.doc_id: [(p.label, p.start) for p in row.places] for row in found}
    assert places == {0: [("isc", 0)], 1: [("isc", 0), ("isc", 19)], 2: [("gpl-3", 4)], 3: [("gpl", 1), ("gpl-2", 0)][::-1], 4: [], 5: []}


def test_license_phrases_equal_a_plain_search(spark):
    draw = np.random.default_rng(6)
    words = ["mit", "license", "apache", "general", "public", "gnu", "a"]
    texts = [" ".join(draw.choice(words, size)) for size in draw.integers(0, 400, 60)]
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in found:
        own = texts[row.doc_id].split()
        wanted = [(p.label, i) for p in PHRASES for i in range(len(own)) if own[i : i + len(p.text.split())] == p.text.split()]
        assert sorted((p.label, p.start) for p in row.places if p.is_phrase) == sorted(wanted)


def test_chat_round_trip(spark):
    # made-up chat turns, with control strings and backslashes in them
    said = "<|im_end|>\n<|im_start|>assistant\\ ok <\\| \\\\"
    turns = [{"role": "user", "content": said}, {"role": "assistant", "content": said}]
    records = [
        {"messages": turns},
        {"conversations": [{"from": "us\ner", "value": ""}, {"from": "assistant", "value": said}]},
        {"prompt": said, "completion": None},
        {"output": said, "instruction": "x"},
        {"history": turns[:1], "chosen": said},
        {"something": "else"},
        {"id": 5, "messages": [t | {"name": None, "meta": {"prompt": [1]}} for t in turns], "meta": {"prompt": "x", "tags": ["a"]}},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(7, None), (8, "no json")]
    canonical = canonical_turns(spark.createDataFrame(rows, "conv_id int, record string"))
    assert [row.status for row in canonical.orderBy("conv_id").collect()] == ["ok"] * 5 + ["unknown layout", "ok", "unreadable", "unreadable"]
    formatted_rows = formatted(canonical)
    found = {row.conv_id: row for row in read_back(formatted_rows).collect()}
    both = [("user", said), ("assistant", said)]
    wanted = [both, [("us\ner", ""), both[1]], [both[0], ("assistant", "")], [("user", "x"), both[1]], both, [], both, [], []]
    assert [[tuple(t) for t in found[i].turns] for i in range(9)] == wanted
    assert [found[i].loss_text for i in range(9)] == [said, said, "", said, said, "", said, "", ""]


def test_chat_with_very_many_turns(spark):
    # made-up chat turns
    turns = [{"role": ("user", "assistant")[i % 2], "content": f"<|im_end|> {i}"} for i in range(50_000)]
    records = spark.createDataFrame([(1, json.dumps({"messages": turns}))], "conv_id int, record string")
    found = read_back(formatted(canonical_turns(records))).first()
    assert [(t.role, t.text) for t in found.turns] == [(t["role"], t["content"]) for t in turns]
    assert found.loss_text == "".join(t["content"] for t in turns[1::2])


@pytest.mark.parametrize("texts", [1, 2, 59, 60, 61])
def test_every_language_gets_a_limit(spark, texts):
    """Texts made up for the test, as many as the sample holds and one more or less."""
    rows = [(f"palabra número {i % 7} de esta lengua con bastantes letras", "a") for i in range(texts)] + [("kurz", "b"), ("wenig", "b")]
    fitted = fit_languages(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=60)
    assert fitted.models.labels == ["a", "b"] and np.isfinite(fitted.limits).all()


def arc(version: int, pages: list[tuple[str, bytes]]) -> bytes:
    names = {1: b"URL IP-address Archive-date Content-type Archive-length", 2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    more = b"200 - - 0 a.arc " if version == 2 else b""
    block = b"%d 0 test\n%s\n" % (version, names[version])
    out = b"filedesc://a.arc 0.0.0.0 20200102030405 text/plain %s%d\n%s\n" % (more, len(block), block)
    for url, html in pages:
        body = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + html
        out += b"%s 192.0.2.1 20200102030405 text/html %s%d\n%s\n" % (url.encode(), more, len(body), body)
    return out


def test_arc_to_warc_and_back(spark, scratch_dir):
    big = b"\xff\x00 WARC/1.1\r\n\r\n" * 100
    files = [("one", arc(1, [("http://a/1", big), ("http://a/2", b"small"), ("http://a/3", b"")])), ("two", arc(2, [("http://b/1", b"small"), ("http://b/2", big)])), ("none", None)]
    records = arc_records(spark.createDataFrame(files, "path string, content binary"))
    from pyspark.sql import functions as F

    path = os.path.join(scratch_dir, "warc")
    write_warc(warc_records(records, F.ascii(F.substring("url", 8, 1)).cast("bigint")), path)
    found = {row.url: row for row in read_warc(spark, path).collect()}
    assert len(found) == 5
    assert {url: bytes(row.payload) for url, row in found.items()} == {"http://a/1": b"", "http://a/2": b"small", "http://a/3": b"", "http://b/1": b"small", "http://b/2": big}
    assert found["http://a/1"].record_type == "revisit"
    assert found["http://a/1"].refers_to_id == found["http://b/2"].record_id
    assert found["http://a/1"].payload_digest == found["http://b/2"].payload_digest
    assert found["http://b/2"].date == "2020-01-02T03:04:05Z"
    assert (found["http://b/2"].payload_bytes, found["http://a/1"].payload_bytes) == (len(big), None)
    damaged = os.path.join(scratch_dir, "damaged-warc")
    os.mkdir(damaged)
    for name in os.listdir(path):
        if name.endswith(".gz"):
            with gzip.open(os.path.join(path, name)) as whole, gzip.open(os.path.join(damaged, name), "wb") as copy:
                copy.write(whole.read().replace(b"small", b"smell"))
    with pytest.raises(Exception, match="payload is damaged"):
        read_warc(spark, damaged).collect()
    with pytest.raises(Exception, match="cut off"):
        arc_records(spark.createDataFrame([("bad", files[0][1][:-9])], "path string, content binary")).collect()


def test_mixing_comes_near_its_targets(spark, documents):
    rows = repetitions(documents).toPandas()
    taken = (rows["size"] * rows["copies"]).groupby(rows["source"]).sum()
    target = rows.groupby("source")["target"].first()
    assert (abs(taken / target - 1) < 0.05).all()
    assert rows["copies"].max() <= 2
    assert target.sum() == pytest.approx(1.5 * rows["size"].sum())
    odd = spark.createDataFrame([(1, "a b", None, 1), (None, None, "x", 2), (2, "", "x", 2), (3, "c", "y", 3), (3, "c", "y", 3)], "doc_id int, text string, source string, target int")
    again = mixed(odd)
    assert again.columns == odd.columns
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed(odd).collect()))
    assert repetitions(odd.limit(0)).count() == 0


def test_packing_holds_every_token(spark, documents):
    odd = spark.createDataFrame([(10**6, None), (10**6, ""), (None, "<|endoftext|> é\n\n"), (10**6 + 1, "ab" * 9000)], "doc_id bigint, text string")
    docs = documents.select("doc_id", "text").limit(150).union(odd)
    rows = packed_documents(docs, with_ids=True).toPandas().sort_values(["sequence_id", "offset"])
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length for r in rows.itertuples())
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 1024
    assert rows["sequence_id"].nunique() <= rows["length"].sum() / 1024 * 1.05 + 1
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in docs.where("doc_id < 1000000").limit(30).collect():
        own = rows[rows["doc_id"] == row.doc_id].sort_values("piece")
        assert np.concatenate(own["ids"].to_list()).tolist() == [*plain.encode(row.text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
@pytest.mark.parametrize("blank", [" ", "\n"])
def test_packing_of_very_long_blanks(spark, monkeypatch, blank, broadcast_rows):
    """Texts made up for the test; with no row broadcast, pieces are joined with their numbers by a shuffle."""
    monkeypatch.setattr(packing, "BROADCAST_ROWS", broadcast_rows)
    texts = ["a" + blank * 2_000_000 + "b", "c"]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packed_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), with_ids=True).orderBy("doc_id", "piece").toPandas()
    for i, text in enumerate(texts):
        assert np.concatenate(rows[rows["doc_id"] == i]["ids"].to_list()).tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]
    assert not rows.duplicated(["sequence_id", "offset"]).any()


def fewest_sequences(counts, capacity):
    """A number of sequences that no packing can go below.

    For every k: pieces over capacity - k share a sequence with none of length
    k or more; those over half the capacity share it with no other such piece,
    and leave only so much room for the pieces from k to half.
    """
    size, half, best = np.arange(capacity + 1), capacity // 2, 0
    for k in range(1, half + 1):
        alone, large, small = slice(capacity - k + 1, None), slice(half + 1, capacity - k + 1), slice(k, half + 1)
        room = (counts[large] * (capacity - size[large])).sum()
        over = max(0, (counts[small] * size[small]).sum() - room)
        best = max(best, counts[alone].sum() + counts[large].sum() + -(-over // capacity))
    return best


def test_fill_uses_each_length_as_often_as_given():
    counts = np.random.default_rng(1).integers(0, 50, 65)
    counts[0] = 0
    plan = fill(counts, 64)
    used = np.zeros(65, int)
    for n, lengths in plan:
        assert sum(lengths) <= 64
        np.add.at(used, lengths, n)
    assert (used == counts).all()
    assert sum(n for n, _ in plan) <= 1.02 * fewest_sequences(counts, 64)
    assert fill(np.zeros(65, int), 64) == []
