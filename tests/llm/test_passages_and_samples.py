"""Repeated passages, resampling and fill-in-the-middle against plain versions on small built tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from molino.llm import repeated_passages
from molino.llm.bucket_pointers import bucket_pointers
from molino.llm.fill_in_middle import LineSkipList, fill_in_middle, restored
from molino.llm.repeated_passages import without_repeats
from molino.llm.target_resampling import crc32_of_slices, resampled

SCHEMA = "doc_id bigint, text string, id int, hash string"


def prose(draw, words):
    return " ".join(draw.choice(("río", "molino", "viento", "x", "camino9", "sol")) + str(draw.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts made up for the test: shared passages at odd places, periodic texts, copies and odd rows."""
    draw = random.Random(3)
    shared = [prose(draw, n) for n in (60, 75, 200, 400)]
    rows = []
    for _ in range(60):
        parts = [prose(draw, draw.randrange(1, 150)) for _ in range(3)]
        parts.insert(1, draw.choice(shared)[draw.randrange(30) :])
        rows.append("\n".join(parts))
    rows += [rows[0], rows[1][:-7], "a" * 401, "a" * 30_000, "b" * 400, "xyz\n" * 5000, "\n", "", None, "ONE two\nthree", "<S> made up marker\nx"]
    rows += [prose(draw, 40_000) + shared[0]]
    return [(i, text, 1, "x") for i, text in enumerate(rows)] + [(None, "no id\nat all", 1, "x"), (3, rows[3], 1, "x")]


def plain_removal(texts, width):
    """Which bytes go, by counting every window."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - width + 1):
            if seen[d[i : i + width]] > 1:
                gone[i : i + width] = True
        yield d, gone


@pytest.mark.parametrize("group_bytes", [1 << 20, 3000])
def test_repeated_passages(spark, documents, monkeypatch, group_bytes):
    """Small groups send many anchors through the fingerprints of their windows."""
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group_bytes)
    found = Counter((r.doc_id, r.n_bytes, tuple((s.start, s.end) for s in r.spans), bytes(r.kept)) for r in without_repeats(spark.createDataFrame(documents, SCHEMA)).collect())
    expected = Counter()
    for (doc_id, *_), (data, gone) in zip(documents, plain_removal([d[1] for d in documents], 400)):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).tolist()
        expected[doc_id, len(data), tuple(zip(edges[::2], edges[1::2])), np.frombuffer(data, np.uint8)[~gone].tobytes()] += 1
    assert found == expected


def test_repeats_in_an_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("width", [8, 20, 100])
def test_bucket_pointers_are_equal_for_equal_runs_only(width):
    data = np.random.default_rng(1).integers(0, 2, 3000).astype(np.uint8)
    data[1000:1500] = data[:500]
    pointer = bucket_pointers(data, width)
    runs = [data[i : i + width].tobytes() for i in range(len(data) - width + 1)]
    assert len(set(runs)) == len(set(zip(runs, pointer.tolist()))) == len(set(pointer[: len(runs)].tolist()))


def test_crc32_of_slices():
    data = np.random.default_rng(1).integers(0, 256, 20_000).astype(np.uint8)
    starts, lengths = np.arange(0, 9000, 7), np.arange(0, 9000, 7) % 50
    lengths[5] = 9000
    expected = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths)]
    assert crc32_of_slices(data, starts, lengths).tolist() == expected


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(x.encode()) % 10_000 for x in runs]


def test_resampling(spark, documents):
    target = [("molino9 viento3 sol1",), (None,), ("río1, río2",)]
    found = resampled(spark.createDataFrame(documents, SCHEMA), spark.createDataFrame(target, "text string"), percent=30).collect()
    own = [(doc_id, *features(text)) for doc_id, text, *_ in documents]
    source, wanted = Counter(x for d in own for x in d[2]), Counter(x for (t,) in target for x in features(t)[1])
    S, T = source.total(), wanted.total()
    gain = lambda x: math.floor(1000 * math.log((wanted[x] + 1) * (S + 10_000) / ((source[x] + 1) * (T + 10_000))))
    rows = []
    for doc_id, n_words, found_features in own:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found_features))
        rows.append([doc_id, len(found_features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words >= 20])
    long_enough = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    drawn = long_enough[: len(long_enough) * 30 // 100]
    assert sorted((r.rank, r.doc_id) for r in found if r.rank) == [(i + 1, r[0]) for i, r in enumerate(drawn)]
    assert Counter(tuple(r)[:4] for r in found) == Counter(tuple(r[:4]) for r in rows)


def test_resampling_empty_tables(spark, documents):
    docs, none = spark.createDataFrame(documents, SCHEMA), spark.createDataFrame([], SCHEMA)
    assert resampled(none, docs).collect() == []
    assert resampled(docs, none).count() == len(documents)


@pytest.mark.parametrize("text", ["", "\n", "a", "a\n", "\n\nñ\n" * 700, "x\n" * 5000 + "end"])
def test_skip_list_finds_every_rank(text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    found = LineSkipList(text)
    assert found.lines == len(lines)
    ends = np.append(0, np.cumsum([len(x) for x in lines]))
    assert [found.code_points(i) for i in range(len(lines) + 1)] == ends.tolist()


@pytest.mark.parametrize(("percent", "suffix_first"), [(100, 50), (60, 100), (0, 50)])
def test_fill_in_middle(spark, documents, percent, suffix_first):
    made = fill_in_middle(spark.createDataFrame(documents, SCHEMA), 7, percent, suffix_first)
    found = Counter(made.withColumn("text", restored(F.col("output"), F.col("form"))).collect())
    expected = Counter()
    for doc_id, text, *_ in documents:
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
            expected[doc_id, len(lines), "plain", None, None, text, text] += 1
        elif h[3] % 100 < suffix_first:
            expected[doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text] += 1
        else:
            expected[doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text] += 1
    assert found == expected
