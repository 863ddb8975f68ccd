"""Exact and near copies against brute force on small built tables."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from molino.llm.components import components
from molino.llm.exact_copies import exact_copies
from molino.llm.near_copies import near_copies
from molino.llm.tables import looked_up

SCHEMA = "doc_id bigint, text string, row int, place string"


@pytest.fixture(scope="module")
def documents(spark):
    """Texts made up for the test: groups of near copies, exact copies, and odd rows."""
    draw = random.Random(5)
    rows = []
    for group in range(12):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice((3, 5, 40, 150)))]
        for _ in range(draw.choice((1, 3, 8))):
            copy = list(words)
            for _ in range(draw.choice((0, 0, 1, 2))):
                copy[draw.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "Ä one", "ä one", "ONE two", "one TWO", "word " * 9000, "word " * 9001]
    table = [(i, text, 1, "x") for i, text in enumerate(rows)]
    return table + [table[3], (None, "no id at all", 1, "x"), (None, None, 1, "x")]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("block_chars", "bucket_bits"), [(8192, 52), (16, 52), (16, 4)])
def test_exact_copies(spark, documents, block_chars, bucket_bits):
    """Short blocks name many pairs; few buckets make different contents share one."""
    found = exact_copies(spark.createDataFrame(documents, SCHEMA), block_chars, bucket_bits).collect()
    assert len(found) == len(documents)
    groups = {}
    for doc_id, text, *_ in documents:
        groups.setdefault(hashlib.sha256(lowered(text).encode()).hexdigest(), []).append(doc_id)
    for row in found:
        ids = groups[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
    assert sum(row.kept for row in found) == len(groups)
    assert all(row.doc_id == row.keep_id for row in found if row.kept)


@pytest.mark.parametrize(("percent", "block"), [(80, 1024), (85, 3)])
def test_near_copies(spark, documents, percent, block, monkeypatch):
    """Small blocks spread each group over several tasks."""
    monkeypatch.setattr("molino.llm.near_copies.BLOCK_SIGNATURES", block)
    monkeypatch.setattr("molino.llm.near_copies.BLOCK_CLASSES", block)
    found = near_copies(spark.createDataFrame(documents, SCHEMA), percent).collect()
    assert len(found) == len(documents)
    sets = []
    for _, text, *_ in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for (doc_id, *_), g in zip(documents, group, strict=True):
        smallest[g] = min((x for x in (smallest.get(g), doc_id) if x is not None), default=None)
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    wanted = [(d[0], len(s), smallest[g], d[0] == smallest[g]) for d, s, g in zip(documents, sets, group, strict=True)]
    assert sorted(map(tuple, found), key=key) == sorted(wanted, key=key)


def test_similar_classes_that_partners_do_not_connect(spark):
    """Two groups hang together by one document whose most similar earlier one is in the first group only."""
    words = [f"w{i}" for i in range(200)]
    changed = lambda *at: " ".join(f"x{i}" if i in at else w for i, w in enumerate(words))
    texts = [changed(20), changed(20, 40), changed(100, 120, 140), changed(100, 120, 140, 160), changed(20, 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    assert not any(100 * len(a & b) >= 85 * len(a | b) for a in sets[:2] for b in sets[2:4])
    assert [100 * len(sets[4] & s) >= 85 * len(sets[4] | s) for s in sets[:4]] == [True, True, True, False]
    assert {row.component_id for row in near_copies(docs, 85).collect()} == {0}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies(empty).count() == 0
    assert near_copies(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = dict(components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_components_of_random_links(spark):
    rng = np.random.default_rng(3)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(5000, i) for i in range(4900, 4990)]
    edges = [*rng.integers(0, 400, (260, 2)).tolist(), *chain, *star, *chain[:3], (None, 7), (9000, 9000)]
    smallest = {n: n for a, b in edges if a is not None and a != b for n in (a, b)}
    for _ in smallest:
        for a, b in edges:
            if a is not None and a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == sorted(smallest.items())
    assert components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def test_a_very_long_text_takes_seconds(spark):
    """Texts made up for the test: 6 million characters, in two copies and one that differs at the end."""
    docs = spark.range(3).selectExpr("id doc_id", "repeat('Una línea.\\n', 545455 + int(id * 0)) || case id when 2 then '!' else '' end text")
    started = time.monotonic()
    assert {r.doc_id: r.keep_id for r in exact_copies(docs).collect()} == {0: 1, 1: 1, 2: 2}
    assert time.monotonic() - started < 120


def test_looked_up_equals_left_join(spark):
    """One key holds most rows, some rows have no key, and some keys have no facts."""
    keys = [7] * 3000 + [None] * 500 + list(range(100, 1700)) + [-1, -1]
    rows = spark.createDataFrame(list(enumerate(keys)), "row bigint, key bigint")
    facts = spark.createDataFrame([(7, 3000, "hot"), *((k, 1, str(k)) for k in range(100, 1700)), (5, 0, "unused")], "key bigint, n bigint, fact string")
    wanted = {(i, k, "hot" if k == 7 else str(k) if k and k >= 100 else None) for i, k in enumerate(keys)}
    found = looked_up(rows, facts, "key", spread="row").select("row", "key", "fact").collect()
    assert len(found) == len(keys) and {tuple(r) for r in found} == wanted
