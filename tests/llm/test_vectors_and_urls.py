"""Linked vectors against all pairs, and URL rules and models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from molino.llm.similar_vectors import CODE_BITS, corrections, linked_vectors, possible_pairs, rotations


def test_linked_vectors(spark):
    draw = np.random.default_rng(4)
    rows = []
    for i in range(240):
        base = np.random.default_rng(i % 12).standard_normal(32)
        noise = draw.standard_normal(32) * np.linalg.norm(base) / np.sqrt(32)
        rows.append((i, (base + draw.uniform(0, 0.4) * noise).tolist()))
    rows += [(300, rows[0][1]), (300, rows[0][1]), (301, None), (302, [0.0] * 32), (303, [float("nan")] * 32), (304, [None] * 32), (305, [1.0, 2.0]), (306, [2.0, 4.0]), (307, [])]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert len(found) == len(rows)
    use = [(i, np.array(v)) for i, v in rows if v and len(v) == 32 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v in use])
    close = unit @ unit.T >= 0.95
    wanted = {i: int(n) - 1 for (i, _), n in zip(use, close.sum(axis=1), strict=True)} | {305: 1, 306: 1}
    assert all(row.n_links == wanted.get(row.vec_id, 0) for row in found)
    assert {row.component_id for row in found if row.vec_id in (305, 306)} == {305}
    assert linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>")).count() == 0


def test_pairs_within_a_dense_topic(spark, monkeypatch):
    """Unrelated vectors of one topic share many groups of signs; pairs among them are still found."""
    monkeypatch.setattr("molino.llm.similar_vectors.BLOCK_CODES", 64)
    draw = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    topic = unit(draw.standard_normal(384))
    base = unit(np.sqrt(0.7) * topic + np.sqrt(0.3) * unit(draw.standard_normal((3000, 384))))
    partners = unit(base[:400] + np.sqrt(1 / 0.955**2 - 1) * unit(draw.standard_normal((400, 384))))
    vectors = np.concatenate([base, partners])[draw.permutation(3400)]
    wanted = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert wanted.sum() > 600
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(8)).collect()
    assert {row.vec_id: row.n_links for row in found} == dict(enumerate(wanted.tolist()))


def test_few_pairs_are_computed_exactly():
    """Estimates from codes keep every pair at the limit and settle nearly all unrelated ones, also those of one topic."""
    draw = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    base = unit(np.sqrt(0.8) * unit(draw.standard_normal(384)) + np.sqrt(0.2) * unit(draw.standard_normal((400, 384))))
    vectors = np.concatenate([base, unit(base + np.sqrt(1 / 0.951**2 - 1) * unit(draw.standard_normal((400, 384))))])
    turned = rotations(384, CODE_BITS)[:CODE_BITS]
    along = vectors @ turned.T
    step = np.abs(along).max(axis=1) / 127
    factor, error = zip(*(corrections(turned, row) for row in along), strict=True)
    codes = pa.table(
        {
            "code": [np.packbits(row > 0).view(np.int64) for row in along],
            "rounded": [np.rint(row / s).astype(np.int8).tobytes() for row, s in zip(along, step, strict=True)],
            "size": np.full(800, 384),
            "factor": factor,
            "error": error,
            "step": step,
        }
    )
    possible, close = possible_pairs(codes, 0.95), vectors @ vectors.T >= 0.95
    assert close.sum() > 1400
    assert possible[close].all()
    assert (possible & ~close).sum() < 0.01 * (~close).sum()
