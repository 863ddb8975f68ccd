"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

A vector is rotated at random several times.  Stored are its signs there, its
coordinates rounded to a byte each, and a correction factor: the inner product
of the vector and its signs.  Groups of signs choose candidates.  For a
candidate pair the signs of one and the rounded coordinates of the other give
an unbiased estimate of their cosine with a confidence bound.  Only vectors
with a pair that may reach the limit are fetched, to compute that pair exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molino.llm.components import Forest, block_pairs, components
from molino.llm.tables import looked_up, written

#: Signs and rounded coordinates kept of a vector.
CODE_BITS = 512
#: Chance that a pair at the limit shares no group of signs.
MISSED = 1e-5
#: Half-width of the confidence bound, in standard errors of the estimate.
ERRORS = 5.0
#: Vectors in a block; two blocks meet in a task.
BLOCK_VECTORS = 512
#: Codes in a block of a large bucket, and about so many in a task's group of small buckets.
BLOCK_CODES, GROUP_CODES = 2048, 1 << 14


def rotations(size: int, bits: int) -> np.ndarray:
    """Random orthogonal matrices of ``size`` columns on top of each other, at least ``bits`` rows; the same in every process."""
    random = np.random.default_rng(size)
    turned = [np.linalg.qr(random.standard_normal((size, size))) for _ in range(-(-bits // size))]
    return np.concatenate([q * np.sign(r.diagonal()) for q, r in turned])  # the signs make every direction equally likely


def corrections(turned: np.ndarray, coordinates: np.ndarray) -> tuple[float, float]:
    """Correction factor of a unit vector's signs, and the standard error of estimates by them.

    ``coordinates`` are the vector's along the rows of ``turned``.  The error
    is that for a second vector at a right angle; it falls with the sine of
    the angle between the two.
    """
    factor = float(np.abs(coordinates).sum())
    length = float(np.linalg.norm(np.where(coordinates > 0, 1, -1).astype(turned.dtype) @ turned))
    return factor, math.sqrt(max(0.0, (length / factor) ** 2 - 1) / max(1, turned.shape[1] - 1))


def possible_pairs(codes: pa.Table, limit: float) -> np.ndarray:
    """Which pairs of ``codes`` may have a cosine of ``limit`` or more; a pair that has it is missed once in a million times at most."""
    signs = np.unpackbits(codes["code"].combine_chunks().flatten().to_numpy().view(np.uint8)).reshape(len(codes), CODE_BITS)
    rounded = np.frombuffer(b"".join(codes["rounded"].to_pylist()), np.int8).reshape(len(codes), CODE_BITS)
    size, factor, error, step = (codes[c].to_numpy() for c in ("size", "factor", "error", "step"))
    estimate = (signs * np.float32(2) - 1) @ rounded.T.astype(np.float32) * step / factor[:, None]
    rounding = step * math.sqrt(CODE_BITS / 12) / factor[:, None]
    possible = estimate + ERRORS * (error[:, None] * math.sqrt(1 - limit**2) + rounding) >= limit
    return possible & possible.T & (size[:, None] == size[None, :])


def linked_vectors(vectors: DataFrame, limit: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for each row of ``vectors``.

    Needs ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    whose cosine is ``limit`` or more are linked; ``n_links`` counts the other
    rows a row is linked with.  ``component_id`` is the smallest vec_id that
    links lead to, the row's own included, and ``kept`` marks the row with that
    id.  Vectors that are null, empty or zero, hold a null or a non-finite
    component, or differ in length are not linked.  Each repeated row counts
    as a vector.  An empty table gives an empty result.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    # groups of signs grow with the logarithm of the table, so that unrelated vectors rarely share one
    signs = math.ceil(math.log2(vectors.count() + 2)) + 4
    same = (1 - math.acos(limit) / math.pi) ** signs
    groups = math.ceil(math.log(MISSED) / math.log(1 - same))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned: dict[int, np.ndarray] = {}
        for whole in batches:
            for batch in (whole.slice(at, 500) for at in range(0, len(whole), 500)):
                codes = []
                for vector in batch["embedding"]:
                    x = np.array(vector.as_py() or [], float)
                    x = x / (np.abs(x).max() or np.nan) if len(x) and np.isfinite(x).all() else x[:0]
                    if not len(x) or not np.isfinite(x).all():
                        codes.append({})
                        continue
                    if len(x) not in turned:
                        turned[len(x)] = rotations(len(x), max(CODE_BITS, signs * groups)).astype(np.float32)
                    along = turned[len(x)] @ (x / np.linalg.norm(x)).astype(np.float32)
                    packed = np.packbits((along > 0)[: signs * groups].reshape(groups, signs), axis=1)
                    along = along[:CODE_BITS]
                    step = float(np.abs(along).max()) / 127
                    factor, error = corrections(turned[len(x)][:CODE_BITS], along)
                    codes.append(
                        {
                            "vector_key": xxhash.xxh3_128_digest(x.tobytes()),
                            "buckets": [xxhash.xxh3_64_intdigest(row.tobytes(), len(x) * groups + i) - (1 << 63) for i, row in enumerate(packed)],
                            "code": np.packbits(along > 0).view(np.int64),
                            "rounded": np.rint(along / step).astype(np.int8).tobytes(),
                            "size": len(x),
                            "factor": factor,
                            "error": error,
                            "step": step,
                        }
                    )
                made = pa.RecordBatch.from_pylist(codes, code_schema)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], *made.columns], names=["vec_id", "embedding", *code_schema.names])

    longs, real = pa.list_(pa.int64()), pa.float64()
    code_schema = pa.schema(
        {"vector_key": pa.binary(), "buckets": longs, "code": longs, "rounded": pa.binary(), "size": pa.int64(), "factor": real, "error": real, "step": real}
    )
    schema = (
        "vec_id bigint, embedding array<double>, vector_key binary, buckets array<bigint>, code array<bigint>, "
        "rounded binary, size bigint, factor double, error double, step double"
    )
    rows = written(vectors.mapInArrow(coded, schema).withColumn("row", F.monotonically_increasing_id()), "vector_codes")

    # equal vectors are one node; its first row stands for it
    nodes = rows.where("vector_key is not null").groupBy("vector_key").agg(
        F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first")
    )
    nodes = written(nodes, "equal_vectors")
    first = rows.join(nodes.select(F.col("node").alias("row"), "copies"), "row").withColumnRenamed("row", "node")
    near = _close_codes(first.select("node", "buckets", "code"), math.acos(limit) / math.pi)
    members = components(near).select("node", F.col("component").alias("cluster"), F.lit(1).alias("weight"))
    met = block_pairs(members, BLOCK_VECTORS, BLOCK_VECTORS).join(first.select("node", "code", "rounded", "size", "factor", "error", "step"), "node")

    def in_doubt(key: tuple, group: pa.Table) -> pa.Table:
        nodes, block = group["node"].to_numpy(), group["block"].to_numpy()
        possible = np.triu(possible_pairs(group, limit), 1)
        if key[1].as_py() != key[2].as_py():
            possible &= block[:, None] != block[None, :]
        used = np.flatnonzero(possible.any(axis=0) | possible.any(axis=1))
        own = {name: pa.array([value.as_py()] * len(used), pa.int64()) for name, value in zip(("cluster", "left", "right"), key, strict=True)}
        return pa.table(own | {"node": nodes[used], "partners": pa.array([nodes[possible[i]] for i in used], pa.list_(pa.int64()))})

    doubtful = met.groupBy("cluster", "left", "right").applyInArrow(
        in_doubt, "cluster bigint, left bigint, right bigint, node bigint, partners array<bigint>"
    )
    pairs = written(doubtful, "possible_pairs").join(first.select("node", "embedding", "copies"), "node")

    def exact(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        unit = []
        for vector in group["embedding"]:
            x = np.array(vector.as_py())
            x /= np.abs(x).max()
            unit.append(x / np.linalg.norm(x))
        links, forest = np.zeros(len(nodes), np.int64), Forest(len(nodes))
        for i, partners in enumerate(group["partners"]):
            others = np.searchsorted(nodes, partners.values.to_numpy())
            if len(others):
                others = others[np.array([unit[j] for j in others]) @ unit[i] >= limit]
                links[i] += copies[others].sum()
                links[others] += copies[i]
                for j in others.tolist():
                    forest.join(i, j)
        used = np.flatnonzero(links)
        roots = np.array([forest.root(i) for i in used], np.int64)
        return pa.table({"a": nodes[used], "b": nodes[roots], "links": links[used]})

    linked = written(pairs.groupBy("cluster", "left", "right").applyInArrow(exact, "a bigint, b bigint, links bigint"), "vector_links")
    others = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    # components are found for distinct vectors, and then looked up by the rows
    nodes = nodes.join(others, "node", "left").join(components(linked.select("a", "b")), "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("n"))
    found = looked_up(nodes.select("vector_key", "node", "component", "copies", "links"), written(smallest, "components"), "component", spread="node")
    found = written(found.select("vector_key", "component_id", "links", F.col("copies").alias("n")), "components_of_vectors")
    grouped = looked_up(rows.select("vec_id", "vector_key", "row"), found, "vector_key", spread="row")
    component = F.when(F.col("vector_key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return grouped.select(
        "vec_id",
        (F.coalesce("n", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _close_codes(coded: DataFrame, differing: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes of ``coded`` which share a bucket and have close codes.

    ``differing`` is the share of signs in which two vectors at the limit
    differ on average.  All pairs of a bucket are compared, since one node of
    it may be close to some of the others only.  Links by chance between
    unrelated vectors would chain all clusters together, so the codes decide.
    """
    most = CODE_BITS * differing + ERRORS * math.sqrt(CODE_BITS * differing * (1 - differing))
    entries = coded.select("node", F.explode("buckets").alias("cluster"))
    shared = entries.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cluster")
    entries = written(entries.join(shared, "cluster").withColumn("weight", F.lit(1)), "shared_buckets")
    groups = entries.count() // GROUP_CODES + 1
    pairs = block_pairs(entries, BLOCK_CODES, BLOCK_CODES).join(coded.select("node", "code"), "node")

    def close(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("cluster")
        nodes, own = np.unique(group["node"].to_numpy(), return_inverse=True)
        cluster, block = group["cluster"].to_numpy(), group["block"].to_numpy()
        codes = group["code"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(own), -1)
        within = key[1].as_py() == key[2].as_py()
        forest, root, links = Forest(len(nodes)), np.arange(len(nodes)), []
        # each row with the one that is ``step`` further on, as long as that is in its bucket
        at, step = np.arange(len(own)), 1
        while len(at := at[at < len(own) - step]) and len(at := at[cluster[at] == cluster[at + step]]):
            i = at[root[own[at]] != root[own[at + step]]]
            i = i if within else i[block[i] != block[i + step]]
            i = i[np.bitwise_count(codes[i] ^ codes[i + step]).sum(axis=1) <= most]
            joined = [(x, y) for x, y in zip(own[i].tolist(), own[i + step].tolist()) if forest.join(x, y)]
            if joined:
                links += joined
                root = np.array(forest.parent)
                while (root != root[root]).any():
                    root = root[root]
            step += 1
        ends = nodes[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    dealt = pairs.withColumn("group", F.pmod(F.xxhash64("cluster"), F.lit(groups)))
    return dealt.groupBy("group", "left", "right").applyInArrow(close, "a bigint, b bigint")
