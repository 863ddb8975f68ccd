"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles gets ``ROWS * BANDS`` minima.  Bands of
minima choose candidates; of each minimum only the low ``BITS`` bits are kept,
packed into a signature from which the similarity of a candidate pair is
estimated by counting equal fields and correcting for chance collisions.
Pairs whose estimate is near the limit or above it are confirmed on the full
shingle sets.

Documents with equal sets are one class and are compared once.  Classes that
share a band form clusters, cut into blocks of bounded size, so neither many
copies nor one large group of near copies meets in one task.  Blocks compare
signatures only.  Each class is then confirmed against the most similar one
before it, which joins most groups while each full set moves about once.  Only
classes that may still be linked with another group meet with their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molino.llm.components import Forest, block_pairs, bucket_links, components
from molino.llm.tables import looked_up, written
from molino.llm.words import WordHasher, by_size, mix, shingles

#: A pair of similarity 0.8 shares no band with probability 2e-4, one of 0.85 with 2e-6.
ROWS, BANDS, BITS = 6, 28, 4
#: Estimates may fall short of the true similarity by this much (over five standard errors).
SLACK = 0.16
#: Signatures in a block, and classes and shingles in a block of full sets; two blocks meet in a task.
BLOCK_SIGNATURES, BLOCK_CLASSES, BLOCK_SHINGLES = 1024, 128, 1 << 18
#: Shingles of the classes that are confirmed against earlier ones in one task.
GROUP_SHINGLES = 1 << 20

_FACTORS = (mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_NO_MINIMUM = np.uint32(0xFFFFFFFF)


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of 64-bit shingle hashes."""
    low = np.full(len(_FACTORS), _NO_MINIMUM)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(low, (_FACTORS[:, None] * short[None, at : at + 2048]).min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of minima."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def packed(low: np.ndarray) -> np.ndarray:
    """The low four bits of each minimum, two to a byte."""
    low = (low & np.uint32(15)).astype(np.uint8)
    return low[::2] << 4 | low[1::2]


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of each signature of ``a`` with each of ``b``, corrected for chance matches."""
    differing = np.zeros((len(a), len(b)), np.int32)
    for column in range(a.shape[1]):
        bits = a[:, column, None] ^ b[None, :, column]
        differing += (bits & 0xF0 != 0).astype(np.int8) + (bits & 0x0F != 0)
    equal = 1 - differing / (2 * a.shape[1])
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, exactly, in bounded memory."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    column = np.cumsum(shared) - 1
    kept = shared[place]
    owner, place = owner[kept], column[place[kept]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(sets), len(sets)))
    for at in range(0, int(shared.sum()), 2048):
        lo, hi = np.searchsorted(place, [at, at + 2048])
        block = np.zeros((len(sets), 2048), np.float32)
        block[owner[lo:hi], place[lo:hi] - at] = 1
        total += block @ block.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total.astype(np.int64)


def near_copies(docs: DataFrame, percent: int = 80, words: int = 5, key: str | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for each row of ``docs``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Two documents
    are linked when ``100 * intersection >= percent * union`` of their sets of
    ``words``-word shingles.  ``component_id`` is the smallest doc_id that
    links lead to, the document's own included; ``kept`` marks the document
    with that id.  A null, empty or blank text has no shingles and no links.
    A text of fewer words is one shingle.  Rows without a doc_id take part; a
    component made of such rows only has a null id, and its rows are kept.
    Rows that repeat a doc_id are each returned.  An empty table gives an empty
    result.  ``key`` names a stored bigint column that is different in each
    row; the result then has it too, and ``keep_key``, that of the one row to
    keep of the component: the smallest of those with the smallest doc_id.
    """
    row = F.col(key) if key else F.monotonically_increasing_id()
    docs = docs.select(row.alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in by_size(batches):
            sizes, sets, bands, signatures = [], [], [], []
            for found in hasher.documents(batch["text"]):
                found = shingles(found, words)
                low = minima(found)
                sizes.append(len(found))
                sets.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(band_keys(low).view(np.int64) if len(found) else None)
                signatures.append(packed(low).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["row_key"], pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                names=["row", "doc_id", "row_key", "n_shingles", "set_id", "bands", "signature"],
            )

    schema = "row bigint, doc_id bigint, row_key bigint, n_shingles bigint, set_id binary, bands array<bigint>, signature binary"
    rows = written(keyed.mapInArrow(features, schema), "shingle_sets")

    # one class per distinct set; its first row stands for it
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    classes = rows.where("set_id is not null").groupBy("set_id").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("n"), smallest)
    classes = written(classes, "equal_sets")
    first = rows.join(classes.select(F.col("node").alias("row")), "row", "left_semi").withColumnRenamed("row", "node")
    first = written(first, "shingle_classes")
    clusters = components(bucket_links(first.select(F.explode("bands").alias("bucket"), "node")))
    members = clusters.join(first.select("node", "row_key", "set_id", "n_shingles", "signature"), "node").select(
        "node", F.col("component").alias("cluster"), F.col("n_shingles").alias("weight"), "row_key", "set_id", "signature"
    )
    edges = _links_in_clusters(keyed, written(members, "cluster_members"), percent, words)
    linked = components(edges)

    # components are found for classes, and then looked up by the rows
    classes = classes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("smallest"), F.count(F.lit(1)).alias("n"))
    found = looked_up(classes.select("set_id", "node", "component", F.col("n").alias("copies")), written(smallest, "components"), "component", spread="node")
    found = written(found.select("set_id", "smallest", F.col("copies").alias("n")), "components_of_sets")
    grouped = looked_up(rows.select("row", "doc_id", "n_shingles", "set_id"), found, "set_id", spread="row")
    grouped = grouped.withColumn("component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("smallest.doc_id")))
    return grouped.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        *([F.col("row").alias(key), F.coalesce("smallest.row", "row").alias("keep_key")] if key else []),
    )


def _links_in_clusters(keyed: DataFrame, members: DataFrame, percent: int, words: int) -> DataFrame:
    """Confirmed links ``a``, ``b`` that connect all similar classes of each cluster."""
    near = written(_likely_partners(members.withColumn("part", F.col("node")), percent), "likely_partners")
    members = members.join(near.select("node").distinct(), "node", "left_semi")
    sets = written(_full_sets(keyed, members, words), "full_sets")
    links = written(_confirmed_partners(near, sets, percent), "confirmed_partners")

    parts = members.join(components(links), "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
    apart = _likely_partners(parts, percent).select("node").distinct()
    apart = written(parts.join(apart, "node", "left_semi"), "classes_apart")
    return links.union(_confirmed_in_blocks(apart, sets, percent))


def _likely_partners(members: DataFrame, percent: int) -> DataFrame:
    """``node``, ``weight``, ``partner``, ``similarity`` for each class that may be similar to one of another ``part``.

    ``partner`` is the most similar of those with a smaller number in two
    blocks, or null if all have larger ones.
    """
    groups = block_pairs(members.withColumn("weight", F.lit(1)), BLOCK_SIGNATURES, BLOCK_SIGNATURES)
    groups = groups.join(members.select("node", "weight", "part", "signature"), "node")

    def likely(key: tuple, group: pa.Table) -> pa.Table:
        nodes, weight, part, block = (group[c].to_numpy() for c in ("node", "weight", "part", "block"))
        codes = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(len(nodes), -1)
        left, right = (np.flatnonzero(block == k.as_py()) for k in key[1:])
        similar = estimated_similarity(codes[left], codes[right])
        similar[(part[left][:, None] == part[right]) | (similar < percent / 100 - SLACK)] = -1
        found = []
        for own, other, values in [(left, right, similar), (right, left, similar.T)][: 1 if key[1] == key[2] else 2]:
            used = (values >= 0).any(axis=1)
            if used.any():
                own, values = own[used], values[used]
                values = np.where(nodes[other] < nodes[own][:, None], values, -1)
                best = values.argmax(axis=1)
                most = values[np.arange(len(own)), best]
                partner = pa.array(nodes[other[best]], mask=most < 0)
                found.append(pa.table({"node": nodes[own], "weight": weight[own], "partner": partner, "similarity": most}))
        return pa.concat_tables(found) if found else empty

    empty = pa.table({"node": pa.array([], pa.int64()), "weight": pa.array([], pa.int64()), "partner": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})
    return groups.groupBy("cluster", "left", "right").applyInArrow(likely, "node bigint, weight bigint, partner bigint, similarity double")


def _full_sets(keyed: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``node`` and ``shingles`` (sorted 64-bit hashes) of each of ``members``."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in by_size(batches):
            found = [shingles(x, words).tobytes() for x in hasher.documents(batch["text"])]
            # two rows could share a row key by chance; the set itself decides
            own = pa.array([xxhash.xxh3_128_digest(x) == s for x, s in zip(found, batch["set_id"].to_pylist(), strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(found, pa.binary())], names=["node", "shingles"]).filter(own)

    # rows that repeat a document share its row key
    texts = keyed.select("row_key", "text").join(members.select("row_key", "node", "set_id"), "row_key").distinct()
    return texts.select("node", "set_id", "text").mapInArrow(full_sets, "node bigint, shingles binary")


def _confirmed_partners(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes and their most similar partner, where the full sets confirm it."""
    best = near.where("partner is not null").groupBy("node", "weight").agg(F.max(F.struct("similarity", "partner"))["partner"].alias("partner"))
    best = written(best, "best_partners")
    groups = (best.agg(F.sum("weight")).first()[0] or 0) // GROUP_SHINGLES + 1
    # a class that is the partner of very many is sent to several groups
    parts = best.groupBy("partner").agg(F.ceil(F.sum("weight") / GROUP_SHINGLES).alias("parts"))
    dealt = best.join(parts, "partner").select(
        F.pmod(F.xxhash64("partner", F.pmod(F.xxhash64("node"), "parts")), F.lit(groups)).alias("group"), "partner", "node"
    )
    ends = dealt.union(dealt.select("group", "partner", F.col("partner").alias("node")).distinct())

    def confirm(group: pa.Table) -> pa.Table:
        nodes, partners = group["node"].to_numpy(), group["partner"].to_numpy()
        full = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
        own = {int(nodes[i]): full[i] for i in np.flatnonzero(nodes == partners)}
        similar = np.zeros(len(nodes), bool)
        for i in np.flatnonzero(nodes != partners):
            other = own[int(partners[i])]
            common = len(np.intersect1d(full[i], other, assume_unique=True))
            similar[i] = 100 * common >= percent * (len(full[i]) + len(other) - common)
        return pa.table({"a": nodes[similar], "b": partners[similar]})

    return ends.join(sets, "node").groupBy("group").applyInArrow(confirm, "a bigint, b bigint")


def _confirmed_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between similar classes of different ``part``: each linked class with the smallest it leads to within a group."""
    groups = block_pairs(members, BLOCK_CLASSES, BLOCK_SHINGLES).join(members.select("node", "part", "signature"), "node").join(sets, "node")

    def confirm(key: tuple, group: pa.Table) -> pa.Table:
        nodes, part, block = (group[c].to_numpy() for c in ("node", "part", "block"))
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        codes = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(len(nodes), -1)
        likely = np.triu(estimated_similarity(codes, codes) >= percent / 100 - SLACK, 1) & (part[:, None] != part)
        if key[1] != key[2]:
            likely &= block[:, None] != block
        links = []
        if likely.any():
            used = np.flatnonzero(likely.any(axis=0) | likely.any(axis=1))
            common = common_counts([sets[i] for i in used])
            sizes = common.diagonal()
            similar = likely[np.ix_(used, used)] & (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
            forest = Forest(len(used))
            for i, j in np.argwhere(similar).tolist():
                forest.join(i, j)
            links = [(nodes[used[i]], nodes[used[forest.root(i)]]) for i in range(len(used)) if forest.root(i) != i]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return groups.groupBy("cluster", "left", "right").applyInArrow(confirm, "a bigint, b bigint")
