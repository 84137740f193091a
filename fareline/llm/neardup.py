"""Near-duplicate documents by the overlap of their word shingles.

Documents are signed with one-permutation MinHash, and equal bands of a signature put their sets
into a common bucket. Instead of all pairs of a bucket only a star is compared, from its smallest
member to the others. Confirmed links form components; where a bucket still spans several, the
members outside the centre's component are compared with the rest within a task.
Every link is confirmed on the full shingle sets. Documents with equal sets are one node of the
graph, so thousands of copies cost as much as one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.flat import evaluated_once, mix
from fareline.llm.shingles import band_hashes, shingle_sets, signatures

_BINS, _BAND_ROWS = 256, 6       # 42 bands: a pair at 0.8 is missed once in 300,000, at 0.85 never
_BROADCAST_ROWS = 2_000_000      # ids, 8 bytes each; beyond that Spark chooses the join
_BLOCK = 1000                    # members of a bucket, with their full sets, in one task
_SIGNED = ("struct<n_shingles: bigint, set_key: binary, bands: array<bigint>, "
           "sketch: array<bigint>>")


def _set_keys(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """A 128-bit key of each set, equal for equal sets; null for empty ones."""
    sums = [np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(salt))))[offsets]
            for salt in (0, 0x5851F42D4C957F2D)]
    keys = np.stack([x[1:] - x[:-1] for x in sums], axis=1)
    return [key.tobytes() if full else None for key, full in zip(keys, np.diff(offsets) > 0)]


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.reshape(-1).view(np.int64)))


def _sign(words: int) -> Column:
    @F.arrow_udf(_SIGNED)
    def sign(texts: pa.Array) -> pa.Array:
        parts = []
        for _, hashes, offsets in shingle_sets(texts, words):
            minima = signatures(hashes, offsets, _BINS)
            # In small sets many bins hold the same minimum; mixed with its number, each votes anew.
            votes = mix(minima ^ np.arange(_BINS, dtype=np.uint64)) & np.uint64(1)
            bits = np.packbits(votes.astype(bool), axis=1).view(np.uint64)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(offsets)), pa.array(_set_keys(hashes, offsets), pa.binary()),
                 _lists(band_hashes(minima, _BAND_ROWS)), _lists(bits)],
                names=["n_shingles", "set_key", "bands", "sketch"]))
        return pa.concat_arrays(parts)
    return sign(F.col("text"))


def _full_sets(words: int) -> Column:
    @evaluated_once
    @F.arrow_udf("struct<set_key: binary, hashes: binary>")
    def sets(texts: pa.Array) -> pa.Array:
        keys, packed = [], []
        for _, hashes, offsets in shingle_sets(texts, words):
            keys += _set_keys(hashes, offsets)
            packed += [hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
        return pa.StructArray.from_arrays([pa.array(keys, pa.binary()),
                                           pa.array(packed, pa.binary())], ["set_key", "hashes"])
    return sets(F.col("text"))


def _common_hashes(a: bytes, b: bytes) -> int:
    """Number of hashes that two packed sets share."""
    both = np.frombuffer(a + b, np.uint64).copy()
    both.sort()
    return int((both[1:] == both[:-1]).sum())


def _count_common(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([_common_hashes(a.as_py(), b.as_py()) for a, b in zip(left, right)],
                    pa.int64())


def _rows(lists: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists, possibly empty ones, as the rows of a matrix."""
    flat = lists.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(lists), len(flat) // max(1, len(lists)))


def _small(ids: DataFrame) -> DataFrame:
    """Mark a table of ids for broadcast if a count shows that it is within the bound."""
    return F.broadcast(ids) if ids.count() <= _BROADCAST_ROWS else ids


def _most_differing_bits(percent: int) -> float:
    """Bits in which one-bit sketches of similar sets differ at most.

    Allows seven deviations of independent bits; bins that copy each other spread a little wider.
    """
    differ = (1 - percent / 100) / 2
    return _BINS * differ + 7 * math.sqrt(_BINS * differ * (1 - differ))


def _sketches_agree(percent: int) -> Column:
    return F.expr(" + ".join(f"bit_count(a_sketch[{i}] ^ b_sketch[{i}])"
                             for i in range(_BINS // 64))) <= _most_differing_bits(percent)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough."""
    left = sets.withColumnsRenamed({"node": "a", "hashes": "a_hashes"}).join(_small(pairs), "a")
    right = sets.withColumnsRenamed({"node": "b", "hashes": "b_hashes"}).join(
        _small(pairs.select("b").distinct()), "b", "left_semi")
    return (left.join(right, "b")
            .withColumn("common", F.arrow_udf(_count_common, "bigint")("a_hashes", "b_hashes"))
            .where(F.col("common") * 100 >= percent * (
                (F.length("a_hashes") + F.length("b_hashes")) / 8 - F.col("common")))
            .select("a", "b"))


def _star_links(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join the same nodes as all similar pairs of ``stars`` (a, b, first) do.

    A node often has a different centre in each of its buckets. It is compared with the smallest
    one first, then only with those that have not come together with it that way.
    """
    links = _confirmed(stars.where("a = first").select("a", "b"), sets, percent).checkpoint()
    rest = (stars.where("a <> first")
            .join(links.toDF("a_parent", "a"), "a", "left")
            .join(links.toDF("b_parent", "b"), "b", "left")
            .where("b_parent is null or b_parent not in (a, coalesce(a_parent, a))")
            .select("a", "b").checkpoint())
    return links.union(_confirmed(rest, sets, percent)).checkpoint()


def _sets_of(documents: DataFrame, nodes: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Full shingle sets (node, hashes) of the wanted nodes, from one of each node's texts."""
    wanted = wanted.distinct().join(nodes.select("node", "doc_id", "set_key"), "node").checkpoint()
    return (documents.join(_small(wanted.select("doc_id")), "doc_id", "left_semi")
            .select(_full_sets(words).alias("full")).select("full.*")
            .join(_small(wanted.select("node", "set_key")), "set_key").dropDuplicates(["node"])
            .select("node", "hashes").checkpoint())


def _promising(left: pa.Table, right: pa.Table, percent: int) -> np.ndarray:
    """Which rows of ``left`` may be similar to which of ``right`` and meet here first."""
    a, b = ({name: table[name].to_numpy() for name in ("node", "label")}
            for table in (left, right))
    found = (a["label"][:, None] != b["label"]) & (
        (b["label"] == right["centre"].to_numpy()) | (a["node"][:, None] < b["node"]))
    bits = [1 - 2 * np.unpackbits(_rows(table["sketch"]).view(np.uint8), axis=1)
            .astype(np.float32) for table in (left, right)]
    found &= bits[0] @ bits[1].T >= _BINS - 2 * _most_differing_bits(percent)
    for x, y in zip(_rows(left["earlier"]).T, _rows(right["earlier"]).T):
        found &= x[:, None] != y
    return found


def _sides(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    apart = block["apart"].combine_chunks()
    return block.filter(apart), block.filter(pc.invert(apart))


def _links_past_centres(members: DataFrame, labels: DataFrame, nodes: DataFrame, sets: DataFrame,
                        percent: int) -> DataFrame:
    """Links (a, b) between members of a bucket that its centre ``a`` has not brought together.

    Where a bucket still spans several components, members outside the centre's component meet
    all those of other components, each pair in the first bucket it shares. Sketches meet first;
    full sets are sent only to blocks where a sketch calls for them, and only links leave those.
    Buckets above ``_BLOCK`` members are cut into blocks that meet pair by pair.
    """
    own = (members.join(labels.toDF("b", "b_label"), "b", "left")
           .join(labels.toDF("a", "a_label"), "a", "left")
           .select("bucket", "band", "members", F.col("b").alias("node"),
                   F.coalesce("b_label", "b").alias("label"),
                   F.coalesce("a_label", "a").alias("centre")))
    mixed = own.where("label <> centre").groupBy("bucket").agg(F.count("*").alias("outside"))
    own = own.join(mixed, "bucket").checkpoint()
    # A band's upper half tells it apart well enough and is half as much to send.
    own = own.join(nodes.select("node", "bands", "sketch"), "node").select(
        "bucket", "node", "label", "centre", "sketch", F.transform(
            F.slice("bands", 1, F.col("band")), lambda x: F.shiftright(x, 32).cast("int")
        ).alias("earlier"),
        *(F.ceil(F.col(side) / _BLOCK).cast("int").alias(side) for side in ("outside", "members")))

    def blocks(rows: DataFrame, apart: bool) -> DataFrame:
        mine, theirs = ("outside", "members") if apart else ("members", "outside")
        place = [F.pmod(F.xxhash64("node"), F.col(mine)).cast("int").alias("i" if apart else "j"),
                 F.explode(F.sequence(F.lit(0), F.col(theirs) - 1)).alias("j" if apart else "i")]
        return rows.select("*", F.lit(apart).alias("apart"), *place).drop(mine, theirs)

    both = blocks(own.where("label <> centre"), True).unionByName(blocks(own, False))

    def keep_promising(block: pa.Table) -> pa.Table:
        left, right = _sides(block)
        found = _promising(left, right, percent)
        return pa.concat_tables([left.filter(pa.array(found.any(axis=1))),
                                 right.filter(pa.array(found.any(axis=0)))])

    def compare(block: pa.Table) -> pa.Table:
        left, right = _sides(block)
        hashes = [table["hashes"].combine_chunks() for table in (left, right)]
        nodes, labels = ([table[name].to_pylist() for table in (left, right)]
                         for name in ("node", "label"))
        joined, links = set(), []
        for i, j in np.argwhere(_promising(left, right, percent)).tolist():
            meeting = (labels[0][i], labels[1][j])
            if meeting not in joined:
                x, y = hashes[0][i].as_py(), hashes[1][j].as_py()
                common = _common_hashes(x, y)
                if common * 100 >= percent * ((len(x) + len(y)) // 8 - common):
                    joined.add(meeting)
                    links.append((nodes[0][i], nodes[1][j]))
        columns = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table([pa.array(x) for x in columns], names=["a", "b"])

    keys = ["bucket", "i", "j"]
    promising = both.groupBy(*keys).applyInArrow(keep_promising, both.schema).checkpoint()
    return promising.join(sets, "node").groupBy(*keys).applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Group documents that share at least ``percent`` percent of their distinct word shingles.

    Reads ``doc_id`` and the whole ``text``. Returns one row per input row: doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links) and kept (doc_id = component_id).
    Null, empty and blank texts hold no shingles and link with nothing. A row without doc_id is
    linked with nothing either, but counts as kept only if its text occurs under no doc_id.
    """
    documents = documents.select("doc_id", "text")
    signed = (documents.select("doc_id", _sign(words).alias("signed"))
              .select("doc_id", "signed.*").checkpoint())
    nodes = (signed.where("set_key is not null and doc_id is not null").groupBy("set_key")
             .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"),
                  F.first("sketch").alias("sketch"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    bucket = Window.partitionBy("bucket")
    buckets = (nodes.select(F.posexplode("bands").alias("band", "bucket"),
                            F.col("node").alias("b"))
               .withColumns({"a": F.min("b").over(bucket), "members": F.count("*").over(bucket)})
               .where("members > 1 and a <> b").checkpoint())

    def sketch(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("sketch").alias(f"{name}_sketch"))

    stars = (buckets.select("a", "b").distinct().join(sketch("a"), "a").join(sketch("b"), "b")
             .where(_sketches_agree(percent))
             .select("a", "b", F.min("a").over(Window.partitionBy("b")).alias("first"))
             .checkpoint())
    wide = buckets.where("members > 2")
    sets = _sets_of(documents, nodes, stars.select(F.col("a").alias("node")).union(
        stars.select("b")).union(wide.select("b")), words)
    links = _star_links(stars, sets, percent)
    labels = connected_components(links)
    labels = connected_components(labels.toDF("a", "b").union(
        _links_past_centres(wide, labels, nodes, sets, percent)))

    classes = nodes.select("node", "set_key", "doc_id").join(labels, "node", "left").select(
        "set_key", "doc_id", F.coalesce("label", "node").alias("label"))
    smallest = classes.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = classes.join(smallest, "label").select("set_key", "component_id")
    return (signed.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component_id", "doc_id")).alias("component_id"),
                F.coalesce(F.col("doc_id") == F.col("component_id"),
                           F.col("component_id").isNull()).alias("kept")))
