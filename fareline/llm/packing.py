"""Pack token sequences of many documents into as few training sequences as possible.

Packing is hierarchical. Every task best-fits its own share of the pieces, longest first. After
that at most one bin of a task is half empty or more, so only that bin and the few roomiest others
can still gain from bins of other tasks; all others are final. The open bins then climb a tree:
each node takes those of a few children as items of another best-fit round.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fareline.llm.bpe import load_bpe
from fareline.llm.flat import evaluated_once

_PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"
_FAN_IN = 8
_PACKED = [StructField("sequence_id", LongType()), StructField("offset", LongType())]


def token_pieces(text: Column, tokenizer_file: str, capacity: int, end_id: int) -> Column:
    """Pieces of each text's ids followed by ``end_id``: one up to ``capacity``, else full ones.

    Of a longer text every piece holds ``capacity`` ids except the first, which takes the rest.
    Null and empty texts hold ``end_id`` alone. ``ids_crc32`` covers the ids as little-endian
    32-bit numbers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    @evaluated_once
    @F.arrow_udf(_PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        ids, offsets = load_bpe(tokenizer_file).encode(texts)
        bounds = offsets.tolist()
        rows, counts = [], [0]
        for begin, stop in zip(bounds, bounds[1:]):
            data = ids[begin:stop].astype("<u4").tobytes() + end
            total = len(data) // 4
            start, stop = 0, (total - 1) % capacity + 1
            for piece in range(math.ceil(total / capacity)):
                rows.append((piece, start, stop - start, zlib.crc32(data[4 * start:4 * stop])))
                start, stop = stop, stop + capacity
            counts.append(len(rows))
        columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
        struct = pa.StructArray.from_arrays(
            [pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
            names=["piece", "start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), struct)
    return cut(text)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and offset, and each bin's fill.

    An item goes where it leaves the least room. Bins wait in a stack for every amount of room,
    and the set bits of ``free`` tell which stacks hold one.
    """
    bins = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, fills = 0, []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = waiting[room].pop()
            if not waiting[room]:
                free ^= 1 << room
        else:
            room, target = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = target, capacity - room
        room -= length
        fills[target] = capacity - room
        if room:
            waiting[room].append(target)
            free |= 1 << room
    return bins, offsets, np.array(fills, dtype=np.int64)


def _open_bins(fills: np.ndarray, capacity: int) -> np.ndarray:
    """Bins that may still gain: those at most half full, and as many of the roomiest others as
    there can be such bins among the node's siblings."""
    order = np.argsort(fills, kind="stable")
    small = int((2 * fills <= capacity).sum())
    order = order[:small + _FAN_IN]
    is_open = np.zeros(len(fills), dtype=bool)
    is_open[order[fills[order] < capacity]] = True
    return is_open


def pack(items: DataFrame, capacity: int, items_per_task: int = 200_000) -> DataFrame:
    """Place every row of ``items`` in a sequence; adds ``sequence_id`` and ``offset``.

    ``length`` (bigint) tells how many places a row takes, from 1 to ``capacity``. The rows of a
    sequence lie without gaps from offset 0. Other columns pass through, except that existing
    columns named like the added ones are replaced. ``items`` is read twice: checkpoint it if it
    is costly to compute.
    """
    items = items.drop("sequence_id", "offset")
    tasks = max(1, math.ceil(items.count() / items_per_task))
    schema = StructType([*items.schema.fields, *_PACKED, StructField("__fill", LongType())])

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        bins, offsets, fills = best_fit(table.column("length").to_numpy(), capacity)
        is_open = _open_bins(fills, capacity)[bins]
        first = TaskContext.get().partitionId() << 32
        for name, values in (("sequence_id", bins + first), ("offset", offsets)):
            table = table.append_column(name, pa.array(values))
        table = table.append_column("__fill", pa.array(fills[bins], mask=~is_open))
        yield from table.to_batches(max_chunksize=50_000)

    placed = items.repartition(tasks).mapInArrow(pack_task, schema).checkpoint()
    if tasks == 1:
        return placed.drop("__fill")
    bins = placed.where("__fill is not null").select(
        F.col("sequence_id").alias("origin"), F.col("sequence_id").alias("bin"),
        F.lit(0).cast("long").alias("shift"), F.col("__fill").alias("fill"),
        F.shiftright("sequence_id", 32).alias("node")).distinct()

    def merge_node(rows: pd.DataFrame) -> pd.DataFrame:
        """Best-fit the open bins of a node's children; ``fill`` becomes null in final bins."""
        old, first, which = np.unique(rows["bin"], return_index=True, return_inverse=True)
        target, offsets, fills = best_fit(rows["fill"].to_numpy()[first].astype(np.int64), capacity)
        names = np.full(len(fills), np.iinfo(np.int64).max)
        np.minimum.at(names, target, old)
        fill = pd.array(fills[target][which], dtype="Int64")
        fill[~_open_bins(fills, capacity)[target][which]] = pd.NA
        return rows.assign(bin=names[target][which], fill=fill,
                           shift=rows["shift"].to_numpy() + offsets[which])

    moves, final = bins, []
    while tasks > 1:
        tasks = math.ceil(tasks / _FAN_IN)
        moves = (moves.withColumn("node", F.floor(F.col("node") / _FAN_IN))
                 .groupBy("node").applyInPandas(merge_node, moves.schema).checkpoint())
        final.append(moves.where("fill is null"))
        moves = moves.where("fill is not null")
    for part in final:
        moves = moves.unionByName(part)
    moves = moves.select(F.col("origin").alias("__origin"), F.col("bin").alias("__bin"),
                         F.col("shift").alias("__shift"))
    return (placed.join(moves, F.col("sequence_id") == F.col("__origin"), "left")
            .withColumn("sequence_id", F.coalesce("__bin", "sequence_id"))
            .withColumn("offset", F.col("offset") + F.coalesce("__shift", F.lit(0)))
            .drop("__fill", "__origin", "__bin", "__shift"))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Tokenize whole documents and pack them: a row per piece, with the document's ``doc_id``.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    pieces = (documents.select("doc_id", token_pieces(F.col("text"), tokenizer_file, capacity,
                                                      end_id).alias("pieces"))
              .select("doc_id", F.inline("pieces")))
    return pack(pieces.checkpoint(), capacity)
