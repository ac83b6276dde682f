"""Packing whole documents into few training sequences by a local search.

Documents are dealt at random into groups. In each group they first go where they
leave the least room. Then the fuller sequences that still have room take documents
from the emptier ones: they take one, or exchange one for one or two for one. Each
step makes a fuller sequence fuller still and so raises the sum of squared fills,
until the emptiest sequences have nothing left and go.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.bytehash import bound_batches
from crashlens.llm.packing import token_pieces
from crashlens.llm.tables import settled

PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
PACKED_COLUMNS = [column.split()[0] for column in PACKED.split(", ")]


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Items per bin: from large to small, each item goes to the bin with the least room that takes it."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(rooms, (size, -1))
        if at == len(rooms):
            room, number = capacity, len(bins)
            bins.append([])
        else:
            room, number = rooms.pop(at)
        bins[number].append(item)
        if room > size:
            insort(rooms, (room - size, number))
    return bins


def best_exchange(own: list[int], room: int, others: list[tuple[int, int]], sizes: np.ndarray) -> tuple[tuple[int, ...], int] | None:
    """The items to give and the place in ``others`` of the item to take that fill most of the room.

    ``others`` are (size, item) of emptier bins, sorted. Nothing, one item or two items are given.
    """
    own = sorted({int(sizes[i]): i for i in own}.items())
    values = np.array([size for size, _ in own])
    first, second = np.triu_indices(len(own), 1)
    given = np.concatenate([[0], values, values[first] + values[second]])
    taken = np.searchsorted(np.array([size for size, _ in others]), given + room, "right") - 1
    gain = np.where(taken >= 0, np.array([size for size, _ in others])[taken] - given, 0)
    best = int(gain.argmax())
    if gain[best] <= 0:
        return None
    if best == 0:
        return (), int(taken[0])
    if best <= len(own):
        return (own[best - 1][1],), int(taken[best])
    pair = best - len(own) - 1
    return (own[first[pair]][1], own[second[pair]][1]), int(taken[best])


def refill(bins: list[list[int]], sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Empties bins by moving and exchanging items from emptier to fuller ones, until no step is left.

    Stops early when there are as few bins as the sizes need in any case.
    """
    fewest = -(-int(sizes.sum()) // capacity)
    place = np.zeros(len(sizes), np.int64)
    fill = {number: int(sizes[items].sum()) for number, items in enumerate(bins)}
    contents = {number: set(items) for number, items in enumerate(bins)}
    for number, items in contents.items():
        place[list(items)] = number
    moved = True
    while moved and len(contents) > fewest:
        moved = False
        under = sorted((n for n in contents if fill[n] < capacity), key=lambda n: (-fill[n], n))
        others = sorted((int(sizes[item]), item) for n in under for item in contents[n])
        for number in under:
            if number not in contents:
                continue
            for item in contents[number]:
                others.pop(bisect_left(others, (int(sizes[item]), item)))
            while others and fill[number] < capacity:
                step = best_exchange(sorted(contents[number]), capacity - fill[number], others, sizes)
                if step is None:
                    break
                given, at = step
                size, item = others.pop(at)
                source = int(place[item])
                contents[source].remove(item)
                contents[number].add(item)
                place[item] = number
                for back in given:
                    contents[number].remove(back)
                    contents[source].add(back)
                    place[back] = source
                    insort(others, (int(sizes[back]), back))
                gain = size - int(sizes[list(given)].sum())
                fill[number] += gain
                fill[source] -= gain
                moved = True
                if not contents[source]:
                    del contents[source]
            if len(contents) <= fewest:
                break
    return [sorted(items) for _, items in sorted(contents.items())]


def pack_whole_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 4096, group_pieces: int = 8192) -> DataFrame:
    """Packs every document of (doc_id, text) into as few sequences as it can of at most ``length`` token ids.

    Only documents longer than a sequence are cut, every ``length`` ids. Returns one
    row per piece: doc_id, piece (from 0), start (ids of its document before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id and
    offset (ids of its sequence before it). The pieces of a sequence follow one another
    without a gap.

    A null or empty text is its ``end_id`` alone. Repeated rows are packed as often as
    they occur. An empty table gives no rows. Columns beside the two are ignored.
    ``group_pieces`` is the expected number of pieces packed together; more pieces mean
    more groups, not larger ones.
    """
    bound_batches(docs.sparkSession)
    pieces = settled(token_pieces(docs, tokenizer_path, end_id, length))
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        sizes = group["length"].to_numpy()
        bins = refill(best_fit(sizes, length), sizes, length)
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        for number, items in enumerate(bins):
            sequence[items] = number
            offset[items] = np.cumsum(sizes[items]) - sizes[items]
        return group.assign(piece=group["start"] // length, sequence_id=(group["bucket"].to_numpy() << 32) + sequence, offset=offset)[PACKED_COLUMNS]

    # The row's own number joins the hash, so copies of one row spread over the groups too.
    bucket = F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("bucket", bucket).groupBy("bucket").applyInPandas(pack, PACKED)
