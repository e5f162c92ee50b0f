"""Packing documents into training sequences of a fixed length with little padding.

Documents are cut into full sequences and one remainder each. Only the histogram of
remainder lengths decides how they go together: shortest-pack-first takes lengths from
the longest down and adds each to the packs that are shortest so far, a whole group of
equal packs at a time. The resulting patterns are joined back to the documents by each
remainder's rank among those of its length. The histogram and the patterns have a size
bound by the sequence length, whatever the corpus.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.tokens import TokenEncoder
from cohortlab.plans.storage import materialize

#: Pieces that a task gathers before it hands them on.
PIECES_HELD = 2000


def pack_histogram(histogram: Mapping[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many packs follow each, by shortest-pack-first.

    Each length of ``histogram`` appears over all packs exactly as often as it counts,
    and no pattern is longer than ``size``.
    """
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # by room left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        placed: dict[tuple[int, tuple[int, ...]], int] = defaultdict(int)
        while left:
            room = max((r for r, group in packs.items() if group), default=-1)
            if room < length:
                each = size // length if length * 2 <= size else 1
                full, rest = divmod(left, each)
                if full:
                    placed[size - each * length, (length,) * each] += full
                if rest:
                    placed[size - rest * length, (length,) * rest] += 1
                break
            pattern, count = packs[room].popitem()
            used = min(count, left)
            if count > used:
                packs[room][pattern] = count - used
            placed[room - length, (*pattern, length)] += used
            left -= used
        for (room, pattern), count in placed.items():
            packs[room][pattern] = packs[room].get(pattern, 0) + count
    return [(p, n) for group in packs.values() for p, n in sorted(group.items())]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, offset) in rank order."""
    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            slots[length].append((ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()}


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    size: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it starts there and where it is packed.

    A document's tokens are its text's ids, then ``end_id``. Columns: the id, ``start``
    and ``length`` of the piece, ``ids_crc32`` of its ids (little-endian unsigned 32-bit),
    ``doc_tokens`` with the end id, ``sequence_id`` and the piece's ``offset`` there.
    Null and empty texts are packed as their end id alone. Repeated rows are packed once
    each. Other columns of ``docs`` are ignored.

    Each text is encoded once; the pieces are stored without their ids, and ranks come
    from counts per task, so no task holds all pieces of a length.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def described(ids: pa.Array, rows: list[int], pieces: list[tuple], task: int) -> pa.RecordBatch:
        values = np.array(pieces, dtype=np.int64).reshape(-1, 5)
        return pa.RecordBatch.from_arrays(
            [
                ids.take(pa.array(rows, pa.int64())),
                *(pa.array(values[:, k]) for k in range(5)),
                pa.array(np.full(len(rows), task, dtype=np.int64)),
            ],
            names=[id_col, "start", "length", "ids_crc32", "doc_tokens", "nth", "task"],
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = TokenEncoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, dtype=np.int64)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            rows, pieces = [], []
            for row, ids in enumerate(encoder.ids(batch.column(1))):
                ids = np.concatenate([ids, end])
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append(row)
                    pieces.append(
                        (start, len(piece), zlib.crc32(piece), len(ids), seen[len(piece)])
                    )
                    seen[len(piece)] += 1
                if len(pieces) >= PIECES_HELD:
                    yield described(batch.column(0), rows, pieces, task)
                    rows, pieces = [], []
            yield described(batch.column(0), rows, pieces, task)

    pieces = materialize(
        docs.select(id_col, text_col).mapInArrow(
            cut,
            f"`{id_col}` {kind}, start long, length long, ids_crc32 long, "
            "doc_tokens long, nth long, task long",
        )
    )
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = by_task.select(
        "length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    histogram = {
        row["length"]: row["n"]
        for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    slots = _slots(pack_histogram(histogram, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(n).to_numpy() for n in ("length", "rank"))
            sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
            for length in np.unique(lengths):
                own, table = np.flatnonzero(lengths == length), slots[int(length)]
                slot = np.searchsorted(table[:, 0], ranks[own], side="right") - 1
                sequence[own] = table[slot, 1] + ranks[own] - table[slot, 0]
                offset[own] = table[slot, 2]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    ranked = pieces.join(before, ["length", "task"]).select(
        id_col, "start", "length", "ids_crc32", "doc_tokens",
        (F.col("before") + F.col("nth")).alias("rank"),
    )
    return ranked.mapInArrow(
        place,
        f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long",
    )
