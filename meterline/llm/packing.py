"""Pack tokenized documents into sequences of a fixed capacity."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tokens import encoder
from meterline.sources.scratch import saved

#: Closes every document.
END_ID = 0


def tokenized_pieces(docs: DataFrame, capacity: int, doc_id: str, text: str, tokenizer_dir: str | None, with_ids: bool) -> DataFrame:
    """Documents as pieces of at most `capacity` ids, with each piece's place among its task's pieces of that length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_dir), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows, pieces = batch.slice(first, 500), []
                for key, words in zip(rows.column("doc_id").to_pylist(), rows.column("text"), strict=True):
                    ids = np.frombuffer(encode(words.as_py() or "") + END_ID.to_bytes(4, "little"), "<u4")
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    for number, end in enumerate(ends):
                        start = max(0, end - capacity) if number else 0
                        piece = ids[start:end]
                        pieces.append((key, number, start, len(piece), zlib.crc32(piece.tobytes()), part, int(seen[len(piece)]), piece))
                        seen[len(piece)] += 1
                columns = list(zip(*pieces, strict=True))[: len(fields)]
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, fields.values(), strict=True)], names=list(fields))

    fields = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "part": pa.int32(), "place": pa.int64()}
    if with_ids:
        fields["ids"] = pa.list_(pa.int32())
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long" + ", ids array<int>" * with_ids
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place `counts` pieces of each length into sequences; rows of length, first place, number, first sequence, offset.

    Pieces above a third of the capacity come first. No three of them fit together, so each is
    matched, from the longest down, with the longest other that still fits. Smaller pieces then go,
    from the longest down, where they leave the smallest gap. Pieces of one length are alike, so
    whole runs of them are placed at once: the work depends on the number of lengths, not of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros(capacity + 1, np.int64)
    slots: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of sequences, as first and number
    has_gap = np.zeros(capacity + 1, bool)
    sequences = 0

    def place(length: int, n: int, first: int, gap: int) -> int:
        slots.append((length, int(used[length]), n, first, capacity - gap))
        used[length] += n
        left[length] -= n
        return gap - length

    def keep(gap: int, first: int, n: int) -> None:
        if n and gap:
            gaps[gap].append((first, n))
            has_gap[gap] = True

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left[length]:
            fits = np.flatnonzero(left[third + 1 : max(third, min(length, capacity - length)) + 1]) + third + 1
            if left[length] == 1:
                fits = fits[fits != length]
            partner = int(fits[-1]) if len(fits) else 0
            n = int(left[length] // 2 if partner == length else min(left[length], left[partner]) if partner else left[length])
            gap = place(length, n, sequences, capacity)
            if partner:
                gap = place(partner, n, sequences, gap)
            keep(gap, sequences, n)
            sequences += n

    for length in range(third, 0, -1):
        while left[length]:
            fits = np.flatnonzero(has_gap[length:])
            if not len(fits):
                n = -(-int(left[length]) // (capacity // length))
                keep(capacity, sequences, n)
                sequences += n
                continue
            gap = int(fits[0]) + length
            first, n = gaps[gap].pop()
            has_gap[gap] = bool(gaps[gap])
            each = min(gap // length, int(left[length]))
            filled = min(n, int(left[length]) // each)
            keep(gap, first + filled, n - filled)
            for _ in range(each):
                gap = place(length, filled, first, gap)
            keep(gap, first, filled)
    return np.array(slots, np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer_dir: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Pack all documents into few sequences of at most `capacity` tokens; one row per piece.

    Returns `doc_id`, `piece`, `start` (ids of the document before it), `length`, `ids_crc32`,
    `sequence_id`, `offset` and, unless `with_ids` is false, the piece's `ids`. A document's ids are
    followed by END_ID, so a null or empty text is one id. Only documents above the capacity are
    cut; their first piece may be shorter. Repeated rows are packed as often as they come.

    Only the number of pieces of each length is needed to plan the sequences, at most `capacity`
    figures. Each piece then looks up the place of its number among those of its length.
    """
    pieces = saved(tokenized_pieces(docs, capacity, doc_id, text, tokenizer_dir, with_ids))
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = per_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {length: n for length, n in per_part.groupBy("length").agg(F.sum("n")).collect()}
    slots = plan_sequences(counts, capacity)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    keys = (slots[:, 0] << 48) + slots[:, 1]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + place, "right") - 1
            found = [pa.array(slots[at, 3] + place - slots[at, 1]), pa.array(slots[at, 4])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    numbered = pieces.join(parts, ["part", "length"]).select(*columns, (F.col("place") + F.col("earlier")).alias("place"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema.fields[:-1])
    return numbered.mapInArrow(find, f"{schema}, sequence_id long, offset long")
