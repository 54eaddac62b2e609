"""Packing tokenised documents into sequences of fixed capacity by minimum bin slack.

A sequence is filled around the longest piece left: a bitset subset-sum over
the available lengths finds the fullest combination that fits beside it.  All
pieces of one length are alike to that search, so it runs on the table of
lengths and counts, which never has more rows than a sequence has tokens.  A
combination is then used as often as the counts allow.  Each piece finds its
place from its rank among the pieces of its length.

Only documents longer than a sequence are cut, into full pieces and a last
shorter one.  Null and empty texts are a lone end id.  Repeated rows are packed
as often as they come.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import utf8
from adtally.llm.tokens import END_ID, encoder
from adtally.session import stage_table

CAPACITY = 4096
_BATCH_BYTES = 16 << 20


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths and how often each is used, around the longest one left, with the least slack."""
    lengths = sorted((n for n, c in counts.items() if c > 0), reverse=True)
    seed = lengths[0]
    room = capacity - seed
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for n in lengths:
        for _ in range(min(counts[n] - (n == seed), room // n)):
            steps.append((n, sums))
            sums |= (sums << n) & mask
            if sums >> room:
                break
        if sums >> room:
            break
    left, used = sums.bit_length() - 1, {seed: 1}
    for n, before in reversed(steps):
        if not before >> left & 1:
            used[n] = used.get(n, 0) + 1
            left -= n
    return used


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, offset), by length and first rank."""
    left, taken, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while any(left.values()):
        used = fullest_combination(left, capacity)
        times = min(left[n] // k for n, k in used.items())
        offset = 0
        for n, k in used.items():
            plan.append((n, taken[n], k, sequence, offset))
            taken[n] += k * times
            left[n] -= k * times
            if not left[n]:
                del left[n]
            offset += n * k
        sequence += times
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


def places(plan: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with the given lengths and ranks among their length."""
    # Lengths and ranks as one ascending key; ranks stay below 2**48.
    at = np.searchsorted((plan[:, 0] << 48) + plan[:, 1], (length << 48) + rank, side="right") - 1
    _, first, per_sequence, sequence, offset = plan[at].T
    turn = rank - first
    return sequence + turn // per_sequence, offset + turn % per_sequence * length


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Pieces with their ids (unsigned 32-bit little-endian), numbered within task and length."""
    names = ["doc_id", "piece", "start", "length", "ids", "task", "task_rank"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ranks = TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows, size = [], 0
            kind = batch.column(0).type
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc, ids in zip(part.column(0).to_pylist(), encoder(tokenizer).encode(part.column(1).to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        n = len(own) // 4
                        rows.append((doc, piece, start // 4, n, own, task, ranks[n]))
                        ranks[n] += 1
                    size += len(ids)
                    if size > _BATCH_BYTES:
                        yield _batch(rows, names, kind)
                        rows, size = [], 0
            if rows:
                yield _batch(rows, names, kind)

    part = docs.select(F.col(doc_id).alias("doc_id"), utf8(text).alias("text_bytes"))
    kind = dict(part.dtypes)["doc_id"]
    return part.mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, task int, task_rank bigint"
    )


def _batch(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset."""
    pieces = stage_table(token_pieces(docs, tokenizer, capacity, text, doc_id), "token-pieces")
    groups = stage_table(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = groups.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = (
        pieces.withColumn("ids_crc32", F.crc32("ids"))
        .join(firsts, ["length", "task"])
        .withColumn("rank", F.col("first") + F.col("task_rank"))
    )

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places(plan, length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.withColumn("at", placed("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32", "at.sequence_id", "at.offset"
    )
