"""Token files: concatenated id arrays with Elias-Fano encoded document boundaries.

Documents go in ascending id order.  The stored table has one row per segment
of a few million ids; Spark writes and reads it on any file system.  A
segment's ``data`` is a self-contained binary record:

    8 unsigned 64-bit numbers: magic, documents, ids, bytes per id,
        low bits per boundary, bytes of the low part, of the high part, of the samples
    low part: the boundaries' low bits, packed
    high part: their high bits in unary, one set bit per document
    samples: position of every 256th set bit, unsigned 32-bit
    ids: little-endian, 2 bytes each where all fit, else 4

A boundary is the end of a document, so n documents with u ids take about
2 + log2(u/n) bits each, and :meth:`Segment.end` finds one without decoding
the others.  Null and empty texts are a lone end id.  A null document id comes
first.  Rows that repeat an id follow each other.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.frames import free_name, utf8
from adtally.llm.tokens import END_ID, encoder

MAGIC = 0x54464549
SEGMENT_IDS = 2_000_000
SAMPLE = 256


def pack_segment(ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One binary record; ``ends`` ascend and the last is the number of ids."""
    n, total = len(ends), len(ids)
    low_bits = max(0, int(total // max(n, 1)).bit_length() - 1)
    low = ((ends[:, None] >> np.arange(low_bits)) & 1).astype("u1")
    ones = (ends >> low_bits) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype="u1")
    high[ones] = 1
    small = not total or int(ids.max()) < 1 << 16
    parts = [
        np.packbits(low.ravel(), bitorder="little").tobytes(),
        np.packbits(high, bitorder="little").tobytes(),
        ones[::SAMPLE].astype("<u4").tobytes(),
    ]
    head = np.array([MAGIC, n, total, 2 if small else 4, low_bits, *map(len, parts)], dtype="<u8")
    return head.tobytes() + b"".join(parts) + ids.astype("<u2" if small else "<u4").tobytes()


class Segment:
    """Reads one binary record without decoding what is not asked for."""

    def __init__(self, data: bytes):
        magic, self.documents, self.size, width, self.low_bits, *sizes = map(int, np.frombuffer(data, "<u8", 8))
        if magic != MAGIC:
            raise ValueError("not a token segment")
        starts = np.cumsum([64, *sizes])
        self.low, self.high = (np.frombuffer(data, "u1", sizes[k], int(starts[k])) for k in (0, 1))
        self.samples = np.frombuffer(data, "<u4", sizes[2] // 4, int(starts[2]))
        self.ids = np.frombuffer(data, f"<u{width}", self.size, int(starts[3]))

    def ends(self) -> np.ndarray:
        """All boundaries."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        low = np.unpackbits(self.low, count=self.documents * self.low_bits, bitorder="little")
        weights = 1 << np.arange(self.low_bits, dtype=np.int64)
        return ((ones - np.arange(self.documents)) << self.low_bits) + low.reshape(self.documents, self.low_bits) @ weights

    def end(self, i: int) -> int:
        """The boundary of document ``i``: select the i-th set bit between the two samples around it."""
        block, left = divmod(i, SAMPLE)
        at = int(self.samples[block])
        until = int(self.samples[block + 1]) if block + 1 < len(self.samples) else 8 * len(self.high)
        byte = at // 8
        bits = np.unpackbits(self.high[byte : until // 8 + 1], bitorder="little")
        one = byte * 8 + int(np.flatnonzero(bits[at % 8 :])[left]) + at % 8
        first = i * self.low_bits
        low = np.unpackbits(self.low[first // 8 : (first + self.low_bits) // 8 + 1], bitorder="little")[first % 8 :][: self.low_bits]
        return ((one - i) << self.low_bits) + int(low @ (1 << np.arange(self.low_bits, dtype=np.int64)))

    def document(self, i: int) -> np.ndarray:
        """The ids of document ``i``."""
        return self.ids[self.end(i - 1) if i else 0 : self.end(i)]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, segment_ids: int = SEGMENT_IDS, text: str = "text", doc_id: str = "doc_id"
) -> None:
    """Encode whole texts, each followed by the end id, and write the segments as a table at ``path``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, names, sizes, chunks = TaskContext.get().partitionId(), 0, [], [], []
        end = END_ID.to_bytes(4, "little")

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(chunks), "<u4")
            row = [[part], [number], [len(ids)], [names], [pack_segment(np.cumsum(sizes, dtype=np.int64), ids)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, kinds)], ["part", "segment", "n_ids", "doc_ids", "data"])

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for name, ids in zip(some.column(0).to_pylist(), encoder(tokenizer).encode(some.column(1).to_pylist())):
                    names.append(name)
                    chunks.append(ids + end)
                    sizes.append(len(ids) // 4 + 1)
                if sum(sizes) >= segment_ids:
                    yield segment()
                    number, names, sizes, chunks = number + 1, [], [], []
        if names:
            yield segment()

    row = free_name(docs, "row_number")
    part = docs.select(F.col(doc_id).cast("long").alias("doc_id"), utf8(text).alias("text_bytes"), F.monotonically_increasing_id().alias(row))
    # The row number only splits a repeated or missing id over several tasks.
    ordered = part.repartitionByRange("doc_id", row).sortWithinPartitions("doc_id", row).select("doc_id", "text_bytes")
    segments = ordered.mapInArrow(encode, "part int, segment int, n_ids bigint, doc_ids array<bigint>, data binary")
    segments.write.mode("errorifexists").parquet(path)


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """(part, segment, first): how many ids the whole collection holds before each segment."""
    sizes = spark.read.parquet(path).select("part", "segment", "n_ids")
    upto = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(Window.orderBy("part").rowsBetween(*upto)), F.lit(0)).alias("part_first"))
    inside = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment").rowsBetween(*upto)), F.lit(0))
    return sizes.withColumn("inside", inside).join(parts, "part").select("part", "segment", (F.col("inside") + F.col("part_first")).alias("first"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: doc_id, start, n_tokens, ids_crc32 (over the ids as unsigned 32-bit numbers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, names, data in zip(*(batch.column(k).to_pylist() for k in range(4))):
                segment = Segment(data)
                ends = segment.ends()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                ids = memoryview(segment.ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * n, pa.int32()), pa.array([number] * n, pa.int32()), pa.array(names, pa.int64()),
                     pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["part", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    stored = spark.read.parquet(path).select("part", "segment", "doc_ids", "data")
    rows = stored.mapInArrow(decode, "part int, segment int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(segment_starts(spark, path), ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )
