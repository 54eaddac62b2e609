"""Repeated lines and sentences: keep the earliest occurrence, remove the rest.

Units are the shortest runs of sentences in a line that have at least
``min_chars`` characters: one that begins and one that ends at each sentence.
A shorter line is one unit if it holds a word.  So whole lines go whatever
their length, and a short sentence inside a line goes when it is repeated
together with its neighbours.
Units are normalised (ASCII lower case, single spaces) and hashed to 128 bits;
equal digests are grouped over all documents.  The occurrence with the smallest
(document id, offset) stays, whatever its partition; every other one is cut
out, and its place in the original UTF-8 bytes is reported.  Line breaks stay.
Units overlap, so a first occurrence may lose a sentence to a unit that came
earlier still.  No sentence is lost: whatever is cut has an earlier place, and the
earliest place of a sentence is never cut.

A null text counts as empty.  A null id ranks first.  Rows that repeat both id
and text are one document and are cut alike.
"""

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import free_name, utf8
from adtally.session import stage_table

# Five words have at least nine characters; scripts without spaces need no word count.
MIN_CHARS = 9
COMMON = 1000  # the most units that are sent to every task
_ENDS = ".!?。！？｡।۔؟"
_SENTENCE = re.compile(f"[{_ENDS}]*+[^{_ENDS}]+[{_ENDS}]*|[{_ENDS}]+")


def _sentence_runs(sizes: list[int], min_chars: int) -> set[tuple[int, int]]:
    """The shortest runs [i, j) of at least ``min_chars`` that begin or end at each sentence."""
    runs, i, total = set(), 0, 0
    for j, size in enumerate(sizes, 1):
        total += size
        while total >= min_chars:
            runs.add((i, j))
            total -= sizes[i]
            i += 1
        if i:
            runs.add((i - 1, j))
    return runs


def text_units(text: str, min_chars: int = MIN_CHARS) -> list[tuple[bytes, int, int]]:
    """(digest, start, end) of the units; places count UTF-8 bytes."""
    units, at = [], 0
    for line in text.split("\n"):
        body = line.rstrip()
        found = _SENTENCE.findall(body)
        sizes = [len(" ".join(s.split())) if any(map(str.isalnum, s)) else 0 for s in found]
        # The runs of a longer line cover all of it, so they stand for the whole line as well.
        runs = _sentence_runs(sizes, min_chars) or ({(0, len(found))} if any(sizes) else ())
        places = list(accumulate((len(s.encode()) for s in found), initial=at))
        for i, j in runs:
            words = " ".join("".join(found[i:j]).split())
            units.append((xxhash.xxh3_128_digest(words.encode().lower()), places[i], places[j]))
        at += len(line.encode()) + 1
    return units


def _units(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row per unit: digest, doc_id, text_hash, start, end."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                digests, starts, ends, owners = [], [], [], []
                for i, text in enumerate(part.column(2).to_pylist()):
                    for digest, start, end in text_units(text.decode(), min_chars):
                        digests.append(digest), starts.append(start), ends.append(end), owners.append(i)
                own = pa.array(owners, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), part.column(0).take(own), part.column(1).take(own), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                    ["digest", "doc_id", "text_hash", "start", "end"],
                )

    return docs.mapInArrow(cut, "digest binary, doc_id bigint, text_hash bigint, start int, end int")


def _disjoint(spans: list[dict]) -> list[dict]:
    """Ascending spans with those that overlap joined into one."""
    joined = []
    for span in spans:
        if joined and span["start"] < joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], span["end"])
        else:
            joined.append(dict(span))
    return joined


def repeated_units(docs: DataFrame, min_chars: int = MIN_CHARS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document that loses units: doc_id, text_hash and removed, the disjoint spans in ascending order."""
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(utf8(text)).alias("text_hash"), utf8(text).alias("t"))
    units = stage_table(_units(keyed, min_chars), "text-units")
    place = F.struct("doc_id", "text_hash", "start")
    firsts = units.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    firsts = stage_table(firsts, "repeated-units")
    # At most COMMON units can hold more than their share of all places; they are matched where they lie, the others are shuffled.
    share = firsts.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(firsts.filter(F.col("n") > share / COMMON).drop("n"))
    rare = units.join(common, "digest", "left_anti").join(firsts.filter(F.col("n") <= share / COMMON).drop("n"), "digest")
    again = units.join(common, "digest").unionByName(rare).filter(~place.eqNullSafe(F.col("first")))
    spans = again.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("removed"))

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = pa.array(map(_disjoint, batch.column(2).to_pylist()), batch.schema.field(2).type)
            yield batch.set_column(2, batch.schema.field(2), removed)

    return spans.mapInArrow(join_up, "doc_id bigint, text_hash bigint, removed array<struct<start:int,end:int>>")


def remove_repeated_units(docs: DataFrame, min_chars: int = MIN_CHARS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The columns of ``docs`` with shortened texts, and ``removed``: the spans cut from the original UTF-8 bytes."""
    spans = repeated_units(docs, min_chars, text, doc_id).alias("r")
    removed = free_name(docs, "removed")
    joined = docs.alias("d").join(
        spans,
        F.col(f"d.{doc_id}").cast("long").eqNullSafe(F.col("r.doc_id"))
        & (F.xxhash64(F.coalesce(F.col(f"d.{text}"), F.lit("")).cast("binary")) == F.col("r.text_hash")),
        "left",
    ).select("d.*", F.coalesce("r.removed", F.array().cast("array<struct<start:int,end:int>>")).alias(removed))
    at = docs.columns.index(text)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if spans:
                    old, kept, last = texts[i].encode(), [], 0
                    for span in spans:
                        kept.append(old[last : span["start"]])
                        last = span["end"]
                    texts[i] = b"".join([*kept, old[last:]]).decode()
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return joined.mapInArrow(shorten, joined.schema)
