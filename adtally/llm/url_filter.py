"""Allow and block rules for urls, looked up in a sorted array of digests.

A rule is a host and a path, written together (``example.com/de/``).  It fits
a url whose host is the rule's host or a subdomain of it and whose path starts
with the rule's path; the longest rule that fits decides.  The index file
holds the rules' 64-bit xxHash digests in ascending order and, beside them,
the full rules and their verdicts.  Executors memory-map it; each batch of
urls is probed with one vectorised binary search, and a hit counts only when
the stored rule equals the probed string, so colliding digests do no harm.

A null url, or one without ``://``, has an empty host and path, fits no rule
and gets the default verdict.  Repeated rows get repeated answers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.session import checkpoint_root

_SEED = 0


def _digest(key: bytes) -> int:
    return xxhash.xxh64_intdigest(key, _SEED)


def index_bytes(rules: dict[str, str]) -> bytes:
    """The index file: count, digests, ends of the stored rules, verdicts (1: block), rules."""
    for rule, verdict in rules.items():
        if verdict not in ("allow", "block"):
            raise ValueError(f"verdict of {rule!r} must be allow or block, got {verdict!r}")
    keys = sorted((r.encode() for r in rules), key=lambda k: (_digest(k), k))
    digests = np.array([_digest(k) for k in keys], dtype="<u8")
    ends = np.cumsum([len(k) for k in keys], dtype="<i8") if keys else np.zeros(0, "<i8")
    blocks = np.array([rules[k.decode()] == "block" for k in keys], dtype="u1")
    return np.array([len(keys)], "<i8").tobytes() + digests.tobytes() + ends.tobytes() + blocks.tobytes() + b"".join(keys)


class RuleIndex:
    """A memory-mapped index file."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype="u1", mode="r")
        n = int(data[:8].view("<i8")[0])
        self.digests = data[8 : 8 + 8 * n].view("<u8")
        self.ends = data[8 + 8 * n : 8 + 16 * n].view("<i8")
        self.blocks = data[8 + 16 * n : 8 + 17 * n]
        self.rules = data[8 + 17 * n :]

    def rule(self, i: int) -> bytes:
        return self.rules[self.ends[i - 1] if i else 0 : self.ends[i]].tobytes()

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Position of each key's rule, or -1."""
        wanted = np.array([_digest(k) for k in keys], dtype="<u8")
        at = np.searchsorted(self.digests, wanted)
        found = np.full(len(keys), -1)
        near = np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted) if len(self.digests) else ()
        for i in near:
            j = int(at[i])
            while j < len(self.digests) and self.digests[j] == wanted[i]:
                if self.rule(j) == keys[i]:
                    found[i] = j
                    break
                j += 1
        return found


def share_index(spark: SparkSession, rules: dict[str, str]) -> str:
    """Write the index once to the shared checkpoint folder and hand it to the executors; its file name."""
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    path = f"{checkpoint_root(spark)}/{name}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    out.write(bytearray(index_bytes(rules)))
    out.close()
    spark.sparkContext.addFile(path)
    return name


def judge_urls(
    pages: DataFrame, rules: dict[str, str], default: str = "allow", url: str = "url", page_id: str = "page_id"
) -> DataFrame:
    """Per page: page_id, host, path, rule (null: none fits) and verdict."""
    name = share_index(pages.sparkSession, rules)
    depths = sorted({len(r.partition("/")[1] + r.partition("/")[2]) for r in rules})
    rest = F.when(F.col(url).contains("://"), F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise(F.lit(""))
    parts = pages.select(
        F.col(page_id).alias("page_id"),
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            keys, owners = [], []
            for i, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist())):
                labels = host.split(".")
                for k in range(len(labels)) if host else ():
                    parent = ".".join(labels[k:])
                    for d in depths:
                        if d <= len(path):
                            keys.append((parent + path[:d]).encode())
                            owners.append(i)
            rule, verdict = [None] * batch.num_rows, [default] * batch.num_rows
            for i, key, j in zip(owners, keys, index.find(keys)):
                if j >= 0 and (rule[i] is None or len(key) > len(rule[i].encode())):
                    rule[i], verdict[i] = key.decode(), "block" if index.blocks[j] else "allow"
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    kind = dict(parts.dtypes)["page_id"]
    return parts.mapInArrow(probe, f"page_id {kind}, host string, path string, rule string, verdict string")
