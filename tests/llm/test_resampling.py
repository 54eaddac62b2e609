"""Importance resampling against plain Python, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from adtally.llm import resampling


def _features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def _bucket(feature, buckets):
    return zlib.crc32(feature.encode()) % buckets


def _texts():
    rng = random.Random(11)
    words = ["Straße", "a1", "b" * 40, "c" * 63, "d" * 64, "e" * 65, "漢字" * 50, "x", "yy", "zzz", "Q" * 1000, "0"]
    yield from ("", None, " .,;:! ", "one", "One-TWO", "a" * 5000)
    for _ in range(60):
        yield "".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "-", ". ", "`{"]) for _ in range(rng.randint(1, 60)))


def test_spans_of_any_length_have_their_crc():
    rng = np.random.default_rng(1)
    for size in [1, 2, 63, 64, 65, 127, 128, 129, 1000]:
        span = rng.integers(0, 256, size, dtype="u1")
        assert resampling.crc_by_blocks(span) == zlib.crc32(span.tobytes())


def test_scores_and_ranks_equal_a_plain_computation(spark):
    texts = list(enumerate(_texts()))
    rows = [(i, t, "w", 0) for i, t in texts]
    docs = spark.createDataFrame([*rows, rows[20], (None, rows[21][1], "w", 0)], "doc_id bigint, text string, weight string, rank int")
    target = spark.createDataFrame([("Straße a1 x",), ("x yy zzz",), (None,)], "text string")
    buckets, percent, least = 500, 30, 20
    ours, theirs = Counter(), Counter()
    for row in docs.collect():
        ours.update(_bucket(f, buckets) for f in _features(row.text)[1])
    for row in target.collect():
        theirs.update(_bucket(f, buckets) for f in _features(row.text)[1])
    top, bottom = sum(ours.values()) + buckets, sum(theirs.values()) + buckets
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * top / ((ours[b] + 1) * bottom))) for b in range(buckets)]
    expected = []
    for row in docs.collect():
        words, features = _features(row.text)
        weight = sum(gain[_bucket(f, buckets)] for f in features)
        name = "" if row.doc_id is None else row.doc_id
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append([row.doc_id, len(words), len(features), weight, weight + noise, None])
    able = sorted((r for r in expected if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = rank
    found = resampling.resample_to_target(docs, target, percent, least, buckets)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    none = docs.limit(0)
    assert resampling.resample_to_target(none, docs).count() == 0
    assert resampling.resample_to_target(docs, none).first()["rank"] is None
