"""The text jobs against plain computations, over small made-up rows with odd cases among them."""

import hashlib
import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.llm import (
    components, exact_dedup, line_dedup, mixing, packing, ppm, quality, queries, simhash, suffix_dedup, token_files, url_filter,
)
from adtally.llm.tokens import WordEncoder, tokenizer_path

SCHEMA = "doc_id bigint, text string, source string, digest string, copy string, removed string"
needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _prose(rng, n):
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) + rng.choice(["", "", ".", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, periodic, empty, null and non-ASCII texts."""
    rng = random.Random(4)
    passage = _prose(rng, 60)
    rows = [_prose(rng, rng.randint(1, 400)) for _ in range(30)]
    rows += [f"{_prose(rng, 20)} {passage} {_prose(rng, 20)}" for _ in range(4)]
    rows += [rows[3], rows[3], rows[5] + " end", "ab" * 300, "x" * 500, "", None, "Größe É ß 漢字 " * 40, "Short one."]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "big" if i % 3 else None, "d", "c", "r") for i, t in texts], SCHEMA)


def _bytes(texts):
    return {i: (t or "").encode() for i, t in texts}


def test_exact_duplicates_across_batches(spark, docs, texts):
    index = exact_dedup.DigestIndex(spark, tempfile.mkdtemp(prefix="digests-") + "/index", 4)
    owner, size = {}, Counter()
    for i, t in _bytes(texts).items():
        owner[t], size[t] = i, size[t] + 1
    expected = {i: (owner[t], size[t], owner[t] == i, hashlib.sha256(t).hexdigest()) for i, t in _bytes(texts).items()}
    for _ in range(2):
        rows = exact_dedup.duplicate_report(docs, index).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == expected
    kept = exact_dedup.drop_duplicates(docs.unionByName(docs), index)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(owner.values())
    later = docs.withColumn("doc_id", F.col("doc_id") + 1000)
    assert exact_dedup.drop_duplicates(later, index).count() == 0
    assert exact_dedup.duplicate_report(docs.limit(0), index).count() == 0


def test_an_append_writes_one_file_per_bucket(spark):
    path = tempfile.mkdtemp(prefix="digests-") + "/index"
    index = exact_dedup.DigestIndex(spark, path, 8)
    ids = spark.range(20_000).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"), F.col("id").alias("owner"))
    index.append(ids.repartition(50))
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 8


def test_later_batches_meet_stored_digests(spark, docs, texts, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    added, append = [], exact_dedup.DigestIndex.append

    def counted(index, entries):
        added.append(entries.count())
        append(index, entries)

    monkeypatch.setattr(exact_dedup.DigestIndex, "append", counted)
    rows = queries.duplicate_texts(spark, str(tmp_path)).collect()
    owner = {t: i for i, t in _bytes(texts).items()}
    assert {r.doc_id: r.keep_id for r in rows} == {i: owner[t] for i, t in _bytes(texts).items()}
    assert sum(added) == len(owner) and sum(n > 0 for n in added) > 1


def test_repeated_spans_match_brute_force(docs, texts):
    span, seen, expected = suffix_dedup.SPAN, Counter(), {}
    for t in _bytes(texts).values():
        seen.update(t[p : p + span] for p in range(len(t) - span + 1))
    for i, t in _bytes(texts).items():
        cut = bytearray(len(t))
        for p in range(len(t) - span + 1):
            if seen[t[p : p + span]] > 1:
                cut[p : p + span] = b"\1" * span
        expected[i] = bytes(b for b, c in zip(t, cut) if not c)
    rows = suffix_dedup.remove_repeated_spans(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    assert all(r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept) for r in rows)


def test_repeated_windows_are_looked_for_in_the_named_runs_only():
    text = _prose(random.Random(8), 300).encode()
    (_, piece), = suffix_dedup.pieces(text)
    windows, none = np.sort(piece.digests(np.arange(piece.windows))), np.array([], dtype="i8")
    middle = len(piece.runs) // 2
    start = int(piece.first[middle])
    found = suffix_dedup.repeated_spans(text, none, piece.runs[middle : middle + 1], windows)
    assert found.tolist() == [[start, start + int(piece.count[middle]) + suffix_dedup.SPAN - 1]]
    assert not len(suffix_dedup.repeated_spans(text, none, none, windows))


def test_ranges_follow_the_global_order():
    rng = np.random.default_rng(6)
    heads = rng.choice(np.array([0, 5, 1 << 62, (1 << 63) + 9, (1 << 64) - 1], dtype="u8"), 2000, p=[0.1, 0.6, 0.1, 0.1, 0.1])
    digests = rng.integers(0, 1 << 63, 2000).astype("u8") * np.uint64(2)
    cuts = np.sort(suffix_dedup._signed(heads))[::100][1:]
    order = np.lexsort((digests, heads))
    found = suffix_dedup.range_of(heads, digests, cuts)[order]
    assert (np.diff(found) >= 0).all() and np.bincount(found).max() < 400


def test_texts_of_several_pieces_lose_what_they_share(spark):
    rng = random.Random(12)
    body = "".join(rng.choices("abcdefgh ", k=suffix_dedup.PIECE + 5000))
    rows = [(1, "x" + body[-8000:] + "y"), (2, body), (3, body[:150])]
    found = {r.doc_id: r for r in suffix_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert bytes(found[1].kept) == b"xy" and bytes(found[2].kept).decode() == body[:-8000] and found[3].removed == []
    assert suffix_dedup.remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_merge_runs_sorts_and_reports_shared_prefixes():
    rng = np.random.default_rng(2)
    runs = [suffix_dedup.distinct_suffixes(*rng.integers(0, 3, (2, n)).astype("u8"))[0] for n in (0, 1, 5, 9, 4)]
    coded = [suffix_dedup.front_code(r) for r in runs if len(r)]
    merged = [(s, n) for _, s, n in suffix_dedup.merge_runs([suffix_dedup.read_run(list(a), b) for a, b in coded])]
    assert [s for s, _ in merged] == sorted(bytes(r) for run in runs for r in run)
    for (a, _), (b, n) in zip(merged, merged[1:]):
        assert n == len(os.path.commonprefix([a, b]))


def test_lines_keep_their_first_occurrence(spark, docs, texts):
    rows = spark.createDataFrame([(2, "Keep me.\nOne two three four five."), (1, "one  two three FOUR five. Yes"), (3, None)], "doc_id long, text string")
    out = {r.doc_id: (r.text, [tuple(s) for s in r.removed]) for r in line_dedup.remove_repeated_units(rows).collect()}
    assert out == {1: ("one  two three FOUR five. Yes", []), 2: ("Keep me.\n", [(9, 33)]), 3: (None, [])}
    assert line_dedup.remove_repeated_units(docs).count() == len(texts)


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    """Made-up texts: short whole lines, Chinese and Thai lines, and a short sentence inside a shared passage."""
    passage = "The parcel left on Monday. Why? Nobody at the depot knew."
    first = f"Yes.\n版权所有\nสงวนลิขสิทธิ์\n***\nWell. {passage} So."
    second = f"Yes.\r\n版权所有\nสงวนลิขสิทธิ์\n***\nAnd yet: no. {passage} Why? Ah."
    rows = spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")
    out = {r.doc_id: (r.text, r.removed) for r in line_dedup.remove_repeated_units(rows).collect()}
    assert out[1] == (first, [])
    assert out[2][0] == "\r\n\n\n***\nAnd yet: no. Why? Ah."
    assert all(a.end <= b.start for a, b in zip(out[2][1], out[2][1][1:]))


def test_near_groups_match_all_pairs(docs, texts):
    prints = {i: simhash.fingerprint(t) & (1 << 64) - 1 for i, t in _bytes(texts).items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    rows = simhash.near_duplicate_report(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    kept = simhash.drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_near_pairs_find_every_close_pair(spark):
    rng = random.Random(8)
    near = {0} | {sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(150)}
    signed = {v - (1 << 64) if v >> 63 else v: v for v in near}
    found = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).distinct().collect()
    expected = {(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 3}
    assert {tuple(r) for r in found} == expected


def test_join_keys_of_fingerprints_are_never_broadcast(spark, capsys):
    # Few fingerprints by Spark's estimate, but dozens of keys for each.
    simhash.near_pairs(spark.range(10).select(F.col("id").alias("fingerprint")).localCheckpoint()).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_of_documents_are_never_broadcast(docs, capsys):
    edges = docs.select((F.col("doc_id") + 1).alias("high"), F.col("doc_id").alias("low"))
    for joined in (components._contract(edges), simhash.near_duplicate_report(docs), simhash.drop_near_duplicates(docs)):
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_probabilities_add_up(docs):
    train = [b"the cat sat on the mat", b"the dog sat on the log"]
    pairs, _ = ppm.pair_keys(train)
    keys, counts = ppm._count(pairs)
    context = keys[0] >> 8 << 8
    asked = np.union1d(keys, context | np.arange(256))
    n = np.array([dict(zip(keys.tolist(), counts.tolist())).get(k, 0) for k in asked.tolist()])
    short = ppm._count(ppm.pair_keys(train, ppm.SHARED_ORDER)[0])
    score = ppm.pair_scores(asked, n, short)
    assert (10.0 ** score[(asked >> 8 << 8) == context]).sum() == pytest.approx(1.0)
    assert ppm.score_texts(docs, F.lit(False)).count() == docs.count()


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="TEST_DATA_DIR is not set")
def test_held_out_texts_score_above_the_word_model(spark):
    documents = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet")
    scored = ppm.score_texts(documents, F.col("doc_id") % 7 == 2).filter("held_out")
    total = scored.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.score > total.base


def test_quality_rules(spark, docs, texts):
    assert quality.text_statistics(b"a b c a b c d\n\nx #|\nx #|") == (11, 13, 4, 1, 6)
    assert quality.text_statistics("é ü".encode()) == (2, 2, 0, 0, 0)
    rng = np.random.default_rng(0)
    good = np.column_stack([np.full(400, 200), rng.integers(900, 1100, 400), rng.integers(0, 4, 400), np.zeros(400), rng.integers(0, 9, 400)]).astype(int)
    bad = good[:60] + [0, 400, 300, 0, 0]
    model = quality.calibrate(np.concatenate([good, bad]), np.arange(460) < 400)
    assert model.reject(good).mean() < 0.02 and model.reject(bad).mean() > 0.9
    for n in (1, 2, 5, 19):
        few = quality.calibrate(np.concatenate([good[:n], bad]), np.arange(n + 60) < n)
        assert few.forest is not None and few.reject(good).mean() < 1
    assert quality.calibrate(bad, np.zeros(60, dtype=bool)).forest is None
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    assert quality.judge_quality(docs, model).count() == len(texts)
    assert quality.keep_good(docs, model).columns == docs.columns


def test_mixing_meets_rates(spark, docs):
    steps = mixing.poisson_thresholds(1.7)
    draws = np.searchsorted(steps, np.random.default_rng(3).random(200_000), side="right")
    assert draws.mean() == pytest.approx(1.7, rel=0.02) and draws.var() == pytest.approx(1.7, rel=0.03)
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("four").alias("text"), F.when(F.col("id") % 4 > 0, "big").alias("source"))
    mixed = mixing.mix_sources(rows, {"big": 0.5, "absent": 0.0})
    shares = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert shares["big"] == pytest.approx(10_000, rel=0.05) and shares[None] == pytest.approx(10_000, rel=0.05)
    assert mixing.mix_sources(docs, {"big": 0.3}).columns == [*docs.columns, "_copy"]
    assert mixing.mix_sources(rows, {"absent": 0.4}).count() == pytest.approx(20_000, rel=0.03)


def test_a_tiny_source_may_fill_half_of_the_mix(spark):
    rows = spark.range(8001).select(F.col("id").alias("doc_id"), F.lit("four").alias("text"), F.when(F.col("id") == 0, "tiny").alias("source"))
    rates = mixing.repetition_rates(rows, {"tiny": 0.5})
    assert rates["tiny"] > mixing.RATE_AT_ONCE
    shares = {r.source: r["count"] for r in mixing.mix_sources(rows, {"tiny": 0.5}).groupBy("source").count().collect()}
    assert shares["tiny"] == pytest.approx(4000, rel=0.1) and shares[None] == pytest.approx(4000, rel=0.1)


def test_url_rules(spark):
    urls = ["http://A.b.NET/x?y", "x://example.net/en/1", "x://example.net/e", "x://net", "x://badexample.com/de/", "x://q.example.com/de/", "no", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert rows[0] == ("a.b.net", "/x", "net/", "block") and rows[1][2:] == ("example.net/en/", "allow")
    assert [rows[i][2] for i in (2, 3, 4, 5)] == ["net/", None, None, "example.com/de/"]
    assert rows[6] == rows[7] == ("", "", None, "allow")


@needs_vocabulary
def test_words_encode_like_whole_texts():
    from tokenizers import Tokenizer

    # Made-up words with punctuation, digits, accents and combining marks at their ends.
    text = "stem stem. stem,*** It's (a) don't. x2!! 3... Größe### é́!! e\u0301?? 漢字。 漢字.. --- a.b.c; 'll ll'' i\u0307.. İ! \u0301!"
    coder, whole = WordEncoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    texts = [text, "", *text.split()] * 2
    ids = [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode([t.encode() for t in texts])]
    assert ids == [whole.encode(t, add_special_tokens=False).ids for t in texts]


@needs_vocabulary
def test_packing_and_token_files_agree_with_the_tokenizer(spark, docs, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path())
    ids = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    pieces = packing.pack_documents(docs, tokenizer_path(), capacity=128).collect()
    found, sequences = {i: [] for i in ids}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(found[p.doc_id])
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == ids
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0 and sum(parts[-1]) <= 128
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 128) + 1
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(docs, path, tokenizer_path(), segment_ids=3000)
    start = 0
    for r in sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.doc_id):
        own = np.array(ids[r.doc_id], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_segment_boundaries_one_by_one():
    sizes = np.random.default_rng(5).integers(0, 90, 2000)
    ends = np.cumsum(sizes)
    ids = np.arange(ends[-1]) % 70_000
    segment = token_files.Segment(token_files.pack_segment(ends, ids))
    assert (segment.ends() == ends).all() and all(segment.end(i) == ends[i] for i in range(0, 2000, 7))
    assert (segment.document(300) == ids[ends[299] : ends[300]]).all()
