"""The corpus pipeline over small made-up documents: what each stage keeps."""

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(4)

    def prose(n):
        return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(n))

    texts = [prose(200) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " end", "too short", None, "again and " * 100, prose(9000)]
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_works_on_what_the_last_one_kept(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns
        left[name] = sorted(r.doc_id for r in docs.collect())
    clean = [*range(40), 40, 41, 42, 46]
    assert left["quality rules"] == clean
    # Of equal texts the last stays, of near copies the first.
    assert left["exact dedup"] == [i for i in clean if i not in (0, 40)]
    assert left["near dedup"] == [i for i in clean if i not in (0, 40, 42)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_the_result_is_full_sequences_of_kept_documents(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {p.doc_id for p in pieces} <= set(range(1, 47)) - {40, 42, 43, 44, 45}
    sizes = {}
    for p in pieces:
        sizes[p.sequence_id] = sizes.get(p.sequence_id, 0) + p.length
    assert max(sizes.values()) <= 4096
    assert corpus_pipeline.run(spark, tables).count() == len(pieces)
