import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, sentence

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR holds no rank file")
def test_packed_sequences_hold_their_tokens(spark):
    packed = corpus_pipeline.pack(spark, documents(spark), "").collect()
    assert packed and all(len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in packed)


def test_null_and_repeated_ids_pass_the_stages(spark):
    rng = random.Random(5)
    texts = [sentence(rng, 300) for _ in range(6)]
    ids = [None, None, 1, 1, 2, 3]
    rows = [(k, t, "en", "a", len(t), "x", "y") for k, t in zip(ids, texts)] + [(2, texts[4], "en", "a", len(texts[4]), "x", "y")] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    words = sum(len(r["text"].split()) for r in mixed)
    assert abs(words - 1.5 * 300 * len(rows)) <= 256 and {r["doc_id"] for r in mixed} == set(ids)


def test_clashing_columns_and_emptied_documents(spark):
    line = "a line that two documents hold"
    rows = [(1, line, "en", "a", 7, "first", "yes"), (2, f"\n\t{line}\n\x0b", "en", "a", 7, "second", "no"), (3, " \n", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.dtypes == docs.dtypes and {tuple(r) for r in kept.collect()} == {(1, line, "en", "a", len(line), "first", "yes"), (3, " \n", None, None, 2, None, None)}
    prose = documents(spark).where("doc_id < 100")
    for stage in (corpus_pipeline.keep_prose, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix):
        found = stage(spark, prose, "")
        assert found.dtypes == prose.dtypes and {(r["n_lines"], r["kept"]) for r in found.collect()} <= {("x", "y")}
    assert corpus_pipeline.mix(spark, prose.limit(0), "").count() == 0


@pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR holds no rank file")
def test_whole_run(spark, tmp_path):
    """Copies, near copies and repeated lines of made-up prose leave one packed copy of each."""
    rng = random.Random(8)
    english = "the of and to in is that it was for on are as with his they at be this from have or by one had not but what all were when".split()
    prose = [" ".join(w for _ in range(150) for w in (rng.choice(english), sentence(rng, 1))) for _ in range(8)]
    texts = prose + [prose[0], prose[1] + " end", "short", None, "footer that is everywhere\n" + prose[2].upper()]
    rows = [(k, t, "en", "a", len(t or ""), "x", "y") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and {r["doc_id"] for r in packed} <= set(range(8)) and all(len(r["ids"]) == r["length"] for r in packed)
