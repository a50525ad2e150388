import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm.packing import best_two_fit, pack_documents
from tests.llm.rows import SCHEMA, by_id, documents

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR holds no rank file")
def test_pieces_hold_the_tokens_and_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    docs = documents(spark)
    pieces = pack_documents(docs, RANKS, capacity=512, keep_ids=True).collect()
    joined = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        assert p["start"] == len(joined.get(p["doc_id"], [])) and p["length"] == len(p["ids"])
        assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes())
        assert p["piece"] == 0 or p["length"] == 512
        joined[p["doc_id"]] = joined.get(p["doc_id"], []) + p["ids"]
    assert joined == {k: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for k, (text,) in by_id(docs, "text").items()}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 512
    assert len(ends) <= -(-sum(ends.values()) // 512) + 1
    assert pack_documents(spark.createDataFrame([], SCHEMA), RANKS).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=120))
def test_bins_are_gapless_within_capacity(lengths):
    bins, offsets = best_two_fit(np.array(lengths, np.int64), 50)
    filled = {}
    for number, offset, length in sorted(zip(bins, offsets, lengths)):
        assert offset == filled.get(number, 0)
        filled[number] = offset + length
    assert max(filled.values(), default=0) <= 50


def test_two_items_replace_the_smallest_where_they_fit_better():
    bins, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins[0] == bins[2] == bins[3] != bins[1]
