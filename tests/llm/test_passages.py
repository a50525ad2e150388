import random

import numpy as np
import pyarrow as pa
import pytest

from cabflow.llm.passages import _extended, _later_holders, drop_repeated_passages
from tests.llm.rows import SCHEMA, by_id, documents


def expected(rows: list[tuple], least: int) -> list[tuple]:
    """Text, words and removed words of each row (id, text), by looking at every stretch."""
    words = [[w for w in (text or "").translate({ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ") if w] for _, text in rows]
    first = {}
    for (key, _), own in zip(rows, words):
        for k in range(len(own) - least + 1 if key is not None else 0):
            stretch = tuple(own[k:k + least])
            first[stretch] = min(key, first.get(stretch, key))
    found = []
    for (key, _), own in zip(rows, words):
        gone = {k + j for k in range(len(own) - least + 1) for j in range(least) if key is not None and first[tuple(own[k:k + least])] < key}
        found.append((key, " ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone)))
    return found


def as_rows(df) -> list[tuple]:
    return sorted(((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in df.collect()), key=str)


@pytest.mark.parametrize("least", [1, 2, 5, 13])
def test_matches_brute_force(spark, least):
    rng = random.Random(least)
    shared = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 40))) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 20))) for _ in range(4)] + rng.choices(shared, k=rng.randint(0, 3))
        rng.shuffle(parts)
        texts.append("\n".join(parts))
    rows = [(k * 7 % 151, text) for k, text in enumerate(texts)]
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), least_words=least, filter_bits=10)
    assert as_rows(found) == sorted(expected(rows, least), key=str)


def test_made_up_documents(spark):
    docs = documents(spark)
    rows = [(k, text) for k, (text,) in by_id(docs, "text").items()]
    assert as_rows(drop_repeated_passages(docs)) == sorted(expected(rows, 13), key=str)


def test_odd_rows(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(20)))
    rows = [(None, text), (None, text), (2, text), (2, text), (2, text + " x " + text), (3, "y " + text), (4, None), (1, "z " + text[:10])]
    docs = spark.createDataFrame([(*r, "a", 5) for r in rows], "doc_id long, text string, Passages string, n_words int").repartition(4)
    found = drop_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed", "passages"]
    assert as_rows(found) == sorted(expected(rows, 13), key=str)
    assert [[tuple(p) for p in r["passages"]] for r in found.where("doc_id = 3").collect()] == [[(1, 21)]]
    named = spark.createDataFrame([("b", text), ("a", text)], "doc_id string, text string")
    assert as_rows(drop_repeated_passages(named)) == [("a", text, 20, 0), ("b", "", 20, 20)]


def test_long_shared_text_takes_a_row_for_each_anchor():
    """Two batches hold the same made-up text; all of it goes from the later document."""
    text = " ".join(random.Random(5).choices([f"w{k}" for k in range(5000)], k=4000))
    all_set = np.full(16, -1, np.int64)
    batches = [pa.RecordBatch.from_pydict({"text": [text], "id": [k], "tag": [0], "deal": [k]}) for k in (1, 2)]
    found = pa.concat_batches([rows for batch in batches for rows in _extended(batch, all_set, 10, 13, 8)]).sort_by("anchor")
    assert found.num_rows < 2 * 4000 / 3
    later = pa.concat_batches(list(_later_holders([found.slice(k, 7) for k in range(0, found.num_rows, 7)], 13)))
    covered = {k for first, last in zip(later["first"].to_pylist(), later["last"].to_pylist()) for k in range(first, last)}
    assert set(later["id"].to_pylist()) == {2} and covered == set(range(4000))
