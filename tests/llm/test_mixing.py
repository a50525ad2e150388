import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cabflow.llm.mixing import highest_quotients, mix_sources, mixed_documents, share_with_limits
from tests.llm.rows import SCHEMA, by_id, documents


def test_sources_meet_their_targets(spark):
    docs = documents(spark)
    mix = mix_sources(docs, block_words=8)
    rows = mix.collect()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    assert sizes == {r["source"]: r["source_size"] for r in rows}
    order = sorted(sizes, key=lambda s: (s is None, s))
    assert [target[s] for s in order] == share_with_limits(1.5 * sum(sizes.values()), [3, 1, 2, 3], [2 * sizes[s] for s in order])
    assert all(abs(taken[s] - target[s]) <= 16 for s in sizes)
    assert by_id(mix, "taken") == by_id(mix_sources(docs.repartition(3), block_words=8), "taken")
    words = {}
    for r in mixed_documents(docs, mix).collect():
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + len(r["text"].encode().split())
    assert words == {r["doc_id"]: r["taken"] for r in rows if r["taken"]}


def test_odd_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None), (1, "", None), (1, "", None), (2, None, "a")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 4 and {r["taken"] for r in found} == {0}


def test_excess_goes_to_the_others():
    assert share_with_limits(120, [3, 1, 2], [20, 100, 100]) == [20, 100 / 3, 200 / 3]
    assert share_with_limits(500, [1, 1], [20, 30]) == [20, 30]


@given(st.lists(st.integers(0, 1000), min_size=1, max_size=12), st.integers(0, 200))
def test_seats_go_to_the_highest_quotients(votes, seats):
    won = [0] * len(votes)
    for _ in range(seats if sum(votes) else 0):
        k = max(range(len(votes)), key=lambda k: (votes[k] / (2 * won[k] + 1), -k))
        won[k] += 1
    assert highest_quotients(np.array(votes, float), seats).tolist() == won
