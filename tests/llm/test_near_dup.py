import pytest

from cabflow.llm import near_dup
from cabflow.llm.components import connected_components
from tests.llm.rows import SCHEMA, by_id, documents, sentence


def groups(nodes, links) -> dict:
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def expected(rows: dict, words: int) -> dict:
    def shingles(text):
        found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = [w for w in found.translate({ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ") if w]
        return {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    sets = {k: shingles(text) for k, (text,) in rows.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    lowest = groups(sets, links)
    return {k: (len(s), lowest[k], lowest[k] == k) for k, s in sets.items()}


@pytest.mark.parametrize("words", [4, 5])
def test_matches_brute_force(spark, words):
    docs = documents(spark)
    found = by_id(near_dup.near_duplicates(docs, words=words), "n_shingles", "component_id", "kept")
    assert found == expected(by_id(docs, "text"), words)
    assert sum(not kept for *_, kept in found.values()) > 20


def test_large_nodes_branch_and_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "NODE_LIMIT", 4)
    docs = documents(spark, seed=3)
    found = by_id(near_dup.near_duplicates(docs, words=4), "n_shingles", "component_id", "kept")
    assert found == expected(by_id(docs, "text"), 4)


def test_chain_of_near_copies_is_one_group(spark):
    import random
    words = sentence(random.Random(4), 400).split(" ")
    chain = []
    for k in range(40):
        words[k * 9:k * 9 + 3] = [f"new{k}"] * 3
        chain.append((100 - k, " ".join(words)))
    docs = spark.createDataFrame(chain, "doc_id long, text string")
    assert {c for (c,) in by_id(near_dup.near_duplicates(docs), "component_id").values()} == {61}


def test_odd_rows(spark):
    assert near_dup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, None), (None, None)]
    found = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 0), (3, 3), (3, 3), (4, 4)]


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, 101), (None, 5), (7, None), (8, 8)]
    found = by_id(connected_components(spark.createDataFrame(links, "a long, b long")), "component", key="node")
    assert found == {**{k: (1,) for k in range(2, 61)}, 101: (100,)}
