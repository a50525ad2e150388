import random

from cabflow.llm.periodic import collapse_repeats
from tests.llm.rows import SCHEMA, by_id, documents


def runs(words: list[str], least: int) -> set[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for k in range(period, len(words) + 1):
            if k == len(words) or words[k] != words[k - period]:
                if k - start >= max(least, 2 * period):
                    found.setdefault((start, k - start), period)
                start = k - period + 1
    return {(*stretch, period) for stretch, period in found.items()}


def expected(text: str | None, least: int) -> tuple:
    words = [w for w in (text or "").translate({ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ") if w]
    found = sorted(runs(words, least), key=lambda r: (r[0], r[2]))
    dropped = {k for start, length, period in found for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped), found, len(words)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(400):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 20)
            words[at:at] = (words[at:at + period] or ["é"]) * rng.randint(1, 5)
        texts.append("\n ".join(words))
    texts += ["x y " * 400, "a " * 700, " ".join(str(k % 120) for k in range(900)), None, "", " \t\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for least in (2, 12):
        rows = collapse_repeats(docs, least_words=least).collect()
        found = {r["doc_id"]: (r["text"], [tuple(x) for x in r["runs"]], r["n_words"]) for r in rows}
        short = [k for k, text in enumerate(texts) if len(text or "") < 1_000 or least == 12]
        assert {k: found[k] for k in short} == {k: expected(texts[k], least) for k in short}


def test_odd_rows(spark):
    assert collapse_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = documents(spark)
    texts, found = by_id(docs, "text"), by_id(collapse_repeats(docs), "text")
    assert found.keys() == texts.keys()
    short = {k: text for k, (text,) in texts.items() if len(text or "") < 9_000}
    assert {k: (expected(text, 12)[0],) for k, text in short.items()} == {k: found[k] for k in short}
    rows = spark.createDataFrame([(None, "a " * 20, "x"), (None, "a " * 20, "x"), (1, None, "y")], "doc_id long, text string, Runs string")
    found = collapse_repeats(rows)
    assert found.columns == ["doc_id", "text", "runs", "n_words"]
    assert sorted((r["text"], len(r["runs"])) for r in found.collect()) == [("", 0), ("a", 1), ("a", 1)]
