import random
from collections import Counter

from cabflow.llm.quality import judge_quality
from tests.llm.rows import SCHEMA, by_id, documents, sentence

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def expected(text):
    text = text or ""
    space = " \t\n\x0b\x0c\r"
    words = [w for w in text.translate({ord(c): " " for c in space}).split(" ") if w]
    windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = Counter(x for x in text.split("\n") if x.strip(space))
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), sum(lines.values()) - len(lines), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_match_plain_python(spark):
    docs = documents(spark)
    judged = judge_quality(docs)
    assert by_id(judged, *COUNTS) == {k: expected(text) for k, (text,) in by_id(docs, "text").items()}
    assert all(not (r["base_failed"] and r["kept"]) for r in judged.collect())
    assert {"lang", "source", "n_chars"} <= set(judged.columns)


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(2)
    prose = [(k, "The " + " of the ".join(sentence(rng, 4) for _ in range(40)), "en") for k in range(40)]
    junk = [(100, " | ".join("####$$$" + str(rng.random()) for _ in range(200)), "en"), (101, sentence(rng, 300).upper(), "en")]
    kept = {r["doc_id"] for r in judge_quality(spark.createDataFrame(prose + junk, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(40))


def test_no_rows(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
