"""Small documents made up for the tests: copies, near copies, shared lines,
and rows with nulls, no text, odd white space or very long text."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, kept string"
SYLLABLES = "the of and ing er th on re in ti or sh bel lo mi".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    shared = [sentence(rng, 8) for _ in range(6)]
    out: list[str | None] = []
    for _ in range(60):
        lines = [sentence(rng, rng.randint(1, 12)) for _ in range(rng.randint(1, 9))]
        lines += rng.choices(shared, k=rng.randint(0, 3))
        rng.shuffle(lines)
        out.append("\n".join(lines))
    for base in out[:12]:
        words = base.split(" ")
        for changes in (0, 1, 2, 3):
            near = list(words)
            for _ in range(changes):
                near[rng.randrange(len(near))] = "changed"
            out.append(" ".join(near))
    return out + [None, "", " ", "\n\n", "one", "two  words", "Short line\nshort LINE\r\n\x1fodd\x85 spaces\xa0here", "É ß 😀 " * 30,
                  sentence(rng, 30_000), "\n".join(shared * 2), "\n".join(s.upper() + " \t" for s in shared), "a b c d", "A  B\nC D"]


def documents(spark, seed: int = 1):
    rows = [(k * 7 % 1009, text, ("en", "fr", "xx", None)[k % 4], (None, "b", "a", "é")[k % 4 if k % 3 else 1], k, "x", "y")
            for k, text in enumerate(texts(seed))]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df, *columns, key="doc_id") -> dict:
    return {r[key]: tuple(r[c] for c in columns) for r in df.collect()}
