"""Rules that keep prose and drop junk, by how far a text's make-up is from its language's."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import with_results

# Frequent words of each language, compared in lower case.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was as be with by this are at from".split(),
    "fr": "de la le que et les des un en une du dans est pour qui il au par sur avec".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
SYMBOLS = b"#*$%&|<>"
# Classes of characters by UTF-8 byte: lower case, upper case, digits, white space,
# symbols, other ASCII and the first byte of any other character; 7 marks later bytes.
CLASS_NAMES = ("lower", "upper", "digit", "space", "symbol", "other", "non_ascii")
BYTE_CLASS = np.array([
    3 if b in b" \t\n\x0b\x0c\r" else 0 if 97 <= b < 123 else 1 if 65 <= b < 91 else 2 if 48 <= b < 58 else
    4 if b in SYMBOLS else 5 if b < 128 else 7 if b < 192 else 6 for b in range(256)], np.uint8)

RESULT = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
                    ("class_distance", pa.float64()), ("word_distance", pa.float64()), ("kept", pa.bool_())])
RESULT_TYPE = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
               "base_failed:boolean,class_distance:double,word_distance:double,kept:boolean>")


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_class_distance: float = 0.16,
                  most_word_distance: float = 0.23, least_chars: int = 200, least_words: int = 100) -> DataFrame:
    """Every row with text statistics and a verdict in ``kept``.

    A text fails outright (``base_failed``) with under 50 words, or if over half
    of its words lie in 3-word windows that occur more than once in it. Other
    texts are compared with their language: the Jensen-Shannon distance (0 to 1)
    between the text's character classes, or its frequent words, and those of all
    texts of the language. Over ``most_class_distance`` or ``most_word_distance``
    the text is dropped; short texts stray further by chance, so the limits rise by
    2 / sqrt(characters) and 1 / sqrt(words). A text with under ``least_chars`` characters in words or
    under ``least_words`` words is too short for the respective comparison, whose
    distance is then null.

    Adds ``n_words``, ``word_chars``, ``n_symbols`` (of #*$%&|<>),
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, ``base_failed``, ``class_distance``, ``word_distance`` and
    ``kept``; input columns of these names are replaced. Null text has no words.
    Texts in a language without a list of frequent words, or in none, are compared
    by character classes with each other.
    """
    references = language_references(docs, text_col, lang_col)

    def judge(text: pa.Array, lang: pa.Array) -> pa.Array:
        rows = []
        for value, language in zip(pc.fill_null(text, "").cast(pa.binary()), lang.to_pylist()):
            data = value.as_py()
            words = data.split()
            classes, common = _make_up(data, words, language)
            n_words, word_chars = len(words), int(classes.sum() - classes[3])
            repeated = _repeated_words(words)
            failed = n_words < 50 or 100 * repeated > 50 * n_words
            class_reference, word_reference = references[language if language in COMMON_WORDS else None]
            by_class = jensen_shannon(classes, class_reference) if word_chars >= least_chars else None
            by_word = jensen_shannon(common, word_reference) if n_words >= least_words and len(common) > 1 else None
            kept = not (failed or (by_class or 0) > most_class_distance + 2 / word_chars ** 0.5
                        or (by_word or 0) > most_word_distance + 1 / n_words ** 0.5)
            rows.append((n_words, word_chars, int(classes[4]), _repeated_lines(data), repeated, failed, by_class, by_word, kept))
        columns = zip(*rows) if rows else [[]] * len(RESULT)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT)], fields=list(RESULT))

    judged = docs.select(F.struct("*").alias("row"),
                         F.arrow_udf(judge, RESULT_TYPE)(F.col(text_col), F.col(lang_col).cast("string")).alias("verdict"))
    return with_results("row", judged, {f.name: F.col("verdict").getField(f.name) for f in RESULT})


def language_references(docs: DataFrame, text_col: str, lang_col: str) -> dict[str | None, tuple[np.ndarray, np.ndarray]]:
    """Mean shares of character classes and of frequent words over all texts of
    each language in ``COMMON_WORDS``, and over all others under None. Each text
    counts alike, so a few long ones don't set the reference. Shares are summed as
    millionths, in whole numbers, so reruns agree."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str | None, tuple[np.ndarray, np.ndarray]] = {}
            for text, language in zip(pc.fill_null(batch["text"], "").cast(pa.binary()), batch["lang"].to_pylist()):
                data = text.as_py()
                found = tuple(x * 1_000_000 // max(1, x.sum()) for x in _make_up(data, data.split(), language))
                old = sums.get(language)
                sums[language] = found if old is None else (old[0] + found[0], old[1] + found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.string()), *(pa.array([list(v[k]) for v in sums.values()], pa.list_(pa.int64())) for k in (0, 1))],
                ["lang", "classes", "words"])

    known = F.when(F.col(lang_col).isin(list(COMMON_WORDS)), F.col(lang_col).cast("string"))
    partial = docs.select(known.alias("lang"), F.col(text_col).alias("text")).mapInArrow(count, "lang string, classes array<long>, words array<long>")
    width = {"classes": len(CLASS_NAMES), "words": 1 + max(map(len, COMMON_WORDS.values()))}
    sums = partial.groupBy("lang").agg(*[F.sum(F.get(name, F.lit(k))).alias(f"{name}{k}") for name, n in width.items() for k in range(n)])
    found = {r["lang"]: tuple(np.array([r[f"{name}{k}"] or 0 for k in range(n)]) for name, n in width.items()) for r in sums.collect()}
    return {language: (classes, words[:1 + len(COMMON_WORDS.get(language, ()))]) for language, (classes, words) in found.items()}


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> float:
    """The Jensen-Shannon distance of two histograms, to base 2: 0 if equal, 1 if disjoint."""
    p, q = counts / max(1, counts.sum()), reference / max(1, reference.sum())
    middle = (p + q) / 2
    entropy = [float(np.sum(x[x > 0] * np.log2(x[x > 0] / middle[x > 0]))) for x in (p, q)]
    return max(0.0, sum(entropy) / 2) ** 0.5


def _make_up(data: bytes, words: list[bytes], language: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Counts of character classes, and of the language's frequent words after that of all others."""
    classes = np.bincount(BYTE_CLASS[np.frombuffer(data, np.uint8)], minlength=8)[:7]
    common = COMMON_WORDS.get(language, ())
    counts = Counter(words)
    found = [counts[w.encode()] + counts[w.capitalize().encode()] for w in common]
    return classes, np.array([len(words) - sum(found), *found])


def _repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    counts = Counter(data.split(b"\n"))
    return sum(n - 1 for line, n in counts.items() if n > 1 and line.strip())


def _repeated_words(words: list[bytes]) -> int:
    """Words in 3-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 2_000_000:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(words), bool)
    for found in (order[1:][same], order[:-1][same]):
        for k in range(3):
            covered[found + k] = True
    return int(covered.sum())
