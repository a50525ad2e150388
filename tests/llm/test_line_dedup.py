import re
from collections import defaultdict

import pytest

from cabflow.llm.line_dedup import deduplicate_lines
from tests.llm.rows import SCHEMA, by_id, documents


def expected(rows: dict) -> dict:
    holders = defaultdict(set)

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    split = {k: (text or "").split("\n") for k, (text,) in rows.items()}
    for k, lines in split.items():
        for line in lines:
            holders[key(line)].add(k)
    out = {}
    for k, lines in split.items():
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == k]
        out[k] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("filter_bits", [10, 16])
def test_matches_plain_search_even_with_a_full_filter(spark, filter_bits):
    docs = documents(spark)
    found = by_id(deduplicate_lines(docs, filter_bits=filter_bits), "text", "n_lines", "n_dropped")
    assert found == expected(by_id(docs, "text"))
    assert any(dropped for _, _, dropped in found.values())


def test_repeated_rows_and_null_ids(spark):
    line = "a line that is shared"
    rows = [(5, line), (5, line), (9, line), (None, line), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["text"]) for r in deduplicate_lines(docs, filter_bits=10).collect())
    assert found == [(0, ""), (0, line), (5, line), (5, line), (9, "")]


def test_no_rows_and_other_columns_stay(spark):
    empty = deduplicate_lines(spark.createDataFrame([], SCHEMA), filter_bits=10)
    assert empty.count() == 0
    assert dict(empty.dtypes)["n_lines"] == "bigint" and {"lang", "source", "kept"} <= set(empty.columns)
    assert not re.search("n_lines.*n_lines", " ".join(empty.columns))
