import re

from pyspark.sql import functions as F

from cabflow.llm.pii import BASE_KINDS, find_personal_data
from tests.llm.rows import SCHEMA, by_id, documents

# All addresses and numbers here are made up for the tests.
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(text):
    digits = [int(c) for c in text if c.isdigit() and c.isascii()][::-1]
    return 12 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


CHECKS = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")), "card": luhn,
          "phone": lambda m: 9 <= sum(c in "0123456789" for c in m) <= 15}


def expected(text):
    found = [(m.start(), BASE_KINDS.index(kind), kind, m.end()) for kind, p in PATTERNS.items()
             for m in re.finditer(p, text or "") if CHECKS[kind](m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def base(spans):
    return [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in BASE_KINDS]


ODD = [
    "mail a.b@c.de, x@y and é😀 é@ü.com z%w@q-r.s.t..u a@b.c%d@e.f a@b.c@d.e @x.y a@.b",
    "1.2.3.4 256.1.1.1 01.002.3.4 1.2.3.4.5.6.7.8 12.34.56 1.2.3.99999999999999999999999999",
    "4111 1111 1111 1111 4111-1111-1111-1111, 41111111111111111 4111 1111 1111 1112 5 4111  1111 0000000000000000000000 000000000000",
    "call +1 (617) 555-0100 or ++49 30 1234567-- +1 2 +123456789012345678 +1-(2).3.4.5.6.7.8.9 .",
    "4111111111111111 0 4111111111111111", "9" * 50_000, "a" * 50_000, "a." * 20_000 + "@" + "b." * 20_000 + "c", "+1" * 9_000, "1.1.1.1 " * 3_000,
]


def test_base_spans_match_the_plain_patterns(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(ODD)], "doc_id long, text string")
    docs = docs.union(documents(spark).select(F.col("doc_id") + 100, "text"))
    found = by_id(find_personal_data(docs), "spans")
    for k, (text,) in by_id(docs, "text").items():
        assert base(found[k][0]) == expected(text), (text or "")[:80]


def test_checksums_and_context_settle_the_rest(spark):
    rows = [(1, "IBAN DE89 3704 0044 0532 0130 00."), (2, "Bank DE88 3704 0044 0532 0130 00"), (3, "my ssn is 078-05-1120"), (4, "part 078-05-1120"),
            (5, "call 617 555 0100 today"), (6, "order 617 555 0100"), (7, None), (7, None)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in found}
    assert kinds == {1: ["iban"], 2: [], 3: ["id_number"], 4: [], 5: ["national_phone"], 6: [], 7: []}
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_context_reaches_past_other_matches(spark):
    # Made-up numbers.
    numbers = "SSN 078-05-1120, 219-09-9999"
    rows = [(1, numbers), (2, "é😀" * 120 + numbers), (3, "call 617 555 0100, 617 555 0101"), (4, "ssn" + " " * 38 + "078-05-1120"), (5, "ssn" + " " * 37 + "078-05-1120"),
            (6, "078-05-1120" + " " * 37 + "ssn"), (7, "078-05-1120" + " " * 38 + "ssn")]
    found = by_id(find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")), "spans")
    assert {k: len(spans) for k, (spans,) in found.items()} == {1: 2, 2: 2, 3: 2, 4: 0, 5: 1, 6: 1, 7: 0}
