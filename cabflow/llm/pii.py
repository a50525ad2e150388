"""Finding personal data in text: patterns propose spans, checksums confirm them,
and nearby words raise or lower their score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import context, placed_matches, text_blocks, with_results

# Each pattern finds the longest runs from left to right. Possessive repeats keep
# the time linear and the stack flat on very long runs; the look-behinds skip
# starts inside a run that has already failed.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])"
NUMBER_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
NATIONAL_PHONE = r"(?<![0-9A-Za-z+.(-])(?<![0-9)] )\(?[0-9]{3,5}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9A-Za-z-])(?! ?[0-9])"

BASE_KINDS = ("email", "ip", "card", "phone")
# Words that speak for a kind when they stand before or after a span.
CONTEXT = {
    "iban": "iban|account|bank|konto|compte|cuenta",
    "id_number": "ssn|social security|tax id|id number|identity|sozialversicherung|seguridad social|numéro fiscal",
    "national_phone": "phone|call|tel|mobile|fax|telefon|téléphone|teléfono|contact",
}
AGAINST = "order|invoice|version|page|isbn|serial|part no|bestellung|commande|pedido"


def find_personal_data(docs: DataFrame, text_col: str = "text", least_score: float = 0.6) -> DataFrame:
    """Every row with the personal data in its text.

    Email addresses, IP addresses, payment cards (confirmed by Luhn's checksum)
    and international phone numbers are always reported. Bank accounts (IBAN,
    confirmed modulo 97), national phone numbers and identity numbers start from a
    score of their own that words within 40 characters raise or lower; they are
    reported from ``least_score`` on.

    Adds ``spans``, an array of (kind, start, end, score) ordered by start, then
    kind; places are in code points, the end is excluded. An input column of that
    name is replaced. Null and empty text have no spans. Repeated rows are
    searched like any others.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digits = F.col("text").rlike("[0-9]")
    patterns = {"email": (EMAIL, F.col("text").contains("@")), "ip": (IP, digits), "card": (CARD, digits), "phone": (PHONE, F.col("text").contains("+")),
                "iban": (IBAN, digits), "id_number": (NUMBER_ID, digits), "national_phone": (NATIONAL_PHONE, digits)}
    rows = rows.withColumns({f"{kind}_found": F.when(likely, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
                             for kind, (pattern, likely) in patterns.items()})
    rows = rows.withColumns({f"{kind}_gaps": F.when(F.size(f"{kind}_found") > 0, F.split("text", pattern))
                             for kind, (pattern, _) in patterns.items()})
    rows = rows.withColumns({f"{kind}_spans": placed_matches(f"{kind}_found", f"{kind}_gaps") for kind in patterns})
    rows = rows.withColumn("blocks", F.when(F.greatest(*[F.size(f"{kind}_found") for kind in CONTEXT]) > 0, text_blocks("text")))
    checked = {
        "email": F.col("email_spans"), "ip": F.filter("ip_spans", lambda s: _is_address(s["found"])),
        "card": F.filter("card_spans", lambda s: _passes_luhn(_only_digits(s["found"]))),
        "phone": F.filter("phone_spans", lambda s: F.length(_only_digits(s["found"])).between(9, 15)),
        "iban": F.filter("iban_spans", lambda s: _passes_mod_97(F.replace(s["found"], F.lit(" "), F.lit("")))),
        "id_number": F.col("id_number_spans"), "national_phone": F.filter("national_phone_spans", lambda s: F.length(_only_digits(s["found"])).between(9, 11)),
    }
    start_score = {"email": 1.0, "ip": 1.0, "card": 1.0, "phone": 1.0, "iban": 0.7, "id_number": 0.3, "national_phone": 0.3}
    rows = rows.withColumns({f"{kind}_spans": spans for kind, spans in checked.items()})
    scored = [_scored(kind, order, start_score[kind]) for order, kind in enumerate(patterns)]
    spans = F.filter(F.array_sort(F.concat(*scored)), lambda s: s["score"] >= least_score)
    return with_results("row", rows, {"spans": F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))})


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _scored(kind: str, order: int, start: float) -> Column:
    """The spans of a kind with their scores; none if there are none."""
    scored = F.transform(f"{kind}_spans", lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), _score(kind, s, start).alias("score")))
    return F.coalesce(scored, F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _score(kind: str, span: Column, start: float) -> Column:
    if kind not in CONTEXT:
        return F.lit(start)
    near = F.lower(F.concat_ws(" ", *context("blocks", span)))
    return (F.lit(start) + F.when(near.rlike(CONTEXT[kind]), 0.4).otherwise(0.0) - F.when(near.rlike(AGAINST), 0.2).otherwise(0.0)).cast("double")


def _only_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_address(text: Column) -> Column:
    return F.forall(F.split(text, "[.]"), lambda part: part.cast("double") <= 255)


def _passes_luhn(digits: Column) -> Column:
    """Luhn's checksum: every second digit from the right, but for the last, counts double, less 9 if over 9."""
    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, x: a + x) % 10 == 0


def _passes_mod_97(account: Column) -> Column:
    """The check of ISO 13616: the first four characters go last, letters count from 10, the rest modulo 97 is 1."""
    moved = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1
