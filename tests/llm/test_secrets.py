import hashlib

from cabflow.llm.secrets import find_candidates, scan_secrets, train_filter
from tests.llm.rows import SCHEMA


def digest(k):
    return hashlib.sha1(str(k).encode()).hexdigest()


def made_up(k: int, secret: bool) -> str:
    """A text with a made-up key, or a harmless string of the same shape."""
    if secret:
        return f'the token = "{digest(k)}" here' if k % 2 else f"api_key {digest(k).upper()[:20]}xY"
    return f"commit {digest(k)} merged" if k % 2 else f"see /news/article-page-{k:06}/index for more"


def test_held_out_findings_are_told_apart(spark):
    def findings(keys):
        rows = [(2 * k + secret, made_up(k, secret), "src") for k in keys for secret in (0, 1)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string")
    train = find_candidates(findings(range(150)))
    model = train_filter(train.withColumn("secret", train["id"] % 2 == 1), trees=10)
    found = scan_secrets(findings(range(1000, 1100)), model).collect()
    assert len(found) == 200
    assert sum(r["secret"] == (r["doc_id"] % 2 == 1) for r in found) >= 196
    assert scan_secrets(spark.createDataFrame([], SCHEMA), model).count() == 0
    odd = spark.createDataFrame([(1, None, None), (None, "é " + digest(1), None), (2, "a" * 60_000, "s"), (3, "", "s")], "doc_id long, text string, source string")
    assert [(r["doc_id"], r["start"], r["end"]) for r in scan_secrets(odd, model).collect()] == [(None, 2, 42)]
