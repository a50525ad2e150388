import numpy as np

from cabflow.llm.url_trust import Rule, judge_urls, link_ranks

SCHEMA = "page_id long, url string, html string, host int, rule string"


def test_rules_then_links_decide(spark):
    def link(*hosts):
        return " ".join(f'<a class=x href="https://{h}/p">t</a>' for h in hosts)
    rows = [
        (1, "http://Good.ORG/fr/x?q#f", link("fine.com")), (2, "https://fine.com/a", link("good.org")), (3, "https://bad.net/", link("good.org")),
        (4, "https://farm.com/a", link("bad.net", "bad.net")), (5, "https://sub.example.net/en/?x", ""), (6, "https://example.com/de/1", None),
        (7, None, "x"), (8, "no address", link("bad.net")), (9, "http://notexample.com/de/", ""), (10, "http://bad.net?x", ""), (10, "http://bad.net?x", ""),
    ]
    found = judge_urls(spark.createDataFrame([(*r, 1, "r") for r in rows], SCHEMA)).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == {
        1: ("good.org", "/fr/x", "org/fr/", "allow"), 2: ("fine.com", "/a", None, "allow"), 3: ("bad.net", "/", "net/", "block"),
        4: ("farm.com", "/a", None, "block"), 5: ("sub.example.net", "/en/", "example.net/en/", "allow"), 6: ("example.com", "/de/1", "example.com/de/", "block"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notexample.com", "/de/", None, "allow"), 10: ("bad.net", "", None, "block")}
    assert len(found) == len(rows)


def test_no_rows_and_no_seeds(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
    page = spark.createDataFrame([(1, "http://a.b/", "", 1, "")], SCHEMA)
    assert judge_urls(page, rules=(Rule("block", "zz", "/"),)).first()["verdict"] == "allow"


def test_ranks_match_the_matrix_form(spark):
    rng = np.random.default_rng(3)
    links = (rng.random((8, 8)) < 0.3) * rng.integers(1, 4, (8, 8))
    edges = [("k", str(a), str(b), int(links[a, b])) for a, b in zip(*np.nonzero(links))]
    seeds = spark.createDataFrame([("k", "0", 1), ("k", "3", 3), ("k", "5", 0)], "kind string, host string, weight long")
    ranks = link_ranks(spark.createDataFrame(edges, "kind string, source string, target string, links long"), seeds)
    start = np.zeros(8)
    start[[0, 3]] = 0.25, 0.75
    moves = links / np.maximum(1, links.sum(1, keepdims=True))
    expected = np.linalg.solve(np.eye(8) - 0.85 * moves.T, 0.15 * start)
    found = {int(r["host"]): r["rank"] for r in ranks.collect()}
    assert np.allclose([found.get(k, 0) for k in range(8)], expected, atol=1e-8)


def test_a_blocked_part_leaves_the_rest_of_its_host_alone(spark):
    rows = [(1, "https://example.com/de/1", ""), (2, "https://example.com/en/1", ""), (3, "https://a.com/", '<a href="https://example.com/de/1">x</a>'),
            (4, "https://b.com/", '<a href="https://c.com">x</a>'), (5, "https://c.com/", '<a href="https://d.net/">x</a>'), (6, "https://d.net/", "")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == {1, 4, 5, 6}
