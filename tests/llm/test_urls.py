"""URL rules against a plain search, and templates learned from them."""

import pytest

from workledger.llm import urls

# All addresses and rules here are made up for the tests.
RULES = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://WWW.Shop.com/en/1?q=/x", "www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
    ("http://m.shop.com/en/", "m.shop.com", "/en/", "shop.com/en/", "block"),
    ("http://shop.com/EN/", "shop.com", "/EN/", "com/", "allow"),
    ("http://myshop.com/en/#a", "myshop.com", "/en/", "com/", "allow"),
    ("http://shop.com?x=/en/", "shop.com", "", None, "allow"),
    ("x://a.org/b://c", "a.org", "/b://c", None, "allow"),
    ("com/en/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("http://É.com\n/en", "É.com\n", "/en", None, "allow")])
def test_longest_rule_decides(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x", 3)], "page_id long, url string, template string, salt int")
    got = urls.judge_urls(pages, RULES).collect()
    assert [tuple(r) for r in got] == [(1, host, path, rule, verdict, None)]


def test_templates_reject_unlabelled_pages(spark):
    rules = [("forum.org", f"/user/{name}/", "block") for name in "abcdefghijklmnopqrstuvwxyz"]
    rules += [("forum.org", "/news/", "allow")]
    users = [f"{a}{b}" for a in ["", "x", "y"] for b in "abcdefghijklmnopqrstuvwxyz"]
    paths = [f"/user/{u}/offer/{i}" for u in users for i in range(6)]
    paths += [f"/news/{i}" for i in range(200)] + [f"/help/{i}/{i}" for i in range(90)] + ["/" + "a/" * 3000, "", "/user"]
    pages = spark.createDataFrame(
        [(i, f"https://forum.org{p}") for i, p in enumerate(paths * 2)]
        + [(-i, f"https://other.org/user/x{i}/offer/1") for i in range(1, 300)] + [(None, None)], "page_id long, url string")
    got = urls.judge_urls(pages.repartition(4), rules).collect()
    assert len(got) == 2 * len(paths) + 300
    blocked = {(r.path, r.rule is None) for r in got if r.verdict == "block"}
    assert blocked == {(p, len(p.split("/")[2]) == 2) for p in paths if p.startswith("/user/")}
    assert {r.template for r in got} == {None, "/user/*/offer/#"}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(pages, RULES).count() == 0


def test_similar_branches_merge(spark):
    rows = [("a.org", f"/{lang}/#", int(lang == "es") * 50, 0, int(lang != "es") * 50) for lang in ("en", "fr", "es")]
    rows += [("a.org", f"/{i}x", 0, 0, 1) for i in range(9)]
    shapes = spark.createDataFrame(rows, "host string, shape string, blocked long, allowed long, unlabelled long")
    merged = {r["shape"]: r["template"] for r in urls.path_templates(shapes).collect()}
    assert merged["/es/#"] == "/es/#"
    assert merged["/1x"] == "/*"
