import re

from candlewick.llm import jobs, url_rules

# Made-up addresses.
URLS = [
    None, "", "no scheme", "http://", "http://x.com", "http://x.com/", "HTTP://WWW.Example.COM/en/a?b#c", "http://example.com/en",
    "http://example.com/en/x", "http://a.b.example.com/en/?q=/es/", "https://shop.net/es/1", "https://shop.net/ES/1", "ftp://net/fr/",
    "http://com/", "http://badcom/", "http://example.com:80/en/", "http://x.com/a://b.net/es/", "http://é.net/fr/ü", "http://example.com/en/x",
]


def expected(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, verdict in rules:
        rule_host, rule_path = rule.split("/", 1)
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fits.append((len(rule), len(rule_host), verdict == "block", rule, verdict))
    best = max(fits, default=(0, 0, False, None, "allow"))
    return host, path, best[3], best[4]


def test_odd_urls(spark, folder):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    found = {r[0]: tuple(r[1:]) for r in jobs.judge_page_urls(spark, folder(pages=pages)).collect()}
    assert found == {i: expected(u, jobs.URL_RULES) for i, u in enumerate(URLS)}


def test_stored_pages(spark, small_dir):
    urls = dict(jobs.table(spark, small_dir, "pages").select("page_id", "url").collect())
    found = {r[0]: tuple(r[1:]) for r in jobs.judge_page_urls(spark, small_dir).collect()}
    assert found == {i: expected(u, jobs.URL_RULES) for i, u in urls.items()}


def test_rules_without_final_slash_ties_and_repeats(spark):
    rules = [("a.com/x", "block"), ("a.com/x", "allow"), ("a.com/xyz", "allow"), ("a.com/xyz", "allow"), ("broken", "block"), ("b.com/", None)]
    pages = spark.createDataFrame([(1, "h://a.com/xy", 0), (2, "h://a.com/xyzz", 0), (2, "h://a.com/xyzz", 0), (3, "h://b.com/", 0)], "page_id long, url string, verdict int")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"), default="unknown")
    assert sorted((r.page_id, r.rule, r.verdict) for r in found.collect() if r.rule) == [(1, "a.com/x", "block"), (2, "a.com/xyz", "allow")]
    assert [r.verdict for r in found.collect() if not r.rule] == ["unknown"]


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "h://a.com/")], "page_id long, url string")
    assert url_rules.judge_urls(pages, none).collect()[0].verdict == "allow"
    assert url_rules.judge_urls(pages.limit(0), none).count() == 0
