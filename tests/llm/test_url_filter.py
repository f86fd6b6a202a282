import re

from pitlane.llm.url_filter import RULES, judge_urls

URLS = [
    None, "", "example.org/es/", "https://example.org/es/a?b", "HTTPS://News.Example.ORG/en/12#x", "http://a.org", "http://org/",
    "http://norg/", "ftp://shop.com/fr/x", "http://shop.com/de/", "http://shop.com/it/", "http://x.net?y=http://a.org/", "a://b://c.org/\nnext",
    "http://É.com/de/ü", "http://shop.com/it/",
]


def expected(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for verdict, rule in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules_decide_and_the_classifier_judges_the_rest(spark):
    df = spark.createDataFrame([(k, u, "old", "x") for k, u in enumerate(URLS)], "page_id int, url string, verdict string, host string")
    rows = {r.page_id: r for r in judge_urls(df).collect()}
    assert len(rows) == len(URLS)
    for k, url in enumerate(URLS):
        host, path, rule, verdict = expected(url)
        assert (rows[k].host, rows[k].path, rows[k].rule) == (host, path, rule), url
        assert rows[k].verdict == verdict if verdict else rows[k].verdict in ("allow", "block")


def test_learns_what_labelled_urls_have_in_common(spark):
    made = [(f"http://{('casino', 'library')[k % 2]}{k}.net/{('win', 'read')[k % 2]}/{k}", 1 - k % 2) for k in range(200)]
    labelled = spark.createDataFrame(made, "url string, blocked int")
    new = spark.createDataFrame([("http://casino999.net/win/1",), ("http://library999.net/read/1",)], "url string")
    assert [r.verdict for r in judge_urls(new, labelled=labelled).orderBy("url").collect()] == ["block", "allow"]


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id int, url string")).collect() == []
