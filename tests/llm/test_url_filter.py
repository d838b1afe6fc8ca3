"""URL rules against a plain scan of all rules, also with colliding digests."""

import random

from cellwise.llm import jobs, url_filter


def judged(url: str | None, rules) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    *_, rule, verdict = max(fits, default=(None, "allow"))
    return host, path, rule, verdict


URLS = [
    None, "", "no url", "http://", "://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/1?x=/a", "https://example.com/en/#://b.net/es/",
    "https://a.www.example.com/en/", "https://badexample.com/en/", "https://example.com/EN/", "x://É.net/es/é", "https://a.net/es", "https://a.net/fr/\n/z",
    "https://a.net.:80/fr/", "https://u@example.com/en/", "ftp://a..com//", "http://a.com?q/en/", "x" * 100_000 + "://b.net/fr/" + "y" * 100_000,
]


def test_page_urls_are_judged_as_by_a_plain_scan(spark, scratch):
    rows = [(i, url, "made-up", "old", "old") for i, url in enumerate([*URLS, *URLS])]
    spark.createDataFrame(rows, "page_id long, url string, html string, host string, verdict string").write.parquet(f"{scratch}/pages.parquet")
    found = {row.page_id: tuple(row)[1:] for row in jobs.judge_page_urls(spark, scratch).collect()}
    assert found == {i: judged(url, jobs.URL_RULES) for i, url, *_ in rows}


def test_colliding_digests_and_many_rules():
    rng = random.Random(2)
    name = lambda: ".".join(rng.choice("abc") for _ in range(rng.randint(1, 4)))
    path = lambda: "".join(rng.choice(["/x", "/y", "/"]) for _ in range(rng.randint(0, 3)))
    rules = list({(host, way): (rng.choice(url_filter.VERDICTS), host, way) for host, way in ((name(), path()) for _ in range(150))}.values())
    digest = lambda text: len(text) % 3
    index = url_filter.RuleIndex(url_filter.RuleIndex.table(rules, digest), digest)
    hosts, paths = [name() for _ in range(500)], [path() for _ in range(500)]
    expected = [judged(f"x://{host}{way}", rules)[2:] for host, way in zip(hosts, paths)]
    assert [(rule, verdict or "allow") for rule, verdict in index.judge(hosts, paths)] == expected


def test_no_rules_and_no_rows(spark):
    urls = spark.createDataFrame([("http://a.com/",), (None,)], "url string")
    assert [tuple(row)[1:] for row in url_filter.judge_urls(urls, [], default="block").collect()] == [("a.com", "/", None, "block"), ("", "", None, "block")]
    assert url_filter.judge_urls(urls.limit(0), jobs.URL_RULES).count() == 0
