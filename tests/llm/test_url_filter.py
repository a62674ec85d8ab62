from __future__ import annotations

import random
import re

from shiftwise.llm import url_filter
from tests.llm.helpers import clashing

RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
    "net/es/ok": "allow", "é.org/": "block", "com": "block",
}
URLS = [
    None, "", "no scheme", "http://", "http://EXAMPLE.com/en/x?y#z", "https://www.example.com/en/", "a://b.example.com/en",
    "http://x.net/es/ok", "http://x.net/ES/", "http://net/es/", "http://example.com?/en/", "http://xcom/", "http://É.org/",
    "http://é.org/", "http://a.com//en/", "x http://a.net/es/ http://b.com/", "http://a.com\n.net/es/", "http://..com/",
    "http://com", "http://example.com/en/" + "p" * 5000,
]


def slow_judge(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    best = None
    for rule in RULES:
        domain, _, start = rule.partition("/")
        start = "/" + start if "/" in rule else ""
        if (host == domain or host.endswith("." + domain)) and path.startswith(start):
            best = max(best or "", rule, key=len)
    return host, path, best, RULES.get(best, "allow")


def test_verdicts_equal_brute_force(spark):
    rng = random.Random(2)
    hosts = ["example.com", "www.example.com", "a.net", "net", "b.org", "com", "x.y.z.com"]
    urls = URLS + [f"http://{rng.choice(hosts)}/{rng.choice(['en', 'es', 'fr', ''])}/{i}" for i in range(300)]
    pages = clashing(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {i: slow_judge(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.filter("page_id < 0"), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.filter("rule = ''")).collect()} == {"allow"}


def test_cascade_is_exact_for_the_whole_universe(spark):
    universe = spark.range(20_000).selectExpr("concat('key ', id) AS key")
    listed = universe.filter("crc32(key) % 40 = 0")
    cascade = url_filter.Cascade(listed, universe)
    assert len(cascade.levels) > 2
    wrong = universe.filter(cascade.holds(universe.key) != (url_filter.F.expr("crc32(key) % 40 = 0")))
    assert wrong.count() == 0
