from __future__ import annotations

import re
from collections import Counter

from shiftwise.llm import host_rules
from tests.llm.helpers import ODD_TEXTS, clashing, documents, prose


def slow_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_counts_equal_brute_force(spark):
    texts = ODD_TEXTS + [
        "a b c d a b c", "a a a a", "a b a b a b c", "x | y <b> #1 $5 100% & *", "one\ntwo\none\n one\none",
        prose(4, 60) + " " + prose(4, 30), prose(5, 100) + " a b c " * 40,
    ]
    found = host_rules.quality_report(documents(spark, list(enumerate(texts))), "source").collect()
    assert {r.doc_id: tuple(r)[1:7] for r in found} == {i: slow_counts(t) for i, t in enumerate(texts)}


def test_hosts_that_mostly_fail_are_rejected_whole(spark):
    good = [prose(i, 80) for i in range(90)]
    rows = [(i, text, "good") for i, text in enumerate(good[:60])]
    rows += [(100 + i, "too short", "bad") for i in range(99)] + [(199, good[60], "bad")]
    rows += [(200, "too short", "small"), (201, good[61], None), (202, good[62], "small")]
    found = {r.doc_id: r for r in host_rules.quality_report(documents(spark, rows), "source").collect()}
    assert not found[199].base_failed and not found[199].kept
    assert found[0].kept and found[201].kept and found[202].kept
    # One failure of two says little: the rate moves towards that of all hosts.
    assert found[199].host_failure_rate > 0.9 > found[202].host_failure_rate


def test_keeps_whole_rows(spark):
    docs = clashing(documents(spark, [(1, prose(1, 80)), (2, "short"), (3, None), (1, prose(1, 80))]))
    kept = host_rules.keep_good(docs, "source")
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [1, 1]
    assert host_rules.keep_good(docs.filter("doc_id > 9"), "source").count() == 0
    assert host_rules.quality_report(docs.filter("doc_id > 9"), "source").count() == 0
