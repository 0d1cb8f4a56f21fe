"""URL rules against plain string code, and held-out accuracy of the character models."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from parcelflow.llm.urls import RULES, fit_urls, judge_urls


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
    path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_rules(spark):
    urls = ["http://a.example.net/en/1", "https://EXAMPLE.net/fr/?x", "x://b.net", "x://b.net/", "http://notexample.com/de/", "http://example.com/de/a#b", "ftp://É.ORG/fr/", "http://a?b://c.org/fr/", None, "", "no scheme", "http://", "http://x.com/\n/y", "http://a.com/" + "long/" * 9000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, None, "x")], "page_id long, url string, host string")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        host, path, rule = plain(urls[r.page_id] if r.page_id is not None else None)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
        assert r.verdict == rule.verdict if rule else r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0


def test_models_tell_held_out_urls_apart(spark):
    rng = random.Random(6)
    kinds = {"block": ["casino", "bet", "win", "poker"], "allow": ["news", "library", "museum", "school"]}
    make = lambda kind: f"https://{rng.choice(kinds[kind])}{rng.randrange(10**5)}.example/{rng.choice(kinds[kind])}/{rng.randrange(10**6)}"
    model = fit_urls(spark.createDataFrame([(make(k), k) for k in kinds for _ in range(400)], "url string, verdict string"))
    for kind in kinds:
        blocked = model.differences(pa.array([make(kind) for _ in range(300)])) > model.threshold
        assert np.mean(blocked == (kind == "block")) > 0.97
