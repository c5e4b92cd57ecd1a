"""Url rules against a plain scan of all rules; licences in many spellings."""

from __future__ import annotations

import random
import re

from stockflow.llm.licences import TEXTS, find_licences
from stockflow.llm.urls import COMMON_RULES, HostWord, UrlRule, judge_urls


def test_longest_rule_decides(spark):
    rules = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"),
             UrlRule("block", "example.com/de/"), UrlRule("allow", "org/fr/"),
             UrlRule("block", "b*d.org/x*z/"), *COMMON_RULES]
    cases = {
        "http://a.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.example.com/de/#top": ("x.example.com", "/de/", "example.com/de/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://x.org/fr/ads/": ("x.org", "/fr/ads/", "org/fr/", "allow"),
        "http://q.com/a/ads/1": ("q.com", "/a/ads/1", "*/ads/", "block"),
        "http://bad.org/xyz/": ("bad.org", "/xyz/", "b*d.org/x*z/", "block"),
        "http://x.net?u=http://y.org/fr/": ("x.net", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "http://x.net/\n" + "y" * 50_000: (
            "x.net", "/\n" + "y" * 50_000, "net/", "block"),
    }
    rows = [(i, url, "old") for i, url in enumerate(cases)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_index_misses_no_rule(spark):
    rng = random.Random(8)
    label = lambda: rng.choice(["a", "ab", "b", "abc"])
    rules = [UrlRule("block", f"{rng.choice([label(), '*', label() + '.' + label()])}/"
                     + "".join(rng.choice([label(), "*"]) + rng.choice("/.") for _ in range(2))
                     + rng.choice(["", label()])) for _ in range(60)]
    urls = [f"http://{label()}.{label()}/{label()}/{label()}.{label()}/{label()}" for _ in range(300)]
    import re
    for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect():
        fits = [x.pattern for x in rules if re.match(x.regex(), r.host + r.path)]
        assert r.rule == max(fits, key=len, default=None)


def test_licences(spark):
    mit = dict(TEXTS)["MIT"]
    texts = {
        1: mit.upper().replace(",", "").replace("\n\n", "\nCopyright (c) 2020 Somebody\n\n"),
        2: "Some text.\n  released under the MIT Licence !!\nMore",
        3: "Licensed under CC BY-NC 4.0.",
        4: "It was released under the MIT License once.",
        5: None, 6: "", 7: "\n \n",
        8: "Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.\n" * 2000,
        9: "© 2021 X\nSPDX-License-Identifier: ISC",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(3, texts[3], "x")],
                                 "doc_id long, text string, licence string")
    got = {(r.doc_id, r.licence): (r.whole, len(r.lines)) for r in find_licences(docs).collect()}
    assert got == {(1, "MIT"): (True, 0), (2, "MIT"): (False, 1), (3, "CC-BY-NC-4.0"): (True, 1),
                   (8, "MIT"): (False, 2000), (8, "Apache-2.0"): (False, 2000),
                   (9, "ISC"): (True, 1)}
    assert find_licences(docs.limit(0)).count() == 0


def test_subdomains_end_before_the_path(spark):
    urls = ["https://site.org/docs/asp.net/intro", "http://a.net/x", "http://bx.org/yd.org/x/"]
    rules = [UrlRule("block", "net/"), UrlRule("block", "b*d.org/x/")]
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.url: r.rule for r in got} == dict(zip(urls, [None, "net/", None], strict=True))


def test_pages_without_a_rule_are_judged_by_their_words(spark, scratch):
    from stockflow.llm.queries import judged_pages

    cases = {"http://m.casino-win.example.com/en/4": "block", "https://free-bets.example.com/en/5": "block",
             "http://q.com/a/ads/1": "block", "http://alphabet.com/roads/1": "allow",
             "http://casino.org/fr/1": "allow", "": "allow", None: "allow"}
    spark.createDataFrame([*enumerate(cases)], "page_id long, url string").write.parquet(
        f"{scratch}/pages.parquet")
    got = judged_pages(spark, scratch).collect()
    assert [r.verdict for r in sorted(got, key=lambda r: r.page_id)] == [*cases.values()]
    assert {r.rule for r in got} == {None, "org/fr/"}


BSD = """Copyright 2021 Somebody
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def test_full_texts_with_usual_headings(spark):
    mit = dict(TEXTS)["MIT"].removeprefix("MIT License")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used\n"
             "to endorse or promote products derived from this software without specific prior written\n"
             "permission.\n\nTHIS SOFTWARE IS")
    texts = {"MIT": ["The MIT License (MIT)\n" + mit, mit],
             "BSD-2-Clause": [BSD, "BSD 2-Clause License\n\n" + BSD],
             "BSD-3-Clause": [BSD.replace("THIS SOFTWARE IS", third)]}
    docs = spark.createDataFrame([(f"{x} {i}", t) for x, found in texts.items()
                                  for i, t in enumerate(found)], "doc_id string, text string")
    got = sorted((r.doc_id, r.licence) for r in find_licences(docs).collect() if r.whole)
    assert got == sorted((f"{x} {i}", x) for x, found in texts.items() for i in range(len(found)))


def test_many_rules_equal_a_scan_of_all(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    rules = [UrlRule(rng.choice(["allow", "block"]), f"{rng.choice(words)}.org/{rng.choice(words)}/")
             for _ in range(20_000)]
    urls = [f"http://{rng.choice(['', 'a.'])}{r.pattern}{rng.choice(['', 'x', 'W1/y'])}" for r in rng.sample(rules, 150)]
    urls += [f"http://{w}.net/A/Casino/{w}" for w in words[:20]] + ["http://free-BETS.com/", "http://alphabets.com/"]
    general = [UrlRule("block", "*/casino/"), HostWord("block", "bets")]
    compiled = [(r, re.compile(r.regex(), re.DOTALL)) for r in rules]
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, general=general).collect()
    for r in got:
        fits = [x for x, expression in compiled if expression.match(r.host + r.path)]
        best = max(fits, key=lambda x: len(x.pattern), default=None)
        blocked = "/casino/" in r.url.lower() or "-bets." in r.url.lower()
        assert r.rule == (best and best.pattern)
        assert r.verdict == (best.verdict if best else "block" if blocked else "allow")
