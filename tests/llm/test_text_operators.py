"""URL rules, article text, licenses, languages, quality and benchmark leaks on small, made-up rows."""

import random

from churnlake.llm import article, language, licenses, quality, templates, url_rules


def test_url_rules_equal_a_plain_search(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("b.com", "/", "block")]
    rng = random.Random(1)
    hosts = ["example.org", "www.Example.ORG", "badexample.org", "org", "a.b.com", "b.com", "com", "example.net", "a..b.com"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/es/1?x=/fr/', '/en/12', '/en/2#a', '/fr/x', '?q=1'])}" for _ in range(300)]
    urls += [None, "", "no scheme/es/", "x://", "http://a://b.com/fr/"]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"), ranges=4)
    rows = got.collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    for row in rows:
        url = urls[row.page_id]
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fitting = [(len(h + p), h + p, v) for h, p, v in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fitting, default=(0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best[1], best[2])


def test_article_text_without_boilerplate():
    page = """<!doctype html><title>T</title><script>var a="</p>";</script><body class="has-sidebar"><nav><a href=x>Home</a></nav>
    <div class="cookie-notice"><p>We use cookies, many, many.</p></div>
    <div id=main><h1>Fish &amp; chips</h1><p>First, a long   paragraph, with&nbsp;commas, and <a href=y>one link</a>.<p>Short.
    <!-- <p>hidden</p> --><ul><li>one<li>two</ul><form><p>Your mail, please, now</form>
    <aside>See also</aside></div><div class="comments"><p>Great text, really, thanks, a lot.</p></div><footer>c</footer>"""
    assert article.main_text(page) == "Fish & chips First, a long paragraph, with commas, and one link. Short. one two"
    assert article.main_text(None) == article.main_text("") == article.main_text("<p></p>") == ""
    assert article.main_text("just text") == "just text"
    assert len(article.main_text("<article><p>" + "word, " * 200000 + "</p></article>")) == 1199999


def test_article_text_beside_the_best_element():
    long = "A sentence of the body, with some commas, that goes on for a while. " * 4
    body = f"<p>{long}</p>" * 5
    text = " ".join([long.strip()] * 5)
    links = "<div><a href=x>One more page to read</a> <a href=y>Another page to read</a></div>"
    page = f"<body><h1>Site</h1><main><h1>Headline</h1><p>The lead.</p><div>{body}</div><p>The end.</p>{links}</main><p>Imprint.</p>"
    assert article.main_text(page) == f"Headline The lead. {text} The end."
    parts = "".join(f"<section><h2>Part {i}</h2><div>{body if i else f'<p>{long}</p>'}</div></section>" for i in range(3))
    assert article.main_text(f"<body><div>{links}</div><main>{parts}</main>") == f"Part 0 {long.strip()} Part 1 {text} Part 2 {text}"


def test_article_text_inside_wrappers_and_after_open_elements():
    long = "A sentence of the body, with some commas, that goes on for a while."
    body = f"<p>{long}</p>" * 3
    text = " ".join([long] * 3)
    for start, end in (("<form id=f>", "</form>"), ("<div class='has-sidebar'>", "</div>"), ("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='sidebar'>", "</div>")):
        assert article.main_text(f"<body>{start}<div>{body}</div>{end}<div class='site-footer'>{long}</div></body>") == text
    assert article.main_text(f"<head><title>T</title><script>'<p>'</script><body><div>{body}</div>") == text
    assert article.main_text(f"<div><p class=ad>Buy<p>{long}</p>{body}</div>") == f"{long} {text}"
    assert article.main_text(f"<div>{body}<ul><li class=share>Share<ul><li>it</ul><li>{long}</ul>{body}</div>") == f"{text} {long} {text}"
    assert article.main_text(f"<div>{body}</div><div class='comments'>{body * 3}</div>") == text


def test_license_rules_and_phrases(documents):
    assert len(licenses.signature_rules()) > 200
    rows = [
        (1, "Licensed under the Apache License, Version 2.0."),
        (2, "the GNU General Public-License and a GNU Lesser General Public License v3"),
        (3, "commit license; cc  by; MIT\nLicense"),
        (4, None), (5, ""), (6, "...!"),
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(rows)).collect()}
    assert [(p.start, p.label) for p in got[1].phrases] == [(3, "apache")]
    assert [(m.start, m.label) for m in got[1].matches] == [(0, "apache")]  # one match, the longest statement
    assert [(p.start, p.label) for p in got[2].phrases] == [(1, "gpl")]
    assert {m.label for m in got[2].matches} == {"gpl", "lgpl"}
    assert [(p.start, p.label) for p in got[3].phrases] == [(2, "cc-by"), (4, "mit")]
    assert all(got[i].n_words == 0 and not got[i].phrases and not got[i].matches for i in (4, 5, 6))


def test_usual_notices_give_their_license_only():
    notices = {
        "bsd": "Copyright (c) 2020, A. Author. All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "apache": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS.',
        "bsl": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software.",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose.",
        "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "cc0": "To the extent possible under law, A. Author has waived all copyright and related or neighboring rights to this work.",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "proprietary": "Copyright A. Author. All rights reserved.",
    }
    short = {"gpl": ["GPLv3", "GNU GPL v2 or later", "GPL-licensed"], "lgpl": ["LGPL 2.1"], "agpl": ["AGPLv3"], "apache": ["Apache 2.0 license", "Apache-licensed"], "mit": ["MIT licensed"]}
    scanner = licenses.LicenseScanner()
    for label, texts in [(k, [v]) for k, v in notices.items()] + list(short.items()):
        for text in texts:
            assert {m[2] for m in scanner.scan(f"See below. {text} End.".encode())[2]} == {label}, text
    assert scanner.scan(b"The mit lice seemed apache, gpl 4 ever")[2] == []


def test_short_questions_with_other_values_are_no_leaks():
    index = templates.TemplateIndex([(1, b"What is the capital of France?"), (2, b"A train travels 60 miles in 2 hours. How many miles does it travel in 5 hours?")])
    assert index.leaks(b"He asked: What is the capital of Spain? Nobody knew.") == []
    assert [leak[0] for leak in index.leaks(b"He asked: What is the capital of France? Nobody knew.")] == [1]
    assert [(leak[0], leak[3]) for leak in index.leaks(b"A train travels 80 miles in 3 hours. How many miles does it travel in 7 hours?")] == [(2, True)]


def _invented_language(rng, syllables, words):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_language_predictions_on_held_out_texts(documents):
    rng = random.Random(2)
    kinds = {"xa": ["ka", "ru", "mi", "to"], "xb": ["schl", "ung", "ei", "ber"], "xc": ["été", "oux", "ille", "an"]}
    rows = [(i, _invented_language(rng, kinds[lang], rng.randint(5, 80)), lang) for i, lang in enumerate(list(kinds) * 100)]
    model = language.fit_language_model(documents(rows[:200]))
    odd = [(900, None), (901, ""), (902, "12 34 !?")]
    got = {r.doc_id: r for r in language.identify_languages(documents(rows[200:] + odd), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[200:]) >= 98
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and got[i].rejected for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = language.fit_language_model(documents([(1, "text", None)]))
    assert language.identify_languages(documents([(1, "text")]), empty).first().lang_pred == "und"


def test_rare_languages_are_learnt_beside_a_large_one(documents):
    rows = [(i, "ka ru mi to", "xa") for i in range(6000)] + [(6000, "schl ung ei ber", "xb")]
    assert language.fit_language_model(documents(rows), 20).languages == ["xa", "xb"]


def test_quality_scores_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = _invented_language(rng, ["ka", "ru", "mi", "to", "el"], rng.randint(20, 60)).split()
        bad = i % 4 == 0
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words).capitalize() + ".", 0 if bad else 1))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality_model(table, table.where("doc_id < 300"))
    got = {r.doc_id: r.score for r in quality.score_quality(table.where("doc_id >= 300"), model).collect()}
    assert all((got[i] >= 0.5) == bool(label) for i, _, label in rows[300:])
    nothing = quality.fit_quality_model(table, table.limit(0))
    assert [nothing.score(t) for t in (None, b"", b"x")] == [0.5] * 3


def test_benchmark_leaks_verbatim_and_with_other_values(spark, documents):
    item = "A train leaves with Alice at 40 km per hour and Bob rides behind it at 40 km until both of them reach the old bridge."
    other = item.replace("40", "75").replace("Alice", "Carol").replace("km", "miles")
    broken = item.replace("at 40 km until", "at 90 km until")
    filler = "Some words before that say nothing. "
    rows = [(1, filler + item + " More."), (2, filler + other), (3, filler), (4, None), (5, ""), (6, item[:30]), (7, filler * 3000 + item), (8, broken)]
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, "two words")], "item_id long, text string")
    got = {r.doc_id: r for r in templates.benchmark_leaks(documents(rows), benchmark).collect()}
    assert {1, 2, 7} <= set(got) <= {1, 2, 7, 8}
    assert not got[1].reparameterised and got[2].reparameterised
    assert 8 not in got or got[8].coverage < 1  # two equal speeds became different ones
    assert templates.benchmark_leaks(documents(rows), benchmark.limit(0)).count() == 0


def test_long_quotes_of_longer_benchmark_items(spark, documents):
    rng = random.Random(6)
    passage = _invented_language(rng, ["ka", "ru", "mi", "to", "el"], 400).split()
    rows = [(1, "Before. " + " ".join(passage[100:280]) + " After."), (2, " ".join(passage[100:115])), (3, " ".join(passage[::2]))]
    benchmark = spark.createDataFrame([(10, " ".join(passage))], "item_id long, text string")
    got = templates.benchmark_leaks(documents(rows), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.windows) for r in got] == [(1, 10, 173)]


def test_verbatim_leaks_of_numeric_and_short_items():
    items = ["Solve 24 = 3 * x + 9", "Calculate 17 * 23 - 4 + 9", "What is 2+2?", "Why"]
    index = templates.TemplateIndex([(i, item.encode()) for i, item in enumerate(items)])
    for i, item in enumerate(items[:3]):
        assert [(leak[0], leak[2], leak[3]) for leak in index.leaks(f"Some words before. {item} And after.".encode())] == [(i, 1.0, False)]
    assert [leak[0] for leak in index.leaks(b"Why?")] == [3]
    assert index.leaks(b"Why not solve 25 = 4 * x + 9, or calculate 18 * 23 - 4 + 9?") == []


def test_benchmark_leaks_in_any_letter_case():
    # Made-up question; capitals hide which words are names.
    item = "Señor Ibáñez y la niña Zoë Émile cuentan 12 árboles; después él planta 30 más en la peña."
    index = templates.TemplateIndex([(1, item.encode())])
    for text in (item, item.upper(), item.lower(), f"İ ẞ {item.upper()}"):
        assert [(leak[0], leak[2]) for leak in index.leaks(text.encode())] == [(1, 1.0)]
    assert index.leaks("La niña planta 30 árboles en la peña y después cuentan 12 más.".encode()) == []


def test_license_identifiers_and_other_names():
    scanner = licenses.LicenseScanner()
    tags = {
        "MIT": ["mit"], "Apache-2.0": ["apache"], "GPL-3.0-or-later": ["gpl"], "BSD-3-Clause": ["bsd"], "CC-BY-SA-4.0": ["cc-by-sa"],
        "(MIT OR Apache-2.0)": ["apache", "mit"], "GPL-2.0-only WITH Classpath-exception-2.0 OR MIT": ["gpl", "mit"],
    }
    for tag, labels in tags.items():
        spans = scanner.scan(f"// SPDX-License-Identifier: {tag}\nint x;".encode())[2]
        assert sorted({s[2] for s in spans}) == labels and max(s[3] for s in spans) == 1.0
    assert [s[2] for s in scanner.scan(b"Under the Expat License.")[2]] == ["mit"]


def test_license_spans_inside_earlier_ones_are_left_out():
    scanner = licenses.LicenseScanner()
    words, base, spans = scanner.scan(b"Released under the MIT License. " * 3000)
    assert words == 15000 and base == [(5 * i + 3, "mit") for i in range(3000)]
    assert [s[:3] for s in spans] == [(5 * i, 5 * i + 5, "mit") for i in range(3000)]
