"""Rules, secrets, benchmark leaks, languages, licences and pages. All texts, keys and pages are made up for the test."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledger_recon.llm import html, language, licenses, quality, secrets, tiling

WORDS = re.compile("[^\x20\x09-\x0d]+")
PROSE = "The committee met on a grey morning and spoke at length about roads, schools and the price of bread in winter. "


def test_counts_equal_brute_force(docs):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["a", "bb", "c#", "d\n", "é", "\x0b"], k=rng.randrange(80))) for _ in range(40)] + [None, "", "x\nx\nx", "one"]

    def count(text):
        words = WORDS.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    got = {r.doc_id: tuple(r)[1:6] for r in quality.judged(docs(*enumerate(texts))).collect()}
    assert got == {i: count(t or "") for i, t in enumerate(texts)}


def test_rules_keep_prose_and_drop_debris(docs):
    prose = PROSE + "Nobody could say whether bridges would survive another flood, yet every speaker asked for repairs before spring; "
    prose += "farmers wanted cheaper seed, teachers warmer classrooms, and old fishermen simply longed to keep their harbour open."
    df = docs((1, prose), (2, PROSE * 9), (3, "a | b # " * 60), (4, "short text"), (5, None), (6, " ".join(map(str, range(90)))))
    kept = quality.keep_good(df)
    assert [r.doc_id for r in quality.keep_good(df).collect()] == [1] and kept.columns == df.columns
    assert {r.doc_id for r in quality.judged(df).where("kept").collect()} == {1}


def test_order_of_rules_never_changes_a_verdict(docs):
    df, rules = docs((1, PROSE * 9), (2, PROSE), (3, "# " * 99)), quality.default_rules()
    for order in (rules, rules[::-1]):
        assert df.where(quality.verdict(order).isNull()).count() == 0


def test_slow_rules_come_later(docs):
    def slow(text, w):
        return F.size(F.array_sort(F.transform(F.sequence(F.lit(1), F.lit(3000)), lambda i: F.xxhash64(i, text)))) > 0

    rules = [quality.Rule("slow", slow), quality.Rule("quick", lambda text, w: F.size(w) > 0)]
    df = docs(*((i, PROSE) for i in range(200)))
    figures = quality.measured(df, rules)
    assert figures["slow"][1] == figures["quick"][1] == 200 and figures["slow"][0] > 3 * figures["quick"][0]
    assert [r.name for r in quality.ordered(df, rules)] == ["quick", "slow"]


def test_secrets_are_found_and_redacted(docs):
    key = "AKIA" + "Q7" * 8
    rows = [
        (1, f'ü password: token: abcdefghij {key} end'),
        (2, "API_KEY = 'abcd1234' and secret=short and " + "0123456789abcdef" * 2),
        (3, "value k7Gq2ZpX9vLm4RtB8wYc1NdF here"),
        (4, None),
        (5, "id 123e4567-e89b-12d3-a456-426614174000 and 12345678901234567890"),
    ]
    got = {r.doc_id: r for r in secrets.scan(docs(*rows)).collect()}
    assert got[1].spans == f"access:30:{30 + len(key)}" and got[1].n_assign == 0
    assert (got[2].n_assign, got[2].n_hex) == (1, 1)
    assert got[3].spans == "entropy:6:30" and got[4].spans == got[5].spans == ""
    clean = {r.doc_id: r for r in secrets.redact(docs(*rows)).collect()}
    assert clean[3].text == "value [SECRET] here" and clean[3].n_chars == len(clean[3].text)
    assert clean[4].text is None and clean[5].text == rows[4][1]


def test_random_keys_of_every_alphabet_are_found(docs):
    rng = random.Random(4)
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabets = {"hex": "0123456789abcdef", "lower": lower + "0123456789", "base32": upper + "234567", "mixed": lower + upper + "0123456789"}
    cases = [(name, size) for name in alphabets for size in (20, 24, 32)]
    # Made-up keys, each with a digit.
    rows = [(n, "key " + "".join(rng.sample([*rng.choices(alphabets[name], k=size - 1), "7"], size))) for n, (name, size) in enumerate(cases) for _ in range(300)]
    found = Counter(r.doc_id for r in secrets.scan(docs(*rows)).where("spans != ''").collect())
    assert {case: found[n] / 300 for n, case in enumerate(cases) if found[n] < 0.97 * 300} == {}
    names = [(1, "see my-first-post-about-gardens-2020 and internationalisation_of_names_2")]
    assert secrets.scan(docs(*names)).first().spans == ""


def test_entropy_of_a_window(spark):
    bits = spark.range(1).select(secrets.peak_entropy(F.lit("aabb"), 4), secrets.peak_entropy(F.lit("aaaabcd"), 4)).first()
    assert [round(b, 9) for b in bits] == [1.0, 2.0]


def test_leaks_are_found_in_any_order(spark, docs):
    item = "which of these seven rivers flows north past the old copper mines before it meets the sea at dawn"
    words = item.split()
    bench = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    moved = f"{PROSE}{' '.join(words[9:])} {PROSE}{' '.join(words[:9])}"
    df = docs((1, PROSE + item.upper()), (2, moved), (3, PROSE), (4, " ".join(words[:9])), (5, None), (5, ""))
    got = {(r.doc_id, r.item_id): r.coverage for r in tiling.leaked(df, bench).collect()}
    assert got == {(1, 1): 1.0, (2, 1): 1.0}
    assert sorted(r.doc_id for r in tiling.keep_clean(df, bench).collect()) == [3, 4, 5, 5]
    assert tiling.leaked(df, bench.limit(0)).count() == 0


def test_repetitive_items_are_found(spark, docs):
    phrase, verse, between, last = "add two and take three", "row the boat down the stream once more", "seven grey geese flew over it", "then all sang until dawn came"
    bench = spark.createDataFrame([(1, " ".join([phrase] * 8)), (2, f"{verse} {between} {verse} {last}")], "item_id long, text string")
    df = docs((1, f"{PROSE}{' '.join([phrase] * 8)} {PROSE}"), (2, PROSE.join(["", f"{verse} ", f"{last} ", f"{verse} ", between])), (3, PROSE + phrase))
    assert {(r.doc_id, r.item_id, r.coverage) for r in tiling.leaked(df, bench).collect()} == {(1, 1, 1.0), (2, 2, 1.0)}


def test_short_items_are_found_as_sentences_of_their_own(spark, docs):
    items = ["What is salt?", "Yes. Why so?", "salt", "最高の山", "แม่น้ำโขง", "..."]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    df = docs((1, f"{PROSE}What is SALT? {PROSE}"), (2, f"{PROSE}\nYes! Why so?"), (3, "What is salt made of? Add salt to it."), (4, "それは。最高の山。はい"), (5, "และ แม่น้ำโขง ไหล"), (6, None))
    assert {(r.doc_id, r.item_id, r.coverage) for r in tiling.leaked(df, bench).collect()} == {(1, 0, 1.0), (2, 1, 1.0), (4, 3, 1.0), (5, 4, 1.0)}


def test_a_benchmark_in_parts_gives_the_same_leaks(spark, docs, monkeypatch):
    words = [f"{w}{n}" for n in range(30) for w in ("river", "stone", "bread")]
    bench = spark.createDataFrame([(i, " ".join(words[i * 9 : i * 9 + 9])) for i in range(10)], "item_id long, text string")
    df = docs(*((i, f"{PROSE}{' '.join(words[i * 9 : i * 9 + 9])} {PROSE}") for i in range(10)), (10, PROSE))
    monkeypatch.setattr(tiling, "BLOCK_CHARS", 300)
    assert len(list(tiling.blocks(bench, "item_id", "text", 5))) > 1
    assert {(r.doc_id, r.item_id) for r in tiling.leaked(df, bench).collect()} == {(i, i) for i in range(10)}
    assert [r.doc_id for r in tiling.keep_clean(df, bench).collect()] == [10]


def test_items_without_spaces_are_found(spark, docs):
    items = ["长江流经哪些省份，最后在哪里入海？", "日本で一番高い山の名前と高さを答えなさい。", "แม่น้ำสายใดไหลผ่านกรุงเทพมหานครลงสู่อ่าวไทย"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    around = ["前文", "この", "ประเทศไทย"]
    df = docs(*((i, f"{PROSE}{a}{t}{a} {PROSE}") for i, (a, t) in enumerate(zip(around, items))), (3, "长江是中国最长的河流，在上海入海。"), (4, "กรุงเทพมหานครมีแม่น้ำไหลผ่านหลายสาย"))
    assert {(r.doc_id, r.item_id) for r in tiling.leaked(df, bench).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert tiling.tokens("Python3で書く, x_1") == ["python3", "で", "書", "く", "x", "1"]


def test_tiles_never_overlap():
    assert tiling.tiled([1, 2, 3, 1, 2, 3], [[1, 2, 3]], 3) == 3
    assert tiling.tiled([1, 2, 3, 4, 5], [[3, 4, 5, 1, 2, 3]], 2) == 5


def test_languages_of_held_out_texts(docs):
    rng = random.Random(2)
    vocabulary = {"en": "the and with that this from have which".split(), "de": "der und mit das ist von nicht auch".split()}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=30)), lang) for i in range(200) for lang in [rng.choice(["en", "de"])]]
    got = {r.doc_id: r for r in language.predicted(docs(*rows, (900, None, "en"), (901, "12 34", "de"))).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und" and 0 < sum(r.held_out for r in got.values()) < 100


def test_rare_languages_are_learnt(docs):
    rng = random.Random(3)
    vocabulary = {"en": "the and with that this from have which".split(), "fi": "että mutta myös kanssa jälkeen ennen sekä vuonna".split()}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=12)), lang) for i in range(3000) for lang in ["fi" if i % 500 == 0 else "en"]]
    df = docs(*rows, (3000, "hvor mange skoler ligger ved fjorden", "da"))
    known = language.fit(df, sample=30)
    assert known.languages == ["da", "en", "fi"]
    wrong = df.where(language.identify(df, known)["lang"] != F.col("lang"))
    assert wrong.count() == 0


def test_licence_notices_are_named(docs):
    df = docs(
        (1, PROSE + "\nReleased under the MIT License."), (2, "You may get a license at the town hall."),
        (3, "This program is free software: you can redistribute it under the terms of the GNU General Public License"), (4, None), (5, PROSE),
    )
    got = {(r.doc_id, r.paragraph, r.family) for r in licenses.notices(df, licenses.train(df)).collect()}
    assert got == {(1, 1, "mit"), (3, 0, "gpl")}


def test_short_and_other_licence_notices(docs):
    lines = {
        "SPDX-License-Identifier: Apache-2.0": "apache", "// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd", "SPDX-License-Identifier: MPL-2.0": "mpl", "Distributed under GPL v3.": "gpl",
        "SPDX-License-Identifier: Artistic-2.0": "unknown", "Distributed under the Boost Software License, Version 1.0.": "unknown",
        "This is free and unencumbered software released into the public domain.": "unknown", "His licence was taken by the police.": None,
    }
    df = docs((1, "\n".join(lines)), (2, PROSE), (3, "Distributed under GPL v3."))
    got = {(r.doc_id, r.paragraph): r.family for r in licenses.notices(df, licenses.train(df)).collect()}
    assert got == {(1, n): family for n, family in enumerate(lines.values()) if family} | {(3, 0): "gpl"}


def test_main_text_of_pages(spark):
    def page(body, comments):
        return (
            f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href='/'>Home page</a></nav><div class='cookie-notice'>We use cookies</div>"
            f"<div class='post post-12'><h1>Title &amp; more</h1><p>{body}<br>next\n line<script>var p='</p>';</script></div>"
            f"<div class='comments'>{'<p>Nice text, thank you very much!' * comments}</div><footer>&copy; us</footer></body></html>"
        )

    rows = [(i, "https://Example.com/a", page(PROSE * 3, i)) for i in range(4)] + [(8, None, None), (9, "x", "plain &lt;text"), (10, "https://example.com/b", "<div>other place</div>")]
    got = {r.page_id: r.text for r in html.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = f"Title & more\n\n{(PROSE * 3).strip()} next line"
    assert [got[i] for i in range(4)] == [want] * 4
    assert (got[8], got[9], got[10]) == ("", "plain <text", "other place")


def test_names_never_cut_the_article():
    def text(page):
        return html.main_text(f"<body><nav><a href='/'>Home page</a></nav>{page}<div class='sidebar'>Side</div></body>", None)

    body = PROSE.strip()
    for start, end in [("<div class='content has-sidebar'>", "</div>"), ("<main class='no-sidebar'>", "</main>"), ("<div id='widget'>", "</div>"), ("<form id='page'><div>", "</div></form>")]:
        assert text(f"{start}<p>{PROSE}</p>{end}") == body
    sections = f"<article><h2 id='search'>Search</h2><p>{PROSE}</p><section id='related-work'><p>Others</p></section><div class='share'>Share</div></article>"
    assert text(sections) == f"Search\n\n{body}\n\nOthers"
    assert text(f"<div class='post'><p>{PROSE}</p></div><div class='comments'><p>{PROSE * 3}</p></div>") == body


def test_headline_lead_and_short_sections_stay(spark):
    head, long = "<h1>Title</h1><p>Lead</p>", f"<div class='entry'><p>{PROSE * 9}</p></div>"
    menu = "<div><a href='/a'>One page</a> <a href='/b'>Another page</a></div>"
    pages = [f"<body>{menu}<{tag}>{head}{long}<div class='more'>Short</div></{tag}></body>" for tag in ("article", "main", "div")]
    rows = [(i, f"https://{i // 2}.example.com", pages[i // 2]) for i in range(6)]
    got = html.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == [f"Title\n\nLead\n\n{(PROSE * 9).strip()}\n\nShort"] * 6


def test_what_is_no_article_goes_whatever_its_length():
    """The pages are made up for the test."""
    text, long = "<p>The river rose by two metres in one night, and the old bridge gave way.</p>", "<p>Quite a long remark about it all.</p>" * 30
    want = "The river rose by two metres in one night, and the old bridge gave way."
    for page in [
        f"<article>{text}<div class='comments'>{long}</div></article>",
        f"<article>{text}<section class='comments'><h2>Comments</h2><article class='comment'>{long}</article></section></article>",
        f"<article>{text}<footer>{long}</footer></article>",
        f"<article>{text}<div class='cookie-notice'>{long}</div></article>",
        f"<body><form id='page-search'><main>{text}</main></form><footer>{long}</footer></body>",
        f"<article>{text[:-4]}<span class='ad'>Buy <span>now</span> here</span><span hidden>unseen</span></p></article>",
        f"<article>{text.replace('river', '<x-word>river</x-word>')}</article>",
    ]:
        assert html.main_text(page, None) == want, page
    parts = "<section class='social'><h2>Social policy</h2><p>Rents went up.</p></section><ul class='menu-items'><li>Soup</li><li>Fish</li></ul>"
    links = "<div class='social'><a href='/a'>Send this</a> <a href='/b'>Print this</a></div>"
    assert html.main_text(f"<article>{text}{parts}{links}</article>", None).split("\n\n") == [want, "Social policy", "Rents went up.", "Soup", "Fish"]


def test_numerals_are_no_letters():
    assert not len(language.grams("½ ² Ⅷ 12")) and len(language.grams("é 1")) and len(language.grams("हिन्दी"))


def test_base_spans_are_those_of_plain_patterns(docs):
    """Against Python's patterns, on texts and keys made up for the test; the last text has thousands of keys."""
    rng = random.Random(9)
    parts = ["Password: ", "api_key='", "token=", "AKIA", "ABCDEFGH12345678", "deadbeef" * 4, "0123456789", "secret", " ", "\n", "é", "x", '"', "=", "A" * 9]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(300)]
    texts += [None, "", " ".join(f"{rng.getrandbits(128):032x}" for _ in range(5000))]
    kinds = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    got = {r.doc_id: r for r in secrets.scan(docs(*enumerate(texts))).collect()}
    for n, text in enumerate(texts):
        spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (p, test)) in enumerate(kinds.items()) for m in re.finditer(p, text or "") if test(m))
        assert got[n].base_sha256 == hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest(), text
