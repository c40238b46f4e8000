"""Web pages, web addresses, personal data and toxicity on made-up rows."""

import random
import re
import subprocess
import sys
import time
from collections import Counter

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.rows import WORDS, documents, odd_documents, prose
from tripclock.llm import page_text, pii, toxicity, url_rules

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page(n: int) -> str:
    return f"""<!DOCTYPE html><html><head><title>Title {n}</title><style>p {{color: red}}</style></head><body>
<nav><ul><li>Home</li><li>News {n}</li></ul></nav><div class="content"><article><h1>Story&nbsp;{n}</h1>
<p>First   <b>bold</b> &amp; plain {"word " * n}</p><script>var x = "<p>no</p>";</script><ul><li>one</li><li>two</li></ul>
</article></div><aside>Advert {n}</aside><div class="comments"><p>I disagree {n}</p></div><footer>Imprint</footer></body></html>"""


def test_main_text_of_pages_with_one_template(spark):
    rows = [(n, f"https://host.example/{n}", page(n)) for n in range(1, 9)]
    rows += [(20, None, None), (21, "no address", ""), (22, "https://other.example/", "plain <b>text</b> only"), (1, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = {n: f"Story {n}\nFirst bold & plain {' '.join(['word'] * n)}\none\ntwo" for n in range(1, 9)}
    want |= {20: "", 21: "", 22: "plain text only"}
    got = page_text.extract_main_text(pages).collect()
    assert len(got) == len(rows)
    assert {r["id"]: r["text"] for r in got} == want
    assert page_text.extract_main_text(pages.limit(0)).isEmpty()


def main_texts(spark, bodies):
    """Main text of made-up pages of one host, in order."""
    rows = [(n, f"https://host.example/{n}", f"<html><body>{body}</body></html>") for n, body in enumerate(bodies)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["id"])]


def test_title_and_lead_beside_a_long_body_stay(spark):
    body = lambda n: f'<article><h1>Title {n}</h1><p>Lead {n}</p><div class="body">{prose(n, 90)}</div></article>'
    want = [f"Title {n}\nLead {n}\n{' '.join(prose(n, 90).split())}" for n in range(4)]
    assert main_texts(spark, map(body, range(4))) == want


def test_sections_named_like_a_sidebar_or_header_keep_their_article(spark):
    body = lambda n: f"""<form id="aspnetForm"><div class="content has-sidebar"><article><div class="entry-header"><h1>Title {n}</h1></div>
<div class="ad">Offer {n}</div><p>Story {n}</p></article><div class="sidebar">Other news {n}</div></div></form>"""
    assert main_texts(spark, map(body, range(4))) == [f"Title {n}\nStory {n}" for n in range(4)]
    rare = '<article><p>Long story</p><div class="related-work">Earlier studies</div></article>'
    wrapped = '<div class="content has-sidebar"><p>A page without an article element</p><div class="sidebar">News</div></div>'
    assert main_texts(spark, [rare, wrapped]) == ["Long story\nEarlier studies", "A page without an article element"]


def test_text_repeated_on_most_pages_of_a_host_is_left_out(spark):
    body = lambda n: f"""<article><p class="notice">We use cookies</p><h2>Summary</h2><p>Story {n}</p>
<div class="x7">Read our paper every day</div><p>我们使用饼干</p><p>Advertisement</p></article>"""
    assert main_texts(spark, map(body, range(4))) == [f"Summary\nStory {n}" for n in range(4)]
    assert main_texts(spark, ["<p>One page, stored four times</p>"] * 4) == ["One page, stored four times"] * 4


def test_comments_forms_and_notices_go_on_a_host_with_one_page(spark):
    body = """<article class="post comments-open"><h1>Title</h1><p>Story</p><svg class="icon"/><div class="notice">We use cookies</div>
<form><label>Your mail</label></form><p>End<svg><path d="M0"/></svg> of it</p><section id="comments"><p>I disagree</p></section></article>
<article class="reply"><p>So do I</p></article>"""
    assert main_texts(spark, [body]) == ["Title\nStory\nEnd of it"]


def test_single_words_go_with_a_section_that_never_changes(spark):
    body = lambda n: f'<article><h2>Summary</h2><p>Story {n}</p><div class="x9">Weiterlesen</div><div class="x8">Tag{n}</div></article>'
    assert main_texts(spark, map(body, range(5))) == [f"Summary\nStory {n}\nTag{n}" for n in range(5)]
    assert main_texts(spark, map(body, range(2))) == [f"Summary\nStory {n}\nWeiterlesen\nTag{n}" for n in range(2)]


def test_a_repeated_text_goes_only_where_the_template_has_it(spark):
    quoted = "<p>Read our paper</p>"
    body = lambda n: f"""<article>{quoted}<h1>Title {n}</h1><p>By our own staff</p><p>Story {n}</p>{quoted * (n == 2)}<p>End {n}</p></article>"""
    want = [f"Title {n}\nStory {n}\n{'Read our paper' + chr(10) if n == 2 else ''}End {n}" for n in range(5)]
    assert main_texts(spark, map(body, range(5))) == want
    # Two notices that change places, and one that comes up to three times, go everywhere.
    moved = lambda n: f"<article>{''.join(['<p>We use cookies</p>', f'<p>Story {n}</p>', quoted][:: 1 - 2 * (n % 2)])}{'<p>Join us today</p>' * (1 + n % 3)}<p>End {n}</p></article>"
    assert main_texts(spark, map(moved, range(6))) == [f"Story {n}\nEnd {n}" for n in range(6)]


def plain_template_text(bodies):
    """Blocks of ``<article>`` pages without those that all but one of the needed half of the pages have."""
    pages = [re.findall("<p>(.*?)</p>", body) for body in bodies]
    having = Counter(text for page in set(map(tuple, pages)) for text in set(page))
    distinct = len(set(map(tuple, pages)))
    return ["\n".join(t for t in page if " " not in t or 2 * (having[t] - 1) <= distinct) for page in pages]


def test_templates_match_a_plain_count(spark):
    rng = random.Random(9)
    lines = [f"line {n}" for n in range(12)]
    for size in (1, 2, 3, 4, 7, 12):
        bodies = ["<article>" + "".join(f"<p>{t}</p>" for t in [*(x for x in lines if rng.random() < 0.6), f"own {n}"]) + "</article>" for n in range(size)]
        bodies.append(bodies[0])
        assert main_texts(spark, bodies) == plain_template_text(bodies)


def test_rules_decide_and_templates_learn_the_rest(spark):
    urls = {
        "https://EXAMPLE.org/es/a": ("example.org", "/es/a", "example.org/es/", "block"),
        "http://www.example.org/en/12?q=/es/": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/es/a#x": ("notexample.org", "/es/a", "org/", "allow"),
        "https://shop.com/de/1": ("shop.com", "/de/1", "com/de/", "block"),
        "https://shop.com?x": ("shop.com", "", None, None), "mailto:someone": ("", "", None, None), None: ("", "", None, None),
    }
    rows = [(i, u) for i, u in enumerate(urls)] + [(0, "https://EXAMPLE.org/es/a")]
    judged = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()
    assert len(judged) == len(rows)
    for r in judged:
        host, path, rule, verdict = urls[dict(rows)[r["id"]]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")


def test_a_very_deep_path_takes_few_steps(spark):
    deep = "/a" * 1000
    rows = [(1, f"https://trap.example{deep}"), (2, f"https://site.com/de{deep}"), (3, f"https://site.com/fr{deep}"), (4, "https://site.com/de"), (None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("template", F.lit("own")).withColumn("host", F.lit(0))
    judged = {r["id"]: r for r in url_rules.judge_urls(pages, RULES).collect()}
    assert [judged[n]["verdict"] for n in (2, 3)] == ["block", "allow"]
    assert judged[1]["template"] == "/*" * 1000 and judged[None]["host"] == ""
    assert url_rules.judge_urls(pages.limit(0), RULES).isEmpty()


def test_templates_tell_deep_paths_apart(spark):
    rules = {"deep.example/a/b/c/d/e/f/good/": "allow", "deep.example/a/b/c/d/e/f/bad/": "block"}
    rows = [(n, f"https://deep.example/a/b/c/d/e/f/{kind}/{n}") for n in range(20) for kind in ("good", "bad")]
    judged = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert {(r["template"], r["purity"] > 0.5) for r in judged} == {("/*/*/*/*/*/*/good/*", False), ("/*/*/*/*/*/*/bad/*", True)}


def test_pseudonyms_keep_formats_and_links_and_can_be_undone(spark):
    # Personal data made up for the test.
    text = "Call +1 415-555-0132 or mail jane.doe7@example.com before 2021-02-28. Card 4111 1111 1111 1111 at 10.0.0.7."
    rows = [(1, text), (2, "Again: jane.doe7@example.com, 4111 1111 1111 1111"), (3, None), (4, ""), (5, "no data here")]
    found = {r["id"]: r for r in pii.pseudonymize(documents(spark, rows), b"key").collect()}
    changed = found[1]["text"]
    assert [s["kind"] for s in found[1]["spans"]] == ["phone", "mail", "date", "card", "address"]
    parts = {s["kind"]: changed[s["start"] : s["end"]] for s in found[1]["spans"]}
    assert not any(part in text for part in parts.values())
    assert found[2]["text"] == f"Again: {parts['mail']}, {parts['card']}"
    digits = re.sub(r"\D", "", parts["card"])
    assert re.fullmatch(r"4\d{3}( \d{4}){3}", parts["card"]) and pii.luhn_digit(digits[:-1]) == digits[-1]
    assert pii.pseudonymized(changed, b"key", undo=True)[0] == text
    assert (found[3]["text"], found[4]["text"], found[5]["text"]) == (None, "", "no data here")


def test_all_spellings_of_a_value_share_a_pseudonym():
    # Personal data made up for the test.
    change = lambda text, undo=False: pii.pseudonymized(text, b"key", undo)[0]
    for spellings in (
        ["123-45-6789", "123 45 6789"],
        ["4155550132", "415-555-0132", "(415) 555-0132", "+1 415 555 0132", "+14155550132"],
        ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"],
    ):
        made = [change(f"It is {s} CALL me") for s in spellings]
        assert not any(s in m for s, m in zip(spellings, made))
        assert len({re.sub(r"\W", "", m)[4:-6].removeprefix("1" * s.startswith("+1")) for s, m in zip(spellings, made)}) == 1
        assert [change(m, undo=True) for m in made] == [f"It is {s} CALL me" for s in spellings]
    year, month, day = map(int, change("1985-03-14").split("-"))
    name = pii.MONTHS[0][month - 1].capitalize()
    assert change("3/14/1985") == f"{month}/{day}/{year}" and change("14.3.1985") == f"{day}.{month}.{year}"
    assert change("14 March 1985") == f"{day} {name} {year}" and change("March 14, 1985") == f"{name} {day}, {year}"
    assert change("14 de marzo de 1985") == f"{day} de {pii.MONTHS[4][month - 1]} de {year}"
    assert change("25/12/1985") != "25/12/1985" and change(change("25/12/1985"), undo=True) == "25/12/1985"
    assert change("000-12-3456 and 31 June 1985, 3 \u017fept 1985") == "000-12-3456 and 31 June 1985, 3 \u017fept 1985"


def test_long_lines_and_mail_names():
    # Personal data made up for the test.
    change = lambda text, undo=False: pii.pseudonymized(text, b"key", undo)[0]
    began = time.monotonic()
    line = "Ab9" * 350_000
    assert change(line + " @ " + line) == line + " @ " + line and time.monotonic() - began < 20
    name = "".join(WORDS[:5]) * 4
    made = change(f"{name}@example.com")
    assert change(made, undo=True) == f"{name}@example.com"
    assert sum(a == b for a, b in zip(made, name)) < 15 and made[:13] != name[:13]
    two = "ann@one.example_bob@two.example @x.example"
    assert [made[a:b] for made, spans in [pii.pseudonymized(two, b"key")] for a, b, _ in spans] != ["ann@one.example", "_bob@two.example"]
    assert change(change(two), undo=True) == two


def test_permutations_map_every_value_to_its_own_pseudonym():
    p = pii.Permutation(b"key")
    for size in (1, 2, 10, 1000):
        made = [p.apply(v, size, "test") for v in range(size)]
        assert sorted(made) == list(range(size)) and [p.apply(v, size, "test", undo=True) for v in made] == list(range(size))


def test_toxicity_is_learned_from_labels_and_held_out_rows_are_told_apart(spark):
    rng = random.Random(2)
    rows, marks = [], []
    for i in range(400):
        # Invented insults stand for toxic words.
        words = prose(i, 40).split() + (rng.choices(["grobbler", "you", "snarkfool"], k=6) if i % 4 == 0 else [rng.choice(WORDS)])
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        marks.append((i, int(i % 4 == 0)))
    docs, labels = documents(spark, rows), spark.createDataFrame(marks, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 300, rounds=3)
    scores = {r["id"]: r["score"] for r in model.scores(docs).collect()}
    assert sum((scores[i] >= 0.5) == toxic for i, toxic in marks[300:]) >= 95
    odd = model.scores(documents(spark)).collect()
    assert Counter(r["id"] for r in odd) == Counter(r[0] for r in odd_documents()) and all(0 <= r["score"] <= 1 for r in odd)
    assert model.below(docs).schema == docs.schema
    only_clean = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert {r["score"] < 0.5 for r in only_clean.scores(docs).collect()} == {True}


def test_workers_read_toxic_words_without_machine_learning_packages(spark, monkeypatch):
    sent = [toxicity._features({0: toxicity.Lexicon({})}).func]
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", lambda rows, read, schema: sent.append(read) or spark.createDataFrame([], schema))
    toxicity._stem_counts(spark.createDataFrame([], "text string, label int, fold int"))
    load = "import pickle, sys; pickle.load(sys.stdin.buffer); print({'pandas', 'pyspark.ml'} & set(sys.modules))"
    assert len(sent) == 2
    for read in sent:
        done = subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps(read), capture_output=True, check=True)
        assert done.stdout.strip() == b"set()"
