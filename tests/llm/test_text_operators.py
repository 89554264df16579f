"""Scores, spans, extraction and mixing on small rows with known answers."""

import math
import random
import re
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.llm import personal_data
from tessera.llm.contamination import Passages, best_end, find_leaks, without_leaks
from tessera.llm.hidden_markov import CLASSES, HiddenMarkov, score_texts
from tessera.llm.languages import ContextTrees, language, learn_languages, runs_of
from tessera.llm.main_text import main_text, minimum_cut
from tessera.llm.mixing import mix_sources
from tessera.llm.personal_data import KINDS, all_spans, find_spans, luhn
from tessera.llm.quality import FactorisationMachine, keep_good


def edit_distance_inside(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(300):
        item = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 20)))
        want = edit_distance_inside(item, text)
        got = best_end(item, text, len(item) - 1)
        assert (got[0] if got else len(item)) == want


def test_passages_are_found_in_spite_of_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards box quietly in the cold morning."
    changed = item.replace("seven", "sevem").replace("cold", "clod")
    docs = [(1, "before " + item + " after"), (2, "before  " + changed.upper() + "\nafter"), (3, item[:50]), (4, None), (5, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in find_leaks(docs, items).collect()}
    assert found == {(1, 7): 0, (2, 7): 3}
    assert sorted(r.doc_id for r in without_leaks(docs, items).collect()) == [3, 4, 5]
    assert Passages([]).find("any text") == []


def test_short_passages_are_found_inside_longer_texts():
    known = Passages([(1, "What is the capital of France?"), (2, "art of war"), (3, "Who was the first king")])
    found = lambda text: [(i, text.lower()[a:b], d) for i, a, b, d in known.find(text)]
    assert found("Quiz: what is the capital of France? Paris.") == [(1, "what is the capital of france?", 0)]
    assert found("Quiz: what is the capitol of France? Paris.") == [(1, "what is the capitol of france?", 1)]
    assert found("what is a capitol of France?") == found("start of warning") == found("the art of wax") == []
    assert found("The Art of War, then art of war") == [(2, "art of war", 0)] * 2
    assert found("who was the first king") == [(3, "who was the first king", 0)]
    assert found("so who was the first kings of it") == [(3, "who was the first kings", 1)]


def test_passages_match_brute_force():
    """Items with edits inside their budget, in random texts, against the distance at every place."""
    rng = random.Random(12)
    for size in (12, 25, 45, 90):
        items = [(i, "".join(rng.choices("abcdefgh", k=size))) for i in range(6)]
        known = Passages(items, whole_words_under=0)
        for _ in range(30):
            i, item = rng.choice(items)
            changed = list(item)
            for _ in range(rng.randint(0, size // 20 + 1)):
                changed[rng.randrange(size)] = rng.choice("abcdefgh")
            text = "".join(rng.choices("abcdefgh", k=20)) + "".join(changed) + "".join(rng.choices("abcdefgh", k=20))
            want = {k for k, t in items if edit_distance_inside(t, text) <= size // 20}
            assert {h[0] for h in known.find(text)} == want


def test_many_disguised_spans():
    """Made-up addresses: every disguised one is found once, and none twice that is plain too."""
    text = "ann(at)example.com bob@example.com " * 10_000
    start = time.process_time()
    spans = all_spans(text)
    assert len(spans) == 20_000 and sum(s[3] for s in spans) == 10_000 and time.process_time() - start < 20


def test_plain_spans_match_their_patterns():
    """The fast search against plain patterns on texts of digits and signs; all values are made up."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip, card = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), re.compile(r"[0-9]([\x20-]?[0-9])+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "@", ".", "_", "1", "25", "4111111111111111", "+1", " ", "-", "(", ")", "é", "300", "7.8.9.10"], k=14))
        want = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        want += [(m.start(), 1, m.end()) for m in ip.finditer(text) if all(int(p) < 256 for p in m.group().split("."))]
        want += [(m.start(), 2, m.end()) for m in card.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
        want += [(m.start(), 3, m.end()) for m in phone.finditer(text) if 10 <= len(digits(m)) <= 15]
        assert find_spans(text) == sorted(want), text


def test_disguises_are_mapped_back_to_the_source():
    """All addresses and numbers are made up."""
    cases = {"write to ann dot lee (at) mail dot example dot com now": ("email", "ann dot lee (at) mail dot example dot com"),
             "call plus four four two zero seven nine four six zero nine five eight ok": ("phone", "plus four four two zero seven nine four six zero nine five eight"),
             "ｊｏ＠example．com is it": ("email", "ｊｏ＠example．com"),
             "host 10[.]20[.]30[.]40 is up": ("ip", "10[.]20[.]30[.]40")}
    for text, want in cases.items():
        assert [(KINDS[k], text[a:b]) for a, k, b, _ in all_spans(text)] == [want]
    for text in ("look at the dot on it.", "one two buckle my shoe", "", None, "meet at ten. dot the i"):
        assert all_spans(text) == []


def test_bare_at_and_any_ending():
    """All addresses are made up."""
    for found in ("jane at example.com", "jane @ example.com", "ann at example dot pl", "ann at example dot photography", "jo @ example.se"):
        assert [(KINDS[k], a, b) for a, k, b, _ in all_spans(found)] == [("email", 0, len(found))]
    for text in ("stayed at home.It was late", "visit us at example.com", "2 @ 4.99 each", "aim at the dot above"):
        assert all_spans(text) == []


def test_cheap_signs_miss_no_disguise(monkeypatch):
    """Texts of made-up parts give the same spans whether or not they are looked at for signs first."""
    rng = random.Random(9)
    parts = ["jane", "example", "com", "pl", " at ", " @ ", "@", ".", " dot ", " DOT ", "(at)", "{ @ }", "[ . ]", "(dot)", " ", " ", "10", "7",
             "one", "oh", "Two", " point ", "plus ", "-", "\u00a0", "\u2024", "\u2074", "\u09e7", "\u0430", "\u00ad", "\u00e9"]
    texts = ["".join(rng.choices(parts, k=rng.randint(4, 16))) for _ in range(20000)]
    texts += ["oh one oh one", "four point two point seven point one", "jane\u00a0at\u00a0example.com"]
    quick = [all_spans(t) for t in texts]
    monkeypatch.setattr(personal_data, "may_be_disguised", lambda text: True)
    assert quick == [all_spans(t) for t in texts] and sum(any(s[3] for s in q) for q in quick) > 100


def test_main_text_leaves_out_boilerplate():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header><a href=/>Home</a></header>
      <nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>Title &amp; more</h1><p>First   <b>bold</b> part,
      with text.<p>Second part.<form><input value=x>Sign up</form></article>
      <div id="comments"><p>Great article, thanks for writing it, really.</p></div><aside>Ads, ads.</aside><footer>&copy; us</footer></body>"""
    assert main_text(page) == "Title & more First bold part, with text. Second part."
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""


def test_layout_names_and_open_heads_keep_the_text():
    text = "A first sentence that says something, with a comma. A second one follows it, and it is long enough to read as prose."
    for page in (f"<body class='single right-sidebar'><p>{text}</p></body>",
                 f"<article class='post category-legal tag-search'><p>{text}</p></article>",
                 f"<body><div class='layout has-sidebar'><article><p>{text}</p></article></div></body>",
                 f"<body><div class='page legal'><main><p>{text}</p></main></div></body>",
                 f"<html><head><title>T</title><meta charset=utf-8><body><p>{text}</p></body></html>",
                 f"<html><head><title>T</title><p>{text}</p></html>",
                 f"<html><head><title>T</title>{text}</html>"):
        assert main_text(page) == text
    for page in (f"<div class=sidebar><p>{text}</p></div>", f"<body><aside class=post><p>{text}</p></aside></body>", f"<body><div id=comments><article class=comment-body><p>{text}</p></article></div>"):
        assert main_text(page) == ""


def test_wrappers_of_a_whole_page_keep_its_text():
    text = "A first sentence that says something, with a comma. A second one follows it, and it is long enough to read as prose."
    menu = "<nav><a href=/>Home</a></nav>"
    assert main_text(f"<div class='search-enabled'><article><p>{text}</p></article></div>") == text
    assert main_text(f"<body><form id=page>{menu}<div id=content><p>{text}</p></div></form></body>") == text
    assert main_text(f"<body><form>Your name <input></form><p>{text}</p></body>") == text
    assert main_text("<h1>Hi</h1><p>Short text.</p>") == "Hi Short text."
    assert main_text(menu) == main_text("<div class=search>Find a page</div>") == ""


def test_unclosed_tags_take_time_in_proportion():
    for part in ("<b>x", "<b>x<br>", "<div>x</p>", "<li>x"):
        start = time.process_time()
        main_text(part * 50_000)
        assert time.process_time() - start < 20


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(8)
    for _ in range(60):
        n = rng.randint(1, 8)
        odds = [rng.uniform(-3, 3) for _ in range(n)]
        ties = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        cost = lambda side: sum(max(0, -o) if s else max(0, o) for o, s in zip(odds, side)) + sum(w for a, b, w in ties if side[a] != side[b])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2 ** n))
        assert math.isclose(cost(minimum_cut(odds, ties)), best, abs_tol=1e-6)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    speak = {"aa": ["tion", "the", "ing", "er"], "bb": ["sch", "ein", "ung", "ü"]}
    text = lambda lang, k: " ".join("".join(rng.choices(speak[lang], k=3)) for _ in range(k))
    docs = spark.createDataFrame([(text(lang, 60), lang) for lang in speak for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    trees = learn_languages(docs, sample_bytes=12_000)
    new = spark.createDataFrame([(text("aa", 5), "aa"), (text("bb", 5), "bb"), (None, "und"), ("12 !?", "und"), ("", "und"), ("½ ² ①", "und"), (text("bb", 40_000), "bb")], "text string, want string")
    for r in new.select("want", language(trees, F.col("text")).alias("got")).collect():
        assert r.got.lang == r.want and 0 <= r.got.score <= 1
    empty = ContextTrees(pd.DataFrame({"lang": [], "code": np.array([], int), "n": np.array([], int)}))
    assert empty.langs == []


def test_code_lengths_match_a_plain_recursion():
    rng = random.Random(7)
    learned = {"aa": ["".join(rng.choices("abé ", k=30)) for _ in range(5)], "bb": ["".join(rng.choices("bcü", k=9))]}
    rows = [(lang, int(run)) for lang, texts in learned.items() for t in texts for run in runs_of(t)]
    counts = pd.DataFrame(rows, columns=["lang", "run"]).value_counts().rename("n").reset_index()
    trees = ContextTrees(counts)

    def chance(seen, context, byte):
        """Of ``byte`` after ``context``; ``seen`` lists runs of four bytes."""
        shorter = chance(seen, context[1:], byte) if context else 1 / 256
        after = [r[3] for r in seen if r[3 - len(context):3] == context]
        return (after.count(byte) + len(set(after)) * shorter) / (len(after) + len(set(after))) if after else shorter

    for text in ("abé", "cab ü", "zz", "\x00", "語a"):
        raw = bytes(3) + text.encode()
        want = [-sum(math.log2(chance([r.to_bytes(4, "big") for k, r in rows if k == lang], raw[i - 3:i], raw[i])) for i in range(3, len(raw)))
                for lang in ("aa", "bb")]
        assert np.allclose(trees.code_lengths(text), want, rtol=1e-5)


def test_factorisation_machine_learns_an_interaction():
    x = np.random.default_rng(0).choice([0.0, 1.0], (4000, 6)).astype(np.float32)
    y = (x[:, 0] == x[:, 1]).astype(np.float32)
    model = FactorisationMachine(6).fit(x[:3000], y[:3000], epochs=60, rate=0.02)
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.97
    assert (FactorisationMachine(6).fit(x[:0], y[:0]).score(x[:5]).round(2) == 0.5).all()


def test_quality_keeps_columns_and_drops_junk(spark):
    rng = random.Random(1)
    good = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(60)) + "."
    rows = [(i, good() if i % 2 else "BUY!! NOW!! " * 40, 500, i % 2) for i in range(200)]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows[:120]] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(1, 200, 2))


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(3)
    norm = lambda a: a / a.sum(-1, keepdims=True)
    model = HiddenMarkov(norm(rng.random(3)), norm(rng.random((3, 3))), norm(rng.random((3, CLASSES))))
    texts = [rng.integers(0, CLASSES, n).astype(np.int16) for n in (4, 1, 6)]
    for text, got in zip(texts, model.log10_chances(texts)):
        paths = np.array(np.meshgrid(*[range(3)] * len(text))).reshape(len(text), -1)
        chance = model.start[paths[0]] * model.emit[paths[0], text[0]]
        for t in range(1, len(text)):
            chance = chance * model.step[paths[t - 1], paths[t]] * model.emit[paths[t], text[t]]
        assert math.isclose(10 ** got, chance.sum(), rel_tol=1e-9)
    first, steps, emits = model.expected(texts)
    assert math.isclose(first.sum(), 3, rel_tol=1e-4) and math.isclose(steps.sum(), 8, rel_tol=1e-4) and math.isclose(emits.sum(), 11, rel_tol=1e-4)


def test_base_scores(spark):
    docs = [(1, "a b a", False), (2, "B c", False), (3, "a zz", True), (4, None, True), (5, "", False)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(docs, "doc_id long, text string, held_out boolean")).collect()}
    whole = 8 + 0.1 * (4 + 1)
    assert (got[3].n_tokens, got[3].n_known, got[3].train_tokens) == (3, 2, 8)
    assert math.isclose(got[3].base_score, sum(math.log10((c + 0.1) / whole) for c in (2, 0, 3)))
    assert all(math.isfinite(r.score) and r.score < 0 for r in got.values()) and got[4].n_tokens == 1


def test_mix_meets_targets(spark):
    sizes = {"a": 10, "b": 400, "c": 300, None: 200}
    docs = [(f"{s}{i}", " w" * n, s, 1) for s, n in sizes.items() for i in range(10)] + [("e", None, "a", 1)]
    mix = mix_sources(spark.createDataFrame(docs, "doc_id string, text string, source string, Size int")).collect()
    total, cap = sum(sizes.values()) * 10, 3 * 100
    share = (total - cap) / (2 + 1 + 5)
    want = {"a": cap, "b": 2 * share, "c": share, None: 5 * share}
    for source in sizes:
        own = [r for r in mix if r.source == source]
        assert all(math.isclose(r.target, want[source]) and r.taken <= 3 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) <= 1
    moments = [r.positions[0] for r in mix if r.taken]
    assert moments == sorted(moments) and all(0 <= p <= 1 for r in mix for p in r.positions)
