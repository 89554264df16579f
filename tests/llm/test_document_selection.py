"""Importance resampling and quality rules against plain versions on small, made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tessera.llm import importance
from tessera.llm.importance import draw_documents, feature_buckets, nth_largest, weigh_documents
from tessera.llm.quality_rules import RULES, Cascade, Measures, Rule, judge, passing

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts(n, seed=5):
    rng = random.Random(seed)
    pool = ["Sun", "moon", "été", "x9", "_", "rain,drop", "语言", "a-b", "FAR", "\x00", "\x85", "end."]
    return [" ".join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(n)]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_weights_and_draw_match_a_plain_version(spark):
    texts = made_up_texts(300) + [None, "", "   ", "long " * 200_000]
    rows = [(i, t, "a", i) for i, t in enumerate(texts)] + [(3, texts[3], "copy", 0)]
    target = made_up_texts(5, seed=6) + [None]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, found long")
    weighed = weigh_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    got = draw_documents(weighed, percent=20).drop("text").collect()

    split = lambda t: PLAIN_WORD.findall(lower(t))
    bucket = lambda w: crc32(w.encode()) % 10_000
    s = Counter(bucket(w) for r in rows for w in split(r[1]))
    t = Counter(bucket(w) for x in target for w in split(x))
    all_s, all_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))

    def noise(i):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296)))

    want = []
    for i, text, tag, _ in rows:
        w = split(text)
        weight = sum(gain(bucket(x)) for x in w)
        want.append((i, tag, len(w), weight, weight + noise(i)))
    assert sorted((r.doc_id, r.row, r.n_features, r.weight, r.score) for r in got) == sorted(want)
    able = sorted((w for w in want if w[2] >= 20), key=lambda w: (-w[4], w[0]))
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(able) * 20 // 100 + 1))
    assert [r.doc_id for r in drawn] == [w[0] for w in able[:len(drawn)]]
    assert {(r.doc_id, r.found) for r in got} == {(r[0], r[3]) for r in rows}


def test_runs_of_several_words():
    words, hit = feature_buckets("One two, THREE", longest=2)
    assert words == 3 and hit.tolist() == [crc32(x) % 10_000 for x in (b"one", b"two", b"three", b"one two", b"two three")]


@pytest.mark.parametrize("spread", [3, 10 ** 12])
def test_the_end_of_the_draw_is_exact(spark, monkeypatch, spread):
    monkeypatch.setattr(importance, "FEW", 4)
    rng = random.Random(spread)
    keys = [(rng.randrange(-spread, spread), rng.randrange(5)) for _ in range(2000)]
    keys += [(1, 1)] * 1000  # a third of all rows share one key
    df = spark.createDataFrame(keys, "score long, turn long").repartition(7).persist()
    largest = sorted(keys, reverse=True)
    for n in (1, 2, 299, 1500, 2999, 3000):
        assert nth_largest(df, n) == largest[n - 1]
    assert nth_largest(df, 0) is nth_largest(df, 3001) is None
    df.unpersist()


def test_drawing_from_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a few words")], "doc_id long, text string")
    assert draw_documents(weigh_documents(none, none)).collect() == []
    assert [r["rank"] for r in draw_documents(weigh_documents(some, none)).collect()] == [None]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    lines = text.split("\n")
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines)),
            "n_repeat_words": len({i + j for i, r in enumerate(runs) if times[r] > 1 for j in range(5)})}


def test_measures_match_a_plain_version(spark):
    rng = random.Random(8)
    pool = ["a", "b", "é c", "#", "<b>", "语", "x y"]
    texts = ["".join(rng.choice(pool) + rng.choice(" \n\t\r") for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "\n\n", " ".join(map(str, range(9000))) * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit("own"))
    names = list(plain_measures(""))
    got = judge(docs, names).collect()
    assert {r.doc_id: {m: r.verdict[m] for m in names} for r in got} == {i: plain_measures(t) for i, t in enumerate(texts)}
    assert {r.kept for r in got} == {"own"}


def test_the_order_of_rules_follows_rejections_per_cost():
    asked = Counter()

    def rule(name, rejects, work):
        def run(m):
            asked[name] += 1
            sum(range(work))
            return rejects(m)
        return Rule(name, run)

    dear, never, good = (rule("dear", lambda m: True, 50_000), rule("never", lambda m: False, 10), rule("good", lambda m: True, 10))
    cascade = Cascade([dear, never, good], sample=20)
    assert all(cascade.rejects(Measures("text")) for _ in range(120))
    assert [r.name for r in cascade.rules] == ["good", "dear", "never"]
    assert asked == {"good": 120, "dear": 20, "never": 20}


def test_verdicts_do_not_depend_on_the_order():
    texts = made_up_texts(300, seed=9) + ["STOP NOW!! " * 9, "go go go " * 9, "a|b | " * 20, None]
    want = [any(r.rejects(Measures(t)) for r in RULES) for t in texts]
    for rules in (RULES, RULES[::-1]):
        cascade = Cascade(rules, sample=10)
        assert [cascade.rejects(Measures(t)) for t in texts] == want


def test_junk_goes_and_prose_stays(spark):
    prose = ["The river rose in the night and by morning it had covered the lower fields, so they moved the sheep.",
             "Der Zug hielt kurz vor der Brücke, und niemand wusste, warum die Türen offen standen."]
    junk = ["BUY NOW!! BEST PRICE!! CALL US TODAY!! OPEN ALL DAY!! FREE GIFTS FOR YOU!!", "home | news | about | help | shop | terms | jobs | press",
            "win win win win prize prize prize prize now now now now", "short text", None, "one two three four five six. " * 9]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(prose + junk)], "doc_id long, text string, verdict int")
    kept = passing(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]
    assert passing(docs.limit(0)).count() == 0
