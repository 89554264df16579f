"""Joins and near-copy groups against brute force over small corpora that the tests build."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import line_dedup
from tessera.llm import near_copies, vectors
from tessera.llm.near_copies import group_documents, one_of_each
from tessera.llm.repeated_lines import with_runs, without_repeated_lines
from tessera.llm.vectors import link_vectors

DOCS = "doc_id long, text string"


def runs(text, width=5):
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def corpus():
    """Unrelated texts, families of edited copies, and texts that share one passage."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=4))
    base, passage = [word() for _ in range(150)], [word() for _ in range(60)]
    texts = [" ".join(word() for _ in range(rng.randint(1, 200))) for _ in range(40)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(passage + [word() for _ in range(rng.randint(3, 80))]) for _ in range(40)]
    return texts + texts[:5] + ["", "  \n ", "two words", "Two  WORDS", "É one", "é one"]


@pytest.mark.parametrize("block", [1000, 4])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    texts = dict(enumerate(corpus())) | {9001: None}
    sets = {i: runs(t) for i, t in texts.items()}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    want = components(sets, linked)
    rows = [*texts.items(), (None, texts[0])]
    got = group_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} \
        == {i: (len(sets[i]), want[i]) for i in sets}


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(3, text, "x"), (1, text, "y"), (1, text, "y"), (2, "other words here", None), (None, text, "z"), (5, None, "n")]
    kept = one_of_each(spark.createDataFrame(rows, DOCS + ", size string"))
    assert kept.columns == ["doc_id", "text", "size"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 5]


def test_lines_match_brute_force(spark):
    rng = random.Random(5)
    pool = [t for t in corpus() if len(t) > 30]
    docs = [(i, "\n".join(rng.choices(pool, k=3) + ["short line"])) for i in range(40)] + [(90, None), (91, "")]
    seen, exact, want = [], set(), {}
    for i, text in docs:
        want[i] = 0
        for line in (text or "").split("\n"):
            words = tuple(line.lower().split())
            if not words:
                continue
            own = runs(line.lower())
            want[i] += words in exact or any(9 * len(own & s) >= 4 * (len(own) + len(s)) for s in seen)
            exact.add(words)
            seen.append(own)
    got = {r.doc_id: r for r in without_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert {i: r.lines_removed for i, r in got.items()} == want
    assert [i for i, r in got.items() if "short line" in (r.text or "")] == [0]
    assert got[90].text is None and got[91].text == ""


def test_runs_of_short_and_long_lines(spark):
    lines = [[f"w{i}" for i in range(n)] for n in range(1, 13)] + [["a", "b"] * 6]
    got = {tuple(r.words): r for r in with_runs(spark.createDataFrame([(w,) for w in lines], "words array<string>")).collect()}
    assert [got[tuple(w)].n for w in lines] == [len({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}) for w in lines]
    assert set(got[tuple(lines[5])].runs) < set(got[tuple(lines[6])].runs)
    assert not set(got[tuple(lines[3])].runs) & set(got[tuple(lines[4])].runs)


def test_no_short_line_of_a_copy_stays(spark):
    text = "one two three four five six\n\nAll rights reserved.\nof."
    docs = spark.createDataFrame([(1, text), (2, text), (3, "all  rights reserved.\nall rights"), (4, "of.\nof")], DOCS)
    got = {r.doc_id: (r.text, r.lines_removed) for r in without_repeated_lines(docs).collect()}
    assert got == {1: (text, 0), 2: ("", 3), 3: ("all rights", 1), 4: ("of", 1)}
    spaced = docs.select("doc_id", F.regexp_replace("text", "\n", "\n\n").alias("text"), F.length("text").cast("long").alias("n_chars"))
    assert sorted(r.doc_id for r in line_dedup(spark, spaced, "").collect()) == [1, 3, 4]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 16))
    x = np.concatenate([rng.normal(size=(60, 16)), np.repeat(centres, 20, 0) + rng.normal(size=(100, 16)) * 0.12])
    x[7] = x[8] = x[9]
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = components(range(len(x)), list(zip(*np.nonzero(near))))
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] * 16), (1005, [1.0, 2.0])]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + odd
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), recall=0.9999).collect()}
    assert {i: (got[i].n_links, got[i].component_id) for i in range(len(x))} == {i: (int(near[i].sum()), want[i]) for i in range(len(x))}
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_shares_of_a_large_bucket_stay_bounded(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 10)
    monkeypatch.setattr(vectors, "ROWS_AT_ONCE", 200)
    spots = spark.range(2000).selectExpr("id AS rep", "0 AS table", "7L AS bucket", "128 AS width")
    sizes = [r["count"] for r in vectors.in_shares(spots).groupBy("share").count().collect()]
    assert sum(sizes) == 2000 * 200 and max(sizes) < 5 * 200


@pytest.mark.parametrize("operator", [group_documents, without_repeated_lines])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_extra_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 4, "k")], DOCS + ", n int, lines_removed string")
    assert without_repeated_lines(docs).columns == ["doc_id", "text", "n", "lines_removed"]
    assert without_repeated_lines(docs).select(F.col("n")).first()[0] == 4
