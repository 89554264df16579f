"""Odd tables through every operator that takes documents and returns documents, and the whole pipeline."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.contamination import without_leaks
from tessera.llm.mixing import mix_sources
from tessera.llm.near_copies import one_of_each
from tessera.llm.quality import keep_good
from tessera.llm.repeated_lines import without_repeated_lines

DOCS = "doc_id long, text string, source string, lang string, n_chars long"
HELPERS = ("_id _print _gone _key _c _start _first _n _s _chunk _source _offset _total _ramp _chunks id print at n family "
           "token score found component_id node count input_0 a.b").split()


def prose(rng, n=60):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents (good and junk, copies, a benchmark passage, nulls, one very long text), labels
    and a benchmark."""
    rng = random.Random(11)
    texts = [prose(rng) if i % 2 else "BUY!! NOW!! " * 30 + str(i) for i in range(200)]
    passage = prose(rng, 30)
    texts += [texts[1], texts[3] + " end", prose(rng) + " " + passage + " " + prose(rng), None, "", prose(rng, 60_000)]
    rows = [(i, t, rng.choice(["a", "b", None]), "en", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[5], (None, None, None, None, None)]
    return (spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int"),
            spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string"))


def operators(labels, benchmark):
    return {"quality": lambda d: keep_good(d, labels), "lines": without_repeated_lines, "copies": one_of_each,
            "leaks": lambda d: without_leaks(d, benchmark), "mix": mix_sources}


@pytest.mark.parametrize("name", ["quality", "lines", "copies", "leaks", "mix"])
def test_any_other_column_stays_as_it_is(spark, tables, name):
    docs, labels, benchmark = tables
    run = operators(labels, benchmark)[name]
    marked = docs.select("*", *[F.concat(F.lit(h), F.col("doc_id")).alias(h) for h in HELPERS])
    out = run(marked)
    assert out.columns[:len(marked.columns)] == marked.columns
    rows = out.select("doc_id", *[f"`{h}`" for h in HELPERS]).collect()
    assert rows and all(tuple(r)[1:] == tuple(None if r.doc_id is None else f"{h}{r.doc_id}" for h in HELPERS) for r in rows)
    assert run(marked.limit(0)).count() == 0


def test_the_whole_pipeline(spark, tables, tmp_path):
    docs, labels, benchmark = tables
    for name, table in zip(("documents", "labels", "benchmark"), tables):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns[:5] == docs.columns
    kept = [r.doc_id for r in out.collect()]
    good = set(range(1, 200, 2)) | {205}
    assert len(kept) == len(set(kept)) and set(kept) <= good
    # The mix may have no room for some documents of a source; everything before it keeps all good ones.
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert {r.doc_id for r in docs.select("doc_id").collect()} == good
