"""Groups of near-identical documents by the Jaccard similarity of their word runs.

Candidates come from an index of each document's rarest word runs. Documents that share an entry
are compared as a family with one of them, the pivot, as reference: once every member's
differences from the pivot are known, the overlap of any two members follows from the overlap of
those differences. Members are ordered by size, so each block of them skips all that are too
short or too long to match.

A crowded family is first compared with one of its members, the lead. Documents similar to the lead
are one group already and needn't meet each other; only the others still meet everyone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.set_join import families, head_length, in_blocks
from tessera.llm.storage import saved, scratch
from tessera.llm.words import mixed, shingle_hashes
from tessera.operators.graph import component_labels
from tessera.operators.joins import broadcast_if_small

WIDTH = 5
SLACK = 16
BLOCK = 1000
COLUMNS_AT_ONCE = 4096
#: Texts whose word runs a task holds in memory at a time.
TEXTS_AT_ONCE = 500


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each sorted token set, the smallest index of a set that it is linked to, directly or
    not, by similarities of 0.8 or more."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    pivot = sets[order[len(order) // 2]]
    apart = [np.setxor1d(sets[i], pivot, assume_unique=True) for i in order]
    away = np.array([len(d) for d in apart])
    tokens, column, seen = np.unique(np.concatenate(apart), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(apart)), away)
    # A difference that only one member has is in no overlap.
    useful = np.flatnonzero(seen > 1)
    place = np.full(len(tokens), -1)
    place[useful] = np.arange(len(useful))
    column = place[column]
    row, column = row[column >= 0], column[column >= 0]
    label = np.arange(len(sets))
    links = []
    for a in range(0, len(order), 256):
        b = min(a + 256, len(order))
        stop = int(np.searchsorted(sizes, sizes[b - 1] * 5 / 4, "right"))
        both = np.zeros((b - a, stop - a))
        for c in range(0, len(useful), COLUMNS_AT_ONCE):
            here = (column >= c) & (column < c + COLUMNS_AT_ONCE) & (row >= a) & (row < stop)
            part = np.zeros((stop - a, min(COLUMNS_AT_ONCE, len(useful) - c)), np.float32)
            part[row[here] - a, column[here] - c] = 1
            both += part[:b - a] @ part.T
        total = sizes[a:b, None] + sizes[None, a:stop]
        overlap = (total - away[a:b, None] - away[None, a:stop] + 2 * both) / 2
        i, j = np.nonzero(9 * overlap >= 4 * total)
        links.append((order[i + a], order[j + a]))
    while True:
        before = label.copy()
        for i, j in links:
            np.minimum.at(label, i, label[j])
            np.minimum.at(label, j, label[i])
        if (before == label).all():
            return label


def like_the_lead(group: pd.DataFrame) -> pd.DataFrame:
    """The rows of ``group`` with a similarity of 0.8 or more to its ``is_lead`` row."""
    lead = group[group.is_lead].iloc[0]
    first, rest = np.frombuffer(lead.tokens, np.uint64), group[~group.is_lead & (group.id != lead.id)]
    sets = [np.frombuffer(t, np.uint64) for t in rest.tokens]
    similar = [9 * np.isin(s, first, assume_unique=True).sum() >= 4 * (len(s) + len(first)) for s in sets]
    ids = rest.id[np.array(similar, bool)]
    return pd.DataFrame({"u": ids, "v": lead.id})


def dealt_out(members: DataFrame, known: DataFrame) -> DataFrame:
    """(``id``, ``family``, ``low``, ``high``): the rows to compare in one go. Families of one block
    are compared whole. In others, each block meets each block of the open rows, those that
    ``known`` (``u``, ``family``) doesn't link to the family's lead."""
    crowded = members.filter("blocks > 1")
    rest = crowded.join(known.select(F.col("u").alias("id"), "family"), ["id", "family"], "left_anti")
    lead = crowded.groupBy("family").agg(F.min("id").alias("id"))
    rest = saved(rest.join(lead, ["id", "family"], "left_anti").select("id", "family", "blocks"))
    sizes = rest.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("open_blocks"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    all_rows = crowded.join(sizes, "family").select("id", "family", F.col("own").alias("low"), each("open_blocks").alias("high"))
    open_rows = rest.join(sizes, "family").select(
        "id", "family", each("blocks").alias("low"), F.pmod(F.xxhash64(F.lit(1), "id"), F.col("open_blocks")).cast("int").alias("high"))
    whole = members.filter("blocks = 1").select("id", "family", F.lit(0).alias("low"), F.lit(0).alias("high"))
    return whole.unionByName(all_rows).unionByName(open_rows)


def _grouped(docs: DataFrame) -> DataFrame:
    """``group_documents``, still reading its intermediate tables."""
    docs = docs.select("doc_id", "text")

    def describe(batches):
        for b in (batch[at:at + TEXTS_AT_ONCE] for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            sets = [shingle_hashes(t, WIDTH) for t in b.text]
            yield pd.DataFrame({"doc_id": b.doc_id.astype("Int64"), "n": [len(s) for s in sets],
                                "print_a": [int(s.sum().view(np.int64)) for s in sets],
                                "print_b": [int(np.bitwise_xor.reduce(mixed(s)).view(np.int64)) for s in sets],
                                "head": [s[:head_length(len(s), SLACK)].view(np.int64) for s in sets]})

    # Tokens are unsigned and ascending; any order that all sets share serves.
    described = saved(docs.mapInPandas(
        describe, "doc_id long, n long, print_a long, print_b long, head array<long>"))
    usable = described.filter("n > 0 AND doc_id IS NOT NULL")
    equal = usable.groupBy("print_a", "print_b", "n").agg(F.min("doc_id").alias("first"))
    equal = saved(equal)
    first = broadcast_if_small(equal.select(F.col("first").alias("id")).distinct())
    distinct = usable.select(F.col("doc_id").alias("id"), "n", "head").join(first, "id", "left_semi")
    members = saved(in_blocks(families(distinct, SLACK), BLOCK))

    def load(batches):
        for b in (batch[at:at + TEXTS_AT_ONCE] for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            yield pd.DataFrame({"id": b.doc_id, "tokens": [shingle_hashes(t, WIDTH).tobytes() for t in b.text]})

    def tokens_of(rows: DataFrame) -> DataFrame:
        wanted = broadcast_if_small(rows.select(F.col("id").alias("doc_id")).distinct())
        return docs.join(wanted, "doc_id", "left_semi").mapInPandas(load, "id long, tokens binary")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id").sort_values("id", ignore_index=True)
        label = linked_sets([np.frombuffer(t, np.uint64) for t in group.tokens])
        ids = group.id.to_numpy()
        return pd.DataFrame({"u": ids, "v": ids[label]})[label != np.arange(len(ids))]

    crowded = members.filter("blocks > 1")
    leads = crowded.groupBy("family").agg(F.min("id").alias("id"), F.first("blocks").alias("blocks"))
    leads = leads.select("id", "family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("own"), F.lit(True).alias("is_lead"))
    meeting = crowded.select("id", "family", "own", F.lit(False).alias("is_lead")).unionByName(leads)
    known = saved(meeting.join(tokens_of(crowded), "id").groupBy("family", "own")
                  .applyInPandas(lambda key, group: like_the_lead(group).assign(family=key[0]), "u long, v long, family long"))
    links = saved(dealt_out(members, known).join(tokens_of(members), "id").groupBy("family", "low", "high")
                  .applyInPandas(compare, "u long, v long"))
    links = links.unionByName(known.select("u", "v"))
    same = (usable.join(equal, ["print_a", "print_b", "n"]).filter(F.col("doc_id") != F.col("first"))
            .select(F.col("doc_id").alias("u"), F.col("first").alias("v")))
    labels = component_labels(links.unionByName(same))
    return (described.join(labels, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def group_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles`` (distinct runs of five words;
    a shorter text is one run) and ``component_id`` (smallest ``doc_id`` reachable over pairs
    with a similarity of 0.8 or more, its own included).

    Null, empty and blank texts have no runs and link with nothing; a row without an id links
    with nothing either. Rows that share an id are one document of the graph. Of documents with
    equal runs only the one with the smallest id is compared with others. A family of over 1000
    documents is compared block by block in separate tasks, see ``dealt_out``."""
    with scratch(docs.sparkSession):
        return saved(_grouped(docs), outlives=True)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id. Of
    rows that share an id one stays; rows without an id all stay."""
    names = [F.col(f"`{c}`") for c in docs.columns]
    groups = group_documents(docs)
    later = broadcast_if_small(groups.filter(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct())
    repeated = broadcast_if_small(groups.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count().filter("count > 1")
                                  .select("doc_id"))
    kept = docs.join(later, "doc_id", "left_anti")
    single = kept.join(repeated, "doc_id", "left_anti").select(*names)
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*names))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-identical documents over all texts."""
    return group_documents(spark.read.parquet(f"{root}/documents.parquet"))
