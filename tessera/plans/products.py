"""Product catalogue workload: profile and filter the export, build trigram TF-IDF features,
and fit, store, apply and score a tree of naive Bayes models over the three category levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import normalize_text, seeded_uniform
from tessera.operators import bayes, clean, profile, text
from tessera.session import case_sensitive, parts_for, saved, scratch, source_path, spread, write_table
from tessera.sources.tables import read_table
from tessera.streaming.jobs import FILES_A_BATCH, read_stream, stream_source
from tessera.streaming.sinks import stream_dir, write_epoch

LEVELS = ["level_1", "level_2", "level_3"]
TEXT_COLUMNS = ["description"] + LEVELS
MIN_CLASS_ROWS = 10
CASCADE_SEED = 23


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_listings")


def with_tokens(df: DataFrame) -> DataFrame:
    described = spread(df.filter(F.col("description").isNotNull()), "listing_id")
    return described.withColumns({"normalised": normalize_text("description"),
                                  "tokens": text.tokenize("description")})


def with_trigrams(df: DataFrame) -> DataFrame:
    return with_tokens(df).withColumn("trigrams", text.word_ngrams("tokens", 3))


def product_profile(spark, root):
    """Non-null, null and distinct counts and the most frequent value of each column."""
    return profile.top_values(listings(spark, root), TEXT_COLUMNS)


def rare_class_filter(df: DataFrame, min_rows: int = MIN_CLASS_ROWS) -> DataFrame:
    """Rows with every field present, then level_2 and level_3 classes of at least
    ``min_rows`` rows, counted again after each level."""
    full = clean.drop_missing(df, TEXT_COLUMNS)
    return clean.drop_rare_classes(full, ["level_2", "level_3"], min_rows)


def product_rare_class_filter(spark, root):
    """Listings fit for modelling."""
    return rare_class_filter(listings(spark, root)).select("listing_id", *TEXT_COLUMNS)


def product_normalized_text(spark, root):
    """Normalised description and its word tokens."""
    return with_tokens(listings(spark, root)).select("listing_id", "normalised", "tokens")


def product_trigrams(spark, root):
    """Word trigrams of every description, in order."""
    return with_trigrams(listings(spark, root)).select("listing_id", "trigrams")


def product_vocabulary(spark, root):
    """Every trigram with its document frequency and alphabetical index."""
    return text.vocabulary(with_trigrams(listings(spark, root)), "listing_id", "trigrams")


def product_term_counts(spark, root):
    """Occurrences of each trigram in each description."""
    return text.term_counts(with_trigrams(listings(spark, root)), "listing_id", "trigrams")


def product_tfidf(spark, root):
    """Smoothed, L2-normalised TF-IDF of description trigrams over all listings."""
    df = listings(spark, root)
    parts = parts_for(df)
    # The terms are dealt out once to be counted and once to be put together by listing, always to
    # partitions that fit in memory.
    counts = text.term_counts(with_trigrams(df), "listing_id", "trigrams").repartition(parts, "term")
    n_docs = df.filter(F.col("description").isNotNull()).select(F.count(F.lit(1))).scalar()
    weighed = text.idf_table(text.document_frequency(counts, keep_rows=True), n_docs)
    return text.tfidf(weighed, None, "listing_id", parts)


def product_label_encoding(spark, root):
    """Alphabetical integer code of every category value per level."""
    df = listings(spark, root)
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("level_name"),
                                                 F.col(c).alias("value")) for c in LEVELS])))
    vals = long.filter(F.col("value").isNotNull()).distinct()
    # Distinct codes per level are few (the category tree), so a window per level is small.
    w = Window.partitionBy("level_name").orderBy("value")
    return vals.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def product_missing_fields(spark, root):
    """Every listing that lacks a field, with the names of the fields it lacks. Only null counts as
    missing; blank text is a value."""
    lacking = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in TEXT_COLUMNS]))
    return (listings(spark, root).select("listing_id", *TEXT_COLUMNS, lacking.alias("missing"))
            .filter(F.size("missing") > 0))


def product_level_indicators(spark, root):
    """The top category of every listing as 0/1 indicators, one per category in ascending order.
    Writes the wide table as well: one column per category, named after it."""
    df = listings(spark, root)
    categories = [r[0] for r in df.select("level_1").filter("level_1 IS NOT NULL").distinct().sort("level_1").collect()]
    hits = [F.coalesce(F.col("level_1") == c, F.lit(False)).cast("int") for c in categories]
    with case_sensitive(spark):  # codes may differ in case only
        write_table(df.select("listing_id", *[hit.alias(c) for hit, c in zip(hits, categories)]),
                    source_path(spark, root, "tables", "product_level_columns"))
    return df.select("listing_id", F.array(*hits).cast("array<int>").alias("indicators"))


def product_level_pairs(spark, root):
    """Observed (level_1, level_2) pairs with rows, distinct leaves and siblings."""
    df = listings(spark, root).filter(F.col("level_1").isNotNull() & F.col("level_2").isNotNull())
    pairs = df.groupBy("level_1", "level_2").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_distinct("level_3").cast("bigint").alias("leaves"))
    sib = pairs.groupBy("level_1").agg(F.count(F.lit(1)).cast("bigint").alias("siblings"))
    return pairs.join(sib, "level_1").select("level_1", "level_2", "n", "leaves", "siblings")


def product_stopword_tokens_of(df: DataFrame, stop_words: list[str],
                               stems: DataFrame) -> DataFrame:
    """Description tokens with stop words removed and stems mapped, order kept."""
    toks = with_tokens(df).select("listing_id", "tokens")
    return text.map_tokens(toks, "listing_id", "tokens", stop_words, stems)


# ---- features and the category tree ------------------------------------------------------

def train_features(train: DataFrame, test: DataFrame):
    """TF-IDF features of train and test listings with N, document frequencies and the
    vocabulary taken from the training rows only. Returns (train_features, test_features,
    vocabulary size) with features as (listing_id, term, weight)."""
    n_docs = train.filter(F.col("description").isNotNull()).select(F.count(F.lit(1))).scalar()
    # Every step is saved as Parquet, so that its shuffle files go before the next one starts. The
    # training term counts and the vocabulary aren't needed any more once both weights are known.
    with scratch(train.sparkSession):
        c_tr = saved(text.term_counts(with_trigrams(train), "listing_id", "trigrams"))
        vocab = saved(text.document_frequency(c_tr))
        idf = text.idf_table(vocab, n_docs)
        # Weighting drops the terms that have no idf, those outside the vocabulary.
        c_te = text.term_counts(with_trigrams(test), "listing_id", "trigrams")
        f_tr = saved(text.tfidf(c_tr, idf, "listing_id"), outlives=True)
        f_te = saved(text.tfidf(c_te, idf, "listing_id"), outlives=True)
        return f_tr, f_te, vocab.count()


def tree_labels(train: DataFrame) -> DataFrame:
    """One label row per listing and tree level: (listing_id, level, parent, class)."""
    return train.select("listing_id", F.inline(F.array(
        F.struct(F.lit(1).alias("level"), F.lit("").alias("parent"),
                 F.col("level_1").alias("class")),
        F.struct(F.lit(2).alias("level"), F.col("level_1").alias("parent"),
                 F.col("level_2").alias("class")),
        F.struct(F.lit(3).alias("level"), F.concat_ws("/", "level_1", "level_2").alias("parent"),
                 F.col("level_3").alias("class")))))


def fit_tree(train: DataFrame, f_tr: DataFrame, vocab_size, alpha: float = 1.0):
    """All models of the category tree in one grouped aggregate."""
    return bayes.fit(f_tr, tree_labels(train), "listing_id", vocab_size, alpha)


def cascade(test: DataFrame, f_te: DataFrame, class_terms: DataFrame, classes: DataFrame):
    """Top-down prediction: each predicted parent picks the next level's model. The classes of a
    level are saved, so that later levels don't predict them again."""
    ids = test.select("listing_id")
    r1 = ids.select("listing_id", F.lit(1).alias("level"), F.lit("").alias("parent"))
    p1 = saved(bayes.predict(f_te, r1, class_terms, classes, "listing_id")).withColumnRenamed(
        "predicted", "pred_level_1")
    r2 = p1.select("listing_id", F.lit(2).alias("level"), F.col("pred_level_1").alias("parent"))
    p2 = saved(bayes.predict(f_te, r2, class_terms, classes, "listing_id")).withColumnRenamed(
        "predicted", "pred_level_2")
    paths = p1.join(p2, "listing_id", "left")
    r3 = paths.select("listing_id", F.lit(3).alias("level"),
                      F.concat_ws("/", "pred_level_1", "pred_level_2").alias("parent"))
    p3 = saved(bayes.predict(f_te, r3, class_terms, classes, "listing_id")).withColumnRenamed(
        "predicted", "pred_level_3")
    return ids.join(paths, "listing_id", "left").join(p3, "listing_id", "left")


def fixed_split(df: DataFrame, modulus: int = 5):
    test = F.pmod(F.col("listing_id"), F.lit(modulus)) == 0
    return df.filter(~test), df.filter(test)


def seeded_split(df: DataFrame, seed: int = CASCADE_SEED, test_share: float = 0.2):
    test = seeded_uniform(seed, "listing_id") < test_share
    return df.filter(~test), df.filter(test)


def product_naive_bayes(spark, root):
    """Level-1 category of each test listing from trigram TF-IDF naive Bayes."""
    train, test = fixed_split(saved(rare_class_filter(listings(spark, root))))
    f_tr, f_te, v = train_features(train, test)
    labels = tree_labels(train).filter(F.col("level") == 1)
    ct, cl = bayes.fit(f_tr, labels, "listing_id", v)
    cl = cl.checkpoint()
    routing = test.select("listing_id", F.lit(1).alias("level"), F.lit("").alias("parent"))
    pred = bayes.predict(f_te, routing, ct, cl, "listing_id")
    return test.select("listing_id", F.col("level_1").alias("actual")).join(
        pred, "listing_id", "left")


def _fit_fixed(spark, root):
    """Fit the tree on the fixed split. The fitted tables and the test features are read by
    every cascade level, so they are checkpointed once (to the shared checkpoint folder)."""
    train, test = fixed_split(saved(rare_class_filter(listings(spark, root))))
    f_tr, f_te, v = train_features(train, test)
    ct, cl = fit_tree(train, f_tr, v)
    return train, test, f_te, ct, cl.checkpoint()


def product_hierarchy_predict(spark, root):
    """Full predicted category path of each test listing."""
    _, test, f_te, ct, cl = _fit_fixed(spark, root)
    return cascade(test, f_te, ct, cl).select("listing_id", "pred_level_1", "pred_level_2",
                                              "pred_level_3")


def model_table(class_terms: DataFrame, classes: DataFrame) -> DataFrame:
    """One parameter table for the whole tree, keyed by (level, parent): class rows carry the
    prior and the unseen-term weight, term rows the per-term log ratio."""
    cls = classes.select(*bayes.MODEL, "class", F.lit(None).cast("string").alias("term"),
                         F.lit(None).cast("double").alias("log_ratio"), "log_prior",
                         "log_missing")
    terms = class_terms.select(*bayes.MODEL, "class", "term", "log_ratio",
                               F.lit(None).cast("double").alias("log_prior"),
                               F.lit(None).cast("double").alias("log_missing"))
    return cls.unionByName(terms)


def split_model_table(table: DataFrame):
    """(class_terms, classes) back from a stored model table."""
    classes = table.filter(F.col("term").isNull()).select(*bayes.MODEL, "class", "log_prior",
                                                          "log_missing")
    terms = table.filter(F.col("term").isNotNull()).select(*bayes.MODEL, "class", "term",
                                                           "log_ratio")
    return terms, classes


def product_hierarchy_models(spark, root):
    """Fit every node's model and store the tree as one Parquet table partitioned by level."""
    _, _, _, ct, cl = _fit_fixed(spark, root)
    path = source_path(spark, root, "models", "product_tree")
    model_table(ct, cl).write.mode("overwrite").partitionBy("level").parquet(path)
    return spark.read.parquet(path)


def level_accuracy(test: DataFrame, paths: DataFrame) -> DataFrame:
    """Share of test rows whose predicted path is right down to each level."""
    j = test.select("listing_id", *LEVELS).join(paths, "listing_id")
    ok1 = F.coalesce(F.col("pred_level_1") == F.col("level_1"), F.lit(False))
    ok2 = ok1 & F.coalesce(F.col("pred_level_2") == F.col("level_2"), F.lit(False))
    ok3 = ok2 & F.coalesce(F.col("pred_level_3") == F.col("level_3"), F.lit(False))
    levels = j.agg(F.count(F.lit(1)).alias("n"), F.avg(ok1.cast("double")).alias("a1"),
                   F.avg(ok2.cast("double")).alias("a2"), F.avg(ok3.cast("double")).alias("a3"))
    return levels.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("level"), F.lit(None).cast("string").alias("parent"),
                 F.col("n").cast("bigint").alias("n"), F.col(f"a{k}").alias("accuracy"))
        for k in (1, 2, 3)])))


def branch_accuracy(test: DataFrame, f_te: DataFrame, ct: DataFrame, cl: DataFrame) -> DataFrame:
    """Accuracy of each branch model on the test rows of its actual parent."""
    routed = test.select("listing_id", F.inline(F.array(
        F.struct(F.lit(2).alias("level"), F.col("level_1").alias("parent"),
                 F.col("level_2").alias("actual")),
        F.struct(F.lit(3).alias("level"), F.concat_ws("/", "level_1", "level_2").alias("parent"),
                 F.col("level_3").alias("actual")))))
    scored = _predict_routed(f_te, routed, ct, cl)
    return scored.groupBy("level", "parent").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.coalesce(F.col("predicted") == F.col("actual"), F.lit(False)).cast("double"))
        .alias("accuracy"))


def _predict_routed(f_te, routed, ct, cl) -> DataFrame:
    """Predictions for (listing, level) routes scored together; one route per level."""
    key = F.concat_ws("#", F.col("listing_id").cast("string"), F.col("level").cast("string"))
    r = routed.withColumn("_doc", key)
    feats = r.select("_doc", "listing_id").join(f_te, "listing_id").drop("listing_id")
    pred = bayes.predict(feats, r.select("_doc", "level", "parent"), ct, cl, "_doc")
    return r.join(pred, "_doc", "left").drop("_doc")


def product_hierarchy_accuracy(spark, root):
    """Cascade accuracy per level and accuracy of every branch model on its own rows."""
    _, test, f_te, ct, cl = _fit_fixed(spark, root)
    paths = cascade(test, f_te, ct, cl)
    return level_accuracy(test, paths).unionByName(branch_accuracy(test, f_te, ct, cl))


def product_category_cascade(spark, root, alpha: float = 1.0):
    """End-to-end product job on a seeded 80/20 split: TF-IDF fitted on train, the whole tree
    fitted and stored, predicted paths written, accuracy reported per level."""
    train, test = seeded_split(saved(rare_class_filter(listings(spark, root))))
    f_tr, f_te, v = train_features(train, test)
    ct, cl = fit_tree(train, f_tr, v, alpha)
    path = source_path(spark, root, "models", "product_tree_cascade")
    model_table(ct, cl).write.mode("overwrite").partitionBy("level").parquet(path)
    ct, cl = split_model_table(spark.read.parquet(path))
    paths = write_table(cascade(test, f_te, ct, cl),
                        source_path(spark, root, "tables", "product_predicted_paths"))
    return level_accuracy(test, paths)


# ---- scoring new listings as they arrive ---------------------------------------------------

def save_scoring_models(spark: SparkSession, root: str) -> str:
    """Fit the category tree on the training listings and save all that scoring needs: the idf of
    every known trigram and one parameter table for the tree. Returns their folder."""
    path = source_path(spark, root, "models", "product_scoring")
    train, _ = fixed_split(saved(rare_class_filter(listings(spark, root))))
    with scratch(spark):
        counts = saved(text.term_counts(with_trigrams(train), "listing_id", "trigrams"))
        idf = write_table(text.idf_table(text.document_frequency(counts), train.count()), f"{path}/idf")
        features = saved(text.tfidf(counts, idf, "listing_id"))
        model_table(*fit_tree(train, features, idf.count())).write.mode("overwrite").partitionBy("level").parquet(f"{path}/tree")
    return path


def predict_paths(new: DataFrame, models: str) -> DataFrame:
    """Category paths of listings (``listing_id``, ``description``) by the models saved in the folder
    ``models``. A listing without a known trigram gets the commonest class at every level."""
    spark = new.sparkSession
    idf = spark.read.parquet(f"{models}/idf")
    class_terms, classes = split_model_table(spark.read.parquet(f"{models}/tree"))
    new = saved(new.select("listing_id", "description"))
    counts = text.term_counts(with_trigrams(new), "listing_id", "trigrams", idf)
    features = saved(text.tfidf(counts, idf, "listing_id"))
    return cascade(new, features, class_terms, classes)


def score_new_listings(spark: SparkSession, incoming: DataFrame, models: str, into: str) -> DataFrame:
    """Score the stream ``incoming`` until what has arrived is done, and return the paths predicted so
    far. Every micro-batch writes its paths to ``into``/paths and its listings without a description
    to ``into``/without_description. A later call goes on where this one stopped. A listing that
    arrives again is scored again, and its last path counts."""
    def score(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        write_epoch(batch.filter("description IS NULL"), f"{into}/without_description", epoch_id)
        write_epoch(predict_paths(batch.filter("description IS NOT NULL"), models), f"{into}/paths", epoch_id)
        batch.unpersist()

    (incoming.writeStream.foreachBatch(score).option("checkpointLocation", f"{into}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    levels = [f"pred_{level}" for level in LEVELS]
    schema = "listing_id long, " + ", ".join(f"{c} string" for c in levels) + ", epoch long"
    last = F.max_by(F.struct(*levels), "epoch").alias("path")
    return (spark.read.schema(schema).parquet(f"{into}/paths")
            .groupBy("listing_id").agg(last).select("listing_id", "path.*"))


def product_listing_scoring(spark, root, max_files: int = FILES_A_BATCH):
    """Predict the category path of newly arriving listings (a fifth of the ids) as a stream, with
    models fitted on the others and saved beforehand."""
    models = save_scoring_models(spark, root)
    new = F.pmod(F.col("listing_id"), F.lit(5)) == 0
    incoming = read_stream(spark, root, "product_listings", max_files).filter(new)
    return score_new_listings(spark, incoming, models, stream_dir(spark, "product_scoring", stream_source(root, "product_listings")))


# Reference SQL (DuckDB dialect).

_NORM = "lower(regexp_replace(description, '[^\\p{L}\\p{Nd}\\s\\p{Z}]', '', 'g'))"
_TOKENS = f"list_filter(regexp_split_to_array({_NORM}, '[\\s\\p{{Z}}]+'), lambda t: t <> '')"
_TRI = (f"(SELECT listing_id, {_TOKENS} AS t FROM product_listings WHERE description IS NOT NULL)")
_GRAMS = ("(SELECT listing_id, CASE WHEN len(t) < 3 THEN []::VARCHAR[] ELSE "
          "list_transform(range(1, len(t) - 1), lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2]) "
          "END AS trigrams FROM " + _TRI + ")")

_PRODUCT_SQL = {
    "product_normalized_text": f"SELECT listing_id, {_NORM} AS normalised, {_TOKENS} AS tokens "
                               "FROM product_listings WHERE description IS NOT NULL",
    "product_trigrams": f"SELECT listing_id, trigrams FROM {_GRAMS}",
    "product_term_counts": f"SELECT listing_id, term, COUNT(*) AS count FROM "
                           f"(SELECT listing_id, unnest(trigrams) AS term FROM {_GRAMS}) GROUP BY ALL",
    "product_vocabulary": (
        f"WITH c AS (SELECT term, COUNT(DISTINCT listing_id) AS doc_freq FROM "
        f"(SELECT listing_id, unnest(trigrams) AS term FROM {_GRAMS}) GROUP BY term) "
        "SELECT term, doc_freq, CAST(ROW_NUMBER() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index FROM c"),
    "product_tfidf": (
        f"WITH tc AS (SELECT listing_id, term, COUNT(*) AS cnt FROM "
        f"(SELECT listing_id, unnest(trigrams) AS term FROM {_GRAMS}) GROUP BY ALL), "
        "df AS (SELECT term, COUNT(*) AS d FROM tc GROUP BY term), "
        "n AS (SELECT COUNT(*) AS n FROM product_listings WHERE description IS NOT NULL), "
        "r AS (SELECT listing_id, term, cnt * (ln((1 + n.n) / (1.0 + d)) + 1) AS raw FROM tc JOIN df USING (term), n) "
        "SELECT listing_id, term, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY listing_id)) AS weight FROM r"),
    "product_profile": " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, COUNT({c}) AS non_null, COUNT(*) - COUNT({c}) AS nulls, "
        f"COUNT(DISTINCT {c}) AS distinct_values, "
        f"(SELECT {c} FROM product_listings WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS top, "
        f"(SELECT COUNT(*) FROM product_listings WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS top_n "
        "FROM product_listings" for c in ["description", "level_1", "level_2", "level_3"]),
    "product_rare_class_filter": (
        "WITH a AS (SELECT * FROM product_listings WHERE description IS NOT NULL AND level_1 IS NOT NULL "
        "AND level_2 IS NOT NULL AND level_3 IS NOT NULL), "
        "b AS (SELECT * FROM a WHERE level_2 IN (SELECT level_2 FROM a GROUP BY level_2 HAVING COUNT(*) >= 10)) "
        "SELECT listing_id, description, level_1, level_2, level_3 FROM b "
        "WHERE level_3 IN (SELECT level_3 FROM b GROUP BY level_3 HAVING COUNT(*) >= 10)"),
    "product_label_encoding": " UNION ALL ".join(
        f"SELECT '{c}' AS level_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code "
        f"FROM (SELECT DISTINCT {c} AS v FROM product_listings WHERE {c} IS NOT NULL)"
        for c in ["level_1", "level_2", "level_3"]),
    "product_level_pairs": (
        "WITH p AS (SELECT level_1, level_2, COUNT(*) AS n, COUNT(DISTINCT level_3) AS leaves "
        "FROM product_listings WHERE level_1 IS NOT NULL AND level_2 IS NOT NULL GROUP BY ALL) "
        "SELECT level_1, level_2, n, leaves, COUNT(*) OVER (PARTITION BY level_1) AS siblings FROM p"),
}


PRODUCT_NORMALIZED_TEXT_SQL = _PRODUCT_SQL["product_normalized_text"]
PRODUCT_TRIGRAMS_SQL = _PRODUCT_SQL["product_trigrams"]
PRODUCT_TERM_COUNTS_SQL = _PRODUCT_SQL["product_term_counts"]
PRODUCT_VOCABULARY_SQL = _PRODUCT_SQL["product_vocabulary"]
PRODUCT_TFIDF_SQL = _PRODUCT_SQL["product_tfidf"]
PRODUCT_PROFILE_SQL = _PRODUCT_SQL["product_profile"]
PRODUCT_RARE_CLASS_FILTER_SQL = _PRODUCT_SQL["product_rare_class_filter"]
PRODUCT_LABEL_ENCODING_SQL = _PRODUCT_SQL["product_label_encoding"]
PRODUCT_LEVEL_PAIRS_SQL = _PRODUCT_SQL["product_level_pairs"]
PRODUCT_MISSING_FIELDS_SQL = """
SELECT * FROM (
    SELECT listing_id, description, level_1, level_2, level_3, list_filter([
        CASE WHEN description IS NULL THEN 'description' END, CASE WHEN level_1 IS NULL THEN 'level_1' END,
        CASE WHEN level_2 IS NULL THEN 'level_2' END, CASE WHEN level_3 IS NULL THEN 'level_3' END],
        lambda name: name IS NOT NULL) AS missing
    FROM product_listings)
WHERE len(missing) > 0
"""
