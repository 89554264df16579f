"""Attitudes survey workload: repair and join the two exports, fill gaps, and tabulate answers,
cohorts, agreement scales and the comparison with a published survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import safe_divide
from tessera.operators import clean, profile, tabulate
from tessera.operators import survey as sv
from tessera.session import source_path, write_table
from tessera.sources.tables import SURVEY, read_table

# Five-level agreement scale, in order.
AGREEMENT = ["Strongly disagree", "Disagree", "Neutral", "Agree", "Strongly agree"]
# Knowledge levels of q6, in order; 'None' is a real answer.
KNOWLEDGE = ["None", "A little", "Some", "A lot"]
LIKERT_ITEMS = {**{f"q8_{i}": "q8" for i in range(1, 12)},
                **{f"q15_{i}": "q15" for i in range(1, 8)}}
# Education cohorts by the trimmed, lower-cased q3 (the misspelling is a known variant).
EDU_COHORTS = {"No degree": ["secondary school"],
               "Degree": ["undergraduate", "undergradute", "postgraduate", "doctorate"]}
AGE_COHORTS = {"18-34": ["18-24", "25-34"], "35-54": ["35-44", "45-54"], "55+": ["55+"]}
HEADER_COLUMNS = ["q7", "q8", "q13", "q15"]
# Values that fill a missing answer, per column.
FILL = {"q4": "Other", "q6": "Unknown", "q10": "Neutral",
        **{f"q8_{i}": "Neutral" for i in range(1, 12)},
        **{f"q15_{i}": "Neutral" for i in range(1, 8)},
        "q9": "Missing", "q11": "Missing", **{f"q13_{i}": "Missing" for i in range(1, 10)}}
REAL_OPTIONS = [f"q7_{k}" for k in range(1, 17)]
NONE_OPTION, ALL_OPTION = "q7_17", "q7_18"


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_responses")


def edu_cohort(col="q3"):
    return clean.recode(F.lower(F.trim(F.col(col))), EDU_COHORTS)


def age_cohort(col="q1"):
    return clean.recode(F.col(col), AGE_COHORTS)


def repair_multi_select(export: DataFrame) -> DataFrame:
    """Collapse repeated export rows, rename q7_k to q7_(k+1) all at once, expand 'all of the
    above' and tick 'none' for respondents who ticked nothing."""
    df = export.dropDuplicates(["urn"])
    df = clean.rename_by_position(df, {i: f"q7_{i}" for i in range(1, 19)})
    df = sv.expand_select_all(df, ALL_OPTION, REAL_OPTIONS)
    return sv.flag_no_selection(df, REAL_OPTIONS + [ALL_OPTION], NONE_OPTION)


def survey_multi_select_repair(spark: SparkSession, root: str) -> DataFrame:
    """The repaired multi-answer export, one row per respondent."""
    return repair_multi_select(read_table(spark, root, "survey_multi_select"))


def tidy_responses(main: DataFrame, export: DataFrame) -> DataFrame:
    """One row per respondent: the main answers with header columns dropped and gaps filled,
    joined (left) to the repaired multi-answer export."""
    df = clean.fill_missing(main.drop(*HEADER_COLUMNS), FILL)
    return df.join(repair_multi_select(export), "urn", "left")


def survey_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end survey job; writes the tidy respondent table."""
    out = tidy_responses(responses(spark, root), read_table(spark, root, "survey_multi_select"))
    return write_table(out, source_path(spark, root, "tables", "survey_respondents"))


def survey_multi_response_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Respondents ticking each option of the repaired multi-answer question."""
    rep = survey_multi_select_repair(spark, root)
    return sv.multi_response_frequency(rep, "urn", REAL_OPTIONS + [NONE_OPTION])


def survey_split_multi_answer(spark: SparkSession, root: str) -> DataFrame:
    """Support (q9) and problems (q14) answers, one row per respondent and answer."""
    return sv.split_multi_answer(responses(spark, root), "urn", ["q9", "q14"])


def _likert(spark, root):
    return sv.likert_counts(responses(spark, root), LIKERT_ITEMS, AGREEMENT, fill="Neutral")


def survey_likert_table(spark: SparkSession, root: str) -> DataFrame:
    """Item-by-level counts and percents of the agreement questions, items ranked."""
    return sv.likert_table(_likert(spark, root), "Strongly agree")


def survey_likert_diverging(spark: SparkSession, root: str) -> DataFrame:
    """Diverging-bar extents of every agreement item and level."""
    return sv.likert_diverging(_likert(spark, root), AGREEMENT)


def survey_top_box(spark: SparkSession, root: str) -> DataFrame:
    """Positive, neutral and negative share of each agreement item."""
    return sv.top_box(_likert(spark, root), AGREEMENT[3:], AGREEMENT[2:3], AGREEMENT[:2])


def survey_cohort_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Age cohort by trust answer within each education cohort."""
    df = responses(spark, root).select(edu_cohort().alias("edu_cohort"),
                                       age_cohort().alias("age_cohort"), "q12")
    return sv.cohort_crosstab(df, "edu_cohort", "age_cohort", "q12").select(
        "edu_cohort", "age_cohort", "q12", "n", "percent")


def survey_banner_table(spark: SparkSession, root: str) -> DataFrame:
    """Trust answer against age band, gender and education cohort, stacked."""
    df = responses(spark, root).select("q12", "q1", "q2", edu_cohort().alias("edu"))
    return sv.banner_table(df, "q12", ["q1", "q2", "edu"]).select(
        "answer", "variable", "value", "n", "share", "stacked_share")


def survey_banner_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Support answers by age cohort with each answer's overall share."""
    df = responses(spark, root)
    answers = sv.split_multi_answer(df, "urn", ["q9"]).select("urn", "answer")
    people = df.select("urn", age_cohort().alias("cohort")).join(
        answers.select("urn").distinct(), "urn", "left_semi")
    base_all = people.select(F.count(F.lit(1))).scalar()
    base_cohort = people.filter(F.col("cohort").isNotNull()).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("_base"))
    named = answers.join(people, "urn")
    overall = named.groupBy("answer").agg(F.count(F.lit(1)).alias("_all"))
    per = (named.filter(F.col("cohort").isNotNull()).groupBy("answer", "cohort")
           .agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    return (per.join(base_cohort, "cohort").join(overall, "answer")
            .select("answer", "cohort", "n", (F.col("n") / F.col("_base")).alias("share"),
                    (F.col("_all") / base_all).alias("overall_share")))


def observed_shares(df: DataFrame) -> DataFrame:
    """(question, category, observed_share) for the questions a published survey reports."""
    parts = []
    for q in ("q1", "q2", "q10", "q12"):
        used = df.filter(F.col(q).isNotNull())
        parts.append(tabulate.group_count(used, [q]).select(
            F.lit(q).alias("question"), F.col(q).alias("category"),
            (F.col("n") / tabulate.row_total(used)).alias("observed_share")))
    edu = df.select(edu_cohort().alias("c")).filter(F.col("c").isNotNull())
    parts.append(tabulate.group_count(edu, ["c"]).select(
        F.lit("q3").alias("question"), F.col("c").alias("category"),
        (F.col("n") / tabulate.row_total(edu)).alias("observed_share")))
    named = sv.split_multi_answer(df, "urn", ["q9"])
    base9 = tabulate.row_total(df.filter(F.col("q9").isNotNull()))
    parts.append(named.groupBy("answer").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("q9").alias("question"), F.col("answer").alias("category"),
        (F.col("n") / base9).alias("observed_share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def survey_knowledge_profile(spark: SparkSession, root: str) -> DataFrame:
    """Knowledge answers by gender, education and age as one wide table of shares. Detailed age
    bands are summed into the groups of the published comparison; a share is taken among the
    answer's respondents who told the characteristic."""
    def share(column: str, *values: str):
        return safe_divide(F.count_if(F.col(column).isin(*values)), F.count(column))

    df = responses(spark, root).select(F.coalesce("q6", F.lit("Unknown")).alias("knowledge"), "q1", "q2",
                                       edu_cohort().alias("edu"))
    return (df.groupBy("knowledge").agg(
        F.count("*").alias("respondents"),
        share("q2", "Male").alias("male"), share("q2", "Female").alias("female"),
        share("edu", "Degree").alias("university"), share("edu", "No degree").alias("non_university"),
        share("q1", "18-24", "25-34", "35-44").alias("age_18_44"), share("q1", "45-54").alias("age_45_54"),
        share("q1", "55+").alias("age_55_up"))
        .withColumn("total_share", F.col("respondents") / tabulate.row_total(df))
        .select("knowledge", "respondents", "total_share", "male", "female", "university", "non_university",
                "age_18_44", "age_45_54", "age_55_up"))


def survey_benchmark_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Observed shares beside the published ones, with the gap in points."""
    return sv.compare_to_benchmark(observed_shares(responses(spark, root)),
                                   read_table(spark, root, "survey_benchmarks"))


def survey_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Null count and cardinality (null counted as a value) of every survey column."""
    return profile.column_profile(responses(spark, root), sentinel=None).select(
        "column_name", "nulls", "distinct_values")


def survey_crosstab_share(spark: SparkSession, root: str) -> DataFrame:
    """Gender by trust answer, as shares of the table and of each gender."""
    return tabulate.crosstab_share(responses(spark, root), "q2", "q12")


def survey_category_levels(spark: SparkSession, root: str) -> DataFrame:
    """q6 as an ordered category with its rank."""
    value, rank = clean.as_category("q6", KNOWLEDGE)
    return responses(spark, root).select("urn", value.alias("knowledge"),
                                         rank.alias("knowledge_rank"))


def survey_response_stream(spark: SparkSession, root: str) -> DataFrame:
    """Responses per day and trust answer, tallied as a stream and upserted per key."""
    from tessera.streaming.jobs import survey_response_tally
    return survey_response_tally(spark, root)


# Reference SQL (DuckDB dialect).

_EDU_SQL = ("CASE WHEN lower(trim(q3)) = 'secondary school' THEN 'No degree' "
            "WHEN lower(trim(q3)) IN ('undergraduate', 'undergradute', 'postgraduate', "
            "'doctorate') THEN 'Degree' END")
_AGE_SQL = ("CASE WHEN q1 IN ('18-24', '25-34') THEN '18-34' WHEN q1 IN ('35-44', '45-54') "
            "THEN '35-54' WHEN q1 = '55+' THEN '55+' END")
_REPAIR_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM survey_multi_select), r AS (SELECT urn, "
    + ", ".join(f"q7_{k} AS q7_{k + 1}" for k in range(18)) + " FROM d), e AS (SELECT urn, "
    + ", ".join(f"CASE WHEN q7_18 = 1 THEN 1 ELSE q7_{i} END AS q7_{i}" for i in range(1, 17))
    + ", q7_17, q7_18 FROM r) SELECT urn, "
    + ", ".join(f"q7_{i}" for i in range(1, 17))
    + ", CASE WHEN GREATEST(" + ", ".join(f"q7_{i}" for i in range(1, 17))
    + ", q7_18) = 0 THEN 1 ELSE q7_17 END AS q7_17, q7_18 FROM e")

SURVEY_MULTI_SELECT_REPAIR_SQL = _REPAIR_SQL

SURVEY_MULTI_RESPONSE_FREQUENCY_SQL = (
    f"WITH rep AS ({_REPAIR_SQL}), t AS (SELECT COUNT(*) AS base FROM rep) "
    + " UNION ALL ".join(
        f"SELECT 'q7_{i}' AS option, SUM(q7_{i}) AS n, "
        f"((20000 * SUM(q7_{i}) + MAX(t.base)) // (2 * MAX(t.base))) / 100.0 AS percent "
        f"FROM rep, t" for i in range(1, 18)))

SURVEY_SPLIT_MULTI_ANSWER_SQL = """
SELECT DISTINCT urn, question, answer FROM (
  SELECT urn, question, trim(unnest(string_split(v, ','))) AS answer
  FROM (SELECT urn, 'q9' AS question, q9 AS v FROM survey_responses
        UNION ALL SELECT urn, 'q14', q14 FROM survey_responses) WHERE v IS NOT NULL)
WHERE answer <> ''
"""

_LIKERT_LONG_SQL = (
    "SELECT family, item, level FROM (" + " UNION ALL ".join(
        f"SELECT '{fam}' AS family, '{item}' AS item, COALESCE({item}, 'Neutral') AS level "
        f"FROM survey_responses" for item, fam in LIKERT_ITEMS.items())
    + ") WHERE level IN ('Strongly disagree', 'Disagree', 'Neutral', 'Agree', 'Strongly agree')")
_LEVELS_SQL = ("(VALUES ('Strongly disagree', 1), ('Disagree', 2), ('Neutral', 3), "
               "('Agree', 4), ('Strongly agree', 5)) lv(level, level_rank)")
_ITEMS_SQL = "(VALUES " + ", ".join(f"('{f}', '{i}')" for i, f in LIKERT_ITEMS.items()) \
    + ") it(family, item)"
_LIKERT_COUNTS_SQL = f"""
SELECT it.family, it.item, lv.level, lv.level_rank, COALESCE(c.n, 0) AS n,
       SUM(COALESCE(c.n, 0)) OVER (PARTITION BY it.item) AS tot
FROM {_ITEMS_SQL} CROSS JOIN {_LEVELS_SQL}
LEFT JOIN (SELECT item, level, COUNT(*) AS n FROM ({_LIKERT_LONG_SQL}) GROUP BY ALL) c
  ON c.item = it.item AND c.level = lv.level
"""

SURVEY_LIKERT_TABLE_SQL = f"""
WITH c AS ({_LIKERT_COUNTS_SQL}),
top AS (SELECT family, item, n * 1.0 / tot AS share FROM c WHERE level = 'Strongly agree'),
rk AS (SELECT item, CAST(ROW_NUMBER() OVER (PARTITION BY family ORDER BY share DESC,
         CAST(split_part(item, '_', 2) AS INTEGER)) AS INTEGER) AS item_rank FROM top)
SELECT c.family, c.item, c.level, CAST(c.level_rank AS INTEGER) AS level_rank, c.n,
       ((20000 * c.n + c.tot) // (2 * c.tot)) / 100.0 AS percent, rk.item_rank
FROM c JOIN rk USING (item)
"""

SURVEY_LIKERT_DIVERGING_SQL = f"""
WITH c AS ({_LIKERT_COUNTS_SQL}),
p AS (SELECT item, level, level_rank, 100.0 * n / tot AS pct FROM c),
s AS (SELECT item, level, pct,
        COALESCE(SUM(pct) OVER (PARTITION BY item ORDER BY level_rank
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
        SUM(CASE WHEN level_rank <= 2 THEN pct WHEN level_rank = 3 THEN pct / 2 ELSE 0 END)
          OVER (PARTITION BY item) AS left_part
      FROM p)
SELECT item, level, before - left_part AS bar_start, before - left_part + pct AS bar_end FROM s
"""

SURVEY_TOP_BOX_SQL = f"""
WITH c AS ({_LIKERT_COUNTS_SQL}),
a AS (SELECT item, MAX(tot) AS tot,
        SUM(CASE WHEN level_rank >= 4 THEN n ELSE 0 END) AS pos,
        SUM(CASE WHEN level_rank = 3 THEN n ELSE 0 END) AS neu,
        SUM(CASE WHEN level_rank <= 2 THEN n ELSE 0 END) AS neg FROM c GROUP BY item)
SELECT item, ((20000 * pos + tot) // (2 * tot)) / 100.0 AS positive,
       ((20000 * neu + tot) // (2 * tot)) / 100.0 AS neutral,
       ((20000 * neg + tot) // (2 * tot)) / 100.0 AS negative FROM a
"""

SURVEY_COHORT_CROSSTAB_SQL = f"""
WITH u AS (SELECT {_EDU_SQL} AS edu_cohort, {_AGE_SQL} AS age_cohort, q12
           FROM survey_responses),
v AS (SELECT * FROM u WHERE edu_cohort IS NOT NULL AND age_cohort IS NOT NULL
      AND q12 IS NOT NULL),
c AS (SELECT edu_cohort, age_cohort, q12, COUNT(*) AS n FROM v GROUP BY ALL)
SELECT edu_cohort, age_cohort, q12, n,
       100.0 * n / SUM(n) OVER (PARTITION BY edu_cohort) AS percent FROM c
"""

SURVEY_BANNER_TABLE_SQL = f"""
WITH u AS (SELECT q12 AS answer, q1, q2, {_EDU_SQL} AS edu FROM survey_responses
           WHERE q12 IS NOT NULL),
l AS (SELECT answer, 'q1' AS variable, q1 AS value FROM u UNION ALL
      SELECT answer, 'q2', q2 FROM u UNION ALL SELECT answer, 'edu', edu FROM u),
c AS (SELECT answer, variable, value, COUNT(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT answer, variable, value, n,
       n * 1.0 / SUM(n) OVER (PARTITION BY answer, variable) AS share,
       n * 1.0 / SUM(n) OVER (PARTITION BY answer, variable) / 3 AS stacked_share FROM c
"""

SURVEY_BANNER_ROLLUP_SQL = f"""
WITH a AS (SELECT DISTINCT urn, trim(unnest(string_split(q9, ','))) AS answer
           FROM survey_responses WHERE q9 IS NOT NULL),
a2 AS (SELECT * FROM a WHERE answer <> ''),
p AS (SELECT urn, {_AGE_SQL} AS cohort FROM survey_responses
      WHERE urn IN (SELECT urn FROM a2)),
bc AS (SELECT cohort, COUNT(*) AS base FROM p WHERE cohort IS NOT NULL GROUP BY cohort),
ov AS (SELECT answer, COUNT(*) AS cnt FROM a2 GROUP BY answer),
per AS (SELECT answer, cohort, COUNT(*) AS n FROM a2 JOIN p USING (urn)
        WHERE cohort IS NOT NULL GROUP BY ALL)
SELECT per.answer, per.cohort, per.n, per.n * 1.0 / bc.base AS share,
       ov.cnt * 1.0 / (SELECT COUNT(*) FROM p) AS overall_share
FROM per JOIN bc USING (cohort) JOIN ov USING (answer)
"""

SURVEY_BENCHMARK_COMPARISON_SQL = f"""
WITH r AS (SELECT * FROM survey_responses),
obs AS (
  SELECT 'q1' AS question, q1 AS category, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () AS observed_share
  FROM r WHERE q1 IS NOT NULL GROUP BY q1
  UNION ALL SELECT 'q2', q2, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () FROM r WHERE q2 IS NOT NULL GROUP BY q2
  UNION ALL SELECT 'q10', q10, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () FROM r WHERE q10 IS NOT NULL GROUP BY q10
  UNION ALL SELECT 'q12', q12, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () FROM r WHERE q12 IS NOT NULL GROUP BY q12
  UNION ALL SELECT 'q3', c, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER ()
    FROM (SELECT {_EDU_SQL} AS c FROM r) WHERE c IS NOT NULL GROUP BY c
  UNION ALL SELECT 'q9', answer, COUNT(*) * 1.0 / (SELECT COUNT(*) FROM r WHERE q9 IS NOT NULL)
    FROM (SELECT DISTINCT urn, answer FROM (SELECT urn, trim(unnest(string_split(q9, ','))) AS answer
          FROM r WHERE q9 IS NOT NULL) WHERE answer <> '') GROUP BY answer),
b AS (SELECT DISTINCT question, category, share AS benchmark_share FROM survey_benchmarks),
o AS (SELECT * FROM obs WHERE question IN (SELECT question FROM b))
SELECT COALESCE(o.question, b.question) AS question, COALESCE(o.category, b.category) AS category,
       o.observed_share, b.benchmark_share,
       100.0 * (o.observed_share - b.benchmark_share) AS gap_points
FROM o FULL OUTER JOIN b ON o.question = b.question AND o.category = b.category
"""

SURVEY_CROSSTAB_SHARE_SQL = """
WITH u AS (SELECT q2, q12 FROM survey_responses WHERE q2 IS NOT NULL AND q12 IS NOT NULL),
g AS (SELECT * FROM (SELECT DISTINCT q2 FROM u) CROSS JOIN (SELECT DISTINCT q12 FROM u)),
c AS (SELECT q2, q12, COUNT(*) AS n FROM u GROUP BY ALL),
z AS (SELECT g.q2, g.q12, COALESCE(c.n, 0) AS n FROM g LEFT JOIN c USING (q2, q12))
SELECT q2, q12, n, n * 1.0 / (SELECT COUNT(*) FROM u) AS share_all,
       n * 1.0 / SUM(n) OVER (PARTITION BY q2) AS share_row FROM z
"""

SURVEY_CATEGORY_LEVELS_SQL = """
SELECT urn, CASE WHEN q6 IN ('None', 'A little', 'Some', 'A lot') THEN q6 END AS knowledge,
       CAST(CASE q6 WHEN 'None' THEN 1 WHEN 'A little' THEN 2 WHEN 'Some' THEN 3
                    WHEN 'A lot' THEN 4 END AS INTEGER) AS knowledge_rank
FROM survey_responses
"""

_SURVEY_COLS = SURVEY.fieldNames()
SURVEY_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS nulls, "
    f"COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values "
    f"FROM survey_responses" for c in _SURVEY_COLS)

_FILLED = ", ".join(
    f"COALESCE({c}, '{FILL[c]}') AS {c}" if c in FILL else c
    for c in _SURVEY_COLS if c not in HEADER_COLUMNS)
SURVEY_REPORT_TABLES_SQL = f"""
WITH rep AS ({_REPAIR_SQL})
SELECT {_FILLED}, {", ".join(f"rep.q7_{i}" for i in range(1, 19))}
FROM survey_responses LEFT JOIN rep USING (urn)
"""

SURVEY_RESPONSE_STREAM_SQL = """
SELECT CAST(submitted_at AS DATE) AS day, q12, COUNT(*) AS n FROM survey_responses GROUP BY ALL
"""

_SHARES_SQL = ", ".join(
    f"COUNT(*) FILTER ({c} IN ({values})) / NULLIF(COUNT({c}), 0) AS {name}" for name, c, values in [
        ("male", "q2", "'Male'"), ("female", "q2", "'Female'"), ("university", "edu", "'Degree'"),
        ("non_university", "edu", "'No degree'"), ("age_18_44", "q1", "'18-24', '25-34', '35-44'"),
        ("age_45_54", "q1", "'45-54'"), ("age_55_up", "q1", "'55+'")])
SURVEY_KNOWLEDGE_PROFILE_SQL = f"""
WITH r AS (SELECT COALESCE(q6, 'Unknown') AS knowledge, q1, q2, {_EDU_SQL} AS edu FROM survey_responses)
SELECT knowledge, COUNT(*) AS respondents, COUNT(*) / (SELECT COUNT(*) FROM r) AS total_share, {_SHARES_SQL}
FROM r GROUP BY knowledge
"""
