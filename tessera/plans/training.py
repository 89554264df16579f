"""Training-log workload: resolve restarted epochs, learning curves, best epochs and a
comparison of model designs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import source_path, write_table
from tessera.sources.tables import read_table

METRICS = ["loss", "val_loss", "accuracy", "val_accuracy"]


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "training_history")


def final_lines(df: DataFrame) -> DataFrame:
    """The latest logged line of every (run_id, epoch): a restart re-logs epochs with later
    timestamps. An aggregate (partial on the map side), not a sort of each run."""
    payload = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy("run_id", "epoch").agg(F.max_by(payload, F.col("logged_at")).alias("l"))
            .select("l.*"))


def learning_curves(lines: DataFrame) -> DataFrame:
    """Metrics per run and epoch with their gaps and the epoch-to-epoch change of val_loss."""
    w = Window.partitionBy("run_id").orderBy("epoch")
    return lines.select(
        "run_id", "model_name", "epoch", *METRICS,
        (F.col("val_loss") - F.col("loss")).alias("loss_gap"),
        (F.col("accuracy") - F.col("val_accuracy")).alias("accuracy_gap"),
        (F.col("val_loss") - F.lag("val_loss").over(w)).alias("val_loss_change"))


def best_epochs(lines: DataFrame, monitor: str = "val_loss") -> DataFrame:
    """Per run: the first epoch with the smallest non-NaN ``monitor`` value (what best-only
    checkpointing keeps), the metric there, the last epoch and the epochs since the best."""
    ok = ~F.isnan(F.col(monitor)) & F.col(monitor).isNotNull()
    best = F.min(F.when(ok, F.struct(F.col(monitor).alias("v"), F.col("epoch").alias("e"),
                                     F.col("val_accuracy").alias("a"))))
    agg = lines.groupBy("run_id").agg(F.max("model_name").alias("model_name"),
                                      best.alias("b"), F.max("epoch").alias("last_epoch"))
    return agg.select("run_id", "model_name", F.col("b.e").alias("best_epoch"),
                      F.col("b.v").alias(f"best_{monitor}"),
                      F.col("b.a").alias("val_accuracy_at_best"), "last_epoch",
                      (F.col("last_epoch") - F.col("b.e")).alias("epochs_since"))


def training_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Learning curves after resolving restarts; writes the curves table."""
    out = learning_curves(final_lines(history(spark, root)))
    return write_table(out, source_path(spark, root, "tables", "training_curves"))


def training_best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Best validation-loss epoch of every run."""
    return best_epochs(final_lines(history(spark, root)))


def training_model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs, diverged runs and mean best-epoch validation accuracy per model design."""
    lines = final_lines(history(spark, root))
    nan = F.isnan("loss") | F.isnan("val_loss")
    runs = lines.groupBy("run_id").agg(F.max("model_name").alias("model_name"),
                                       F.max(nan.cast("int")).alias("_div"))
    best = best_epochs(lines).select("run_id", "val_accuracy_at_best", "best_epoch")
    j = runs.join(best, "run_id")
    return j.groupBy("model_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.sum("_div").cast("bigint").alias("diverged_runs"),
        F.avg(F.when(F.col("best_epoch").isNotNull(), F.col("val_accuracy_at_best")))
        .alias("mean_best_val_accuracy"))


def training_best_epoch_stream(spark: SparkSession, root: str) -> DataFrame:
    """Best epochs kept current from the log read as a stream, upserted per run."""
    from tessera.streaming.jobs import training_best_epoch_live
    return training_best_epoch_live(spark, root)


# Reference SQL (DuckDB dialect).

_FINAL = """
(SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn
                FROM training_history) WHERE rn = 1)
"""

TRAINING_HISTORY_REPORT_SQL = f"""
SELECT run_id, model_name, epoch, loss, val_loss, accuracy, val_accuracy,
       val_loss - loss AS loss_gap, accuracy - val_accuracy AS accuracy_gap,
       val_loss - LAG(val_loss) OVER (PARTITION BY run_id ORDER BY epoch) AS val_loss_change
FROM {_FINAL}
"""

TRAINING_BEST_EPOCH_SQL = f"""
WITH f AS {_FINAL},
ok AS (SELECT * FROM f WHERE NOT isnan(val_loss)),
b AS (SELECT run_id, MIN(val_loss) AS best_val_loss FROM ok GROUP BY run_id),
be AS (SELECT ok.run_id, MIN(ok.epoch) AS best_epoch, MIN(b.best_val_loss) AS best_val_loss
       FROM ok JOIN b ON ok.run_id = b.run_id AND ok.val_loss = b.best_val_loss GROUP BY ok.run_id),
ba AS (SELECT be.*, f.val_accuracy AS val_accuracy_at_best FROM be
       JOIN f ON f.run_id = be.run_id AND f.epoch = be.best_epoch),
r AS (SELECT run_id, MAX(model_name) AS model_name, MAX(epoch) AS last_epoch FROM f GROUP BY run_id)
SELECT r.run_id, r.model_name, ba.best_epoch, ba.best_val_loss, ba.val_accuracy_at_best,
       r.last_epoch, r.last_epoch - ba.best_epoch AS epochs_since
FROM r LEFT JOIN ba USING (run_id)
"""

TRAINING_MODEL_SUMMARY_SQL = f"""
WITH best AS ({TRAINING_BEST_EPOCH_SQL}),
f AS {_FINAL},
d AS (SELECT run_id, MAX(CASE WHEN isnan(loss) OR isnan(val_loss) THEN 1 ELSE 0 END) AS div
      FROM f GROUP BY run_id)
SELECT model_name, COUNT(*) AS runs, SUM(div) AS diverged_runs,
       AVG(val_accuracy_at_best) FILTER (WHERE best_epoch IS NOT NULL) AS mean_best_val_accuracy
FROM best JOIN d USING (run_id) GROUP BY model_name
"""

TRAINING_BEST_EPOCH_STREAM_SQL = TRAINING_BEST_EPOCH_SQL
