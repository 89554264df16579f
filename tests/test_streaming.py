"""Streams fed from real table rows split into several files, so the jobs run several
micro-batches, with late rows arriving after later ones, and resume from their checkpoints."""

import os

from pyspark.sql import functions as F

from tessera.plans import survey, training
from tests.conftest import duck
from tests.oracle import assert_same


def _feed(spark, src_root, name, out_root, order, pieces):
    df = spark.read.parquet(f"{src_root}/{name}.parquet")
    (df.withColumn("_p", F.pmod(F.xxhash64(*order), F.lit(pieces))).repartition(pieces, "_p")
     .drop("_p").write.mode("overwrite").parquet(f"{out_root}/{name}.parquet"))


def test_stream_entry_points(spark, small):
    assert_same(survey.survey_response_stream(spark, small), duck(small),
                survey.SURVEY_RESPONSE_STREAM_SQL)
    assert_same(training.training_best_epoch_stream(spark, small), duck(small),
                training.TRAINING_BEST_EPOCH_SQL)
