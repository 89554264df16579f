"""Declared schemas of the input tables, so no read ever infers types.

Category codes (``level_1`` .. ``level_3``, survey answers) are declared as strings: a code such
as ``08960`` or ``8E071`` must never be parsed as a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CENSUS = _struct(
    ("record_id", L), ("age", I), ("workclass", S), ("fnlwgt", L), ("education", S),
    ("educational_num", I), ("marital_status", S), ("occupation", S), ("relationship", S),
    ("race", S), ("gender", S), ("capital_gain", I), ("capital_loss", I),
    ("hours_per_week", I), ("native_country", S), ("income", S))

PRODUCTS = _struct(("listing_id", L), ("description", S), ("level_1", S), ("level_2", S),
                   ("level_3", S))

_SURVEY_COLS = (["q1", "q2", "q3", "q4", "q5", "q6", "q7", "q8"]
                + [f"q8_{i}" for i in range(1, 12)]
                + ["q9", "q10", "q11", "q12", "q13"] + [f"q13_{i}" for i in range(1, 10)]
                + ["q14", "q15"] + [f"q15_{i}" for i in range(1, 8)])
SURVEY = _struct(("urn", S), ("submitted_at", TS), *[(c, S) for c in _SURVEY_COLS])

MULTI_SELECT = _struct(("urn", S), *[(f"q7_{k}", I) for k in range(18)])

SURVEY_BENCHMARKS = _struct(("question", S), ("category", S), ("share", D))

WINE_FEATURES = ["alcohol", "malic_acid", "ash", "alcalinity_of_ash", "magnesium",
                 "total_phenols", "flavanoids", "nonflavanoid_phenols", "proanthocyanins",
                 "color_intensity", "hue", "od280_od315", "proline"]
WINE = _struct(("sample_id", L), *[(c, D) for c in WINE_FEATURES], ("cultivar", I))

IMAGE_PIXELS = _struct(("image_id", L), ("split", S), ("label", I),
                       ("pixels", T.ArrayType(T.ShortType())))

IMAGE_FILES = _struct(("path", S), ("modification_time", TS), ("length", L),
                      ("content", T.BinaryType()))

TRAINING_HISTORY = _struct(
    ("run_id", L), ("model_name", S), ("epoch", I), ("loss", D), ("accuracy", D),
    ("val_loss", D), ("val_accuracy", D), ("auc", D), ("val_auc", D), ("logged_at", TS))

MODEL_PREDICTIONS = _struct(
    ("model_name", S), ("fold", I), ("item_id", L), ("actual", I), ("predicted", I),
    ("score", D), ("probabilities", T.ArrayType(T.FloatType())))

TRANSIT_STOPS = _struct(("stop_id", L), ("stop_label", S), ("lat", D), ("lon", D))
TRANSIT_EDGES = _struct(("layer", I), ("src", L), ("dst", L), ("weight", I))

CONVERSATIONS = _struct(("conv_id", L), ("turn", L), ("role", S), ("text", S))
EMBEDDINGS = _struct(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I))

SCHEMAS: dict[str, T.StructType] = {
    "census_records": CENSUS,
    "product_listings": PRODUCTS,
    "survey_responses": SURVEY,
    "survey_multi_select": MULTI_SELECT,
    "survey_benchmarks": SURVEY_BENCHMARKS,
    "wine_samples": WINE,
    "image_pixels": IMAGE_PIXELS,
    "image_files": IMAGE_FILES,
    "photo_files": IMAGE_FILES,
    "training_history": TRAINING_HISTORY,
    "model_predictions": MODEL_PREDICTIONS,
    "transit_stops": TRANSIT_STOPS,
    "transit_edges": TRANSIT_EDGES,
    "conversations": CONVERSATIONS,
    "embeddings": EMBEDDINGS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
