"""Batch scoring with a caller's model and the small neural and linear heads MLlib offers."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column
from pyspark.sql import types as T

# Ship this module's kernels to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def batch_score(features: Column, make_predict_fn: Callable, n_features: int,
                batch_size: int = 256) -> Column:
    """Apply a caller's trained model to every row in Arrow batches.

    ``make_predict_fn()`` is called once per Python worker and returns a function from a
    (batch, n_features) float array to class probabilities (batch, classes). The result is a
    struct of ``probabilities`` and the first most probable class ``predicted``."""
    def make():
        predict = make_predict_fn()

        def run(x: np.ndarray):
            probs = np.asarray(predict(x), dtype=np.float64)
            return {"probabilities": probs, "predicted": probs.argmax(axis=1).astype(np.int32)}
        return run

    ret = T.StructType([T.StructField("probabilities", T.ArrayType(T.DoubleType())),
                        T.StructField("predicted", T.IntegerType())])
    udf = predict_batch_udf(make, return_type=ret, batch_size=batch_size,
                            input_tensor_shapes=[[n_features]])
    return udf(features)


def centroid_softmax(centroids: np.ndarray, temperature: float = 1.0) -> Callable:
    """A predict function from class centroids: softmax of negative squared distances."""
    c = np.asarray(centroids, dtype=np.float64)

    def predict(x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=np.float64).reshape(len(x), -1)
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        z = -d / temperature
        z -= z.max(axis=1, keepdims=True)
        e = np.exp(z)
        return e / e.sum(axis=1, keepdims=True)
    return predict
