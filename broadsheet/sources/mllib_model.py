"""Load classifiers saved by an external MLlib application."""

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from broadsheet.errors import InputError
from broadsheet.labels import PARTIES
from broadsheet.models.linear import LinearModel
from broadsheet.operators.features import BUCKETS


def load_mllib_classifier(spark: SparkSession, path: str) -> LinearModel:
    """Load a two-class logistic regression over the hash buckets, softmax or binomial.

    Such a folder has no IDF weights, so use the result's `score_vectors` and not its `score`.
    """
    try:
        lr_model = LogisticRegressionModel.read().session(spark).load(path)
    except (Py4JJavaError, PySparkException) as error:
        raise InputError(
            f"{path} holds no logistic regression saved by MLlib"
        ) from error
    if (lr_model.numClasses, lr_model.numFeatures) != (len(PARTIES), BUCKETS):
        raise InputError(
            f"{path}: the classifier has {lr_model.numClasses} classes and {lr_model.numFeatures} "
            f"features instead of {len(PARTIES)} and {BUCKETS}"
        )
    weights = lr_model.coefficientMatrix.toArray()
    intercepts = lr_model.interceptVector.toArray()
    if len(weights) == 1:
        return LinearModel.from_log_odds(np.ones(BUCKETS), weights[0], intercepts[0])
    return LinearModel(PARTIES, np.ones(BUCKETS), weights, intercepts)
