"""Logistic regression on hashed TF-IDF features."""

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.errors import TrainingError
from broadsheet.functions.scores import has_party_label
from broadsheet.labels import LABEL_NAMES, PARTIES
from broadsheet.models.linear import LinearModel
from broadsheet.models.packing import PackedFeatures, pack_features
from broadsheet.models.wide_softmax import fit_wide_softmax
from broadsheet.operators.features import BUCKETS

MAX_ITERATIONS = 100
TOLERANCE = 1e-6

# MLlib's passes are faster, but each collects a gradient to the driver: about 220 MB in total for
# this many coefficients. Larger models are fitted on the executors.
MAX_COLLECTED_COEFFICIENTS = BUCKETS

_PRECONDITIONER_VALUE = 1e9
# MLlib scans the full gradient once per row block, and the default block is smaller than the gradient.
_BLOCK_MB = 16.0


def count_rows_by_label(df: DataFrame) -> dict[float, int]:
    """Return the row count for each known label code present in `df`."""
    counts = (
        df.where(F.col("issue_label").isin(*LABEL_NAMES)).groupBy("issue_label").count()
    )
    return dict(counts.collect())


def fit_classifier(
    train_df: DataFrame, idf: np.ndarray, penalty: float = 0.0, n_models: int = 1
) -> LinearModel:
    """Fit the binary party classifier on rows whose `features` were weighted with `idf`.

    Rows with other labels are ignored. Raises TrainingError if a party has no rows.
    Jobs that fit several unpenalized models should pass the count as `n_models`, so that the models
    share a single limit on the gradient data collected to the driver.
    """
    party_df = train_df.where(has_party_label())
    label_counts = count_rows_by_label(party_df)
    missing = [
        f"{label:.0f} ({LABEL_NAMES[label]})"
        for label in PARTIES
        if label not in label_counts
    ]
    if missing:
        raise TrainingError(f"The training rows lack label {' and '.join(missing)}.")
    packed = pack_features(party_df)
    if penalty:
        return fit_penalized(packed, idf, penalty)
    return _fit_softmax(packed, idf, PARTIES, n_models)


def fit_multiclass_classifier(train_df: DataFrame, idf: np.ndarray) -> LinearModel:
    """Fit a classifier over all labels present. Raises TrainingError if there are fewer than two."""
    labels = tuple(sorted(count_rows_by_label(train_df)))
    if len(labels) < 2:
        raise TrainingError("The training rows have fewer than two labels.")
    return _fit_softmax(pack_features(train_df), idf, labels)


def _fit_softmax(
    packed: PackedFeatures,
    idf: np.ndarray,
    labels: tuple[float, ...],
    n_models: int = 1,
) -> LinearModel:
    """Fit unpenalized softmax regression with an intercept and standardized features."""
    label_index = F.array_position(F.lit(list(labels)), F.col("issue_label")) - 1
    train_df = packed.rows.withColumn("label", label_index)
    # A binary model needs only one log-odds vector, which is equivalent and halves the cost.
    n_vectors = 1 if len(labels) == 2 else len(labels)
    if n_models * n_vectors * len(packed.buckets) > MAX_COLLECTED_COEFFICIENTS:
        train_df = train_df.coalesce(packed.tasks)
        model_params = fit_wide_softmax(
            train_df, len(labels), MAX_ITERATIONS, TOLERANCE
        )
    else:
        estimator = LogisticRegression(
            family="auto",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            maxBlockSizeInMB=_BLOCK_MB,
        )
        model_params = _extract_coefficients(
            estimator.fit(train_df.coalesce(packed.tasks_per_pass))
        )
    return _build_linear_model(*model_params, packed, idf, labels)


def fit_penalized(
    packed: PackedFeatures, idf: np.ndarray, penalty: float, max_iterations: int = 1000
) -> LinearModel:
    """Fit L2-regularized logistic regression on party-labelled rows.

    Minimizes the mean log loss plus `penalty` / 2 * sum(weight ** 2). The features are not
    standardized and the intercept is not penalized. Raises TrainingError if the solver does not
    converge within `max_iterations`.
    """
    estimator = LogisticRegression(
        family="binomial",
        labelCol="issue_label",
        weightCol="row_weight",
        regParam=penalty,
        standardization=False,
        maxIter=max_iterations + 1,
        tol=TOLERANCE,
        maxBlockSizeInMB=_BLOCK_MB,
    )
    train_df = packed.rows.withColumn("row_weight", F.lit(1.0)).unionByName(
        _build_preconditioner_row(packed, penalty)
    )
    model = estimator.fit(train_df.coalesce(packed.tasks_per_pass))
    if model.summary.totalIterations > max_iterations:
        raise TrainingError(
            f"Penalty {penalty} did not converge in {max_iterations} iterations."
        )
    return _build_linear_model(*_extract_coefficients(model), packed, idf, PARTIES)


def _build_preconditioner_row(packed: PackedFeatures, penalty: float) -> DataFrame:
    """Build a synthetic row that preconditions the solver without changing the optimum.

    MLlib always scales features by their standard deviation during optimization. For rare words
    this is tiny, so the penalty is ill-conditioned and a fit takes hundreds of passes, more as the
    data grows. This row's large values add 4 * penalty to every variance, which evens out the
    curvature. Its sample weight is small enough to change the gradient by less than 1e-7.
    """
    row_weight = 4 * penalty * packed.rows.count() / _PRECONDITIONER_VALUE**2
    values = F.array_repeat(
        F.lit(_PRECONDITIONER_VALUE) + F.col("id"), len(packed.buckets)
    )
    return packed.rows.sparkSession.range(1, numPartitions=1).select(
        F.lit(PARTIES[0]).alias("issue_label"),
        array_to_vector(values).alias("features"),
        F.lit(row_weight).alias("row_weight"),
    )


def _extract_coefficients(
    model: LogisticRegressionModel,
) -> tuple[np.ndarray, np.ndarray]:
    return model.coefficientMatrix.toArray(), model.interceptVector.toArray()


def _build_linear_model(
    coefficients: np.ndarray,
    intercepts: np.ndarray,
    packed: PackedFeatures,
    idf: np.ndarray,
    labels: tuple[float, ...],
) -> LinearModel:
    weights = packed.unpack(coefficients)
    if len(labels) == 2:
        return LinearModel.from_log_odds(idf, weights[0], intercepts[0], labels)
    return LinearModel(labels, idf, weights, intercepts)
