"""Ridge regression: one model per symbol, or one pooled model for the whole market.

The objective is the sum of squared errors plus alpha times the sum of squared coefficients. The intercept
is not penalized and features are not standardized.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.sql import double, quoted, to_double_array
from barloom.functions.timeline import BY_SYMBOL, SeriesSpec
from barloom.kernels.regression import ridge_path
from barloom.operators.columns import column_name, drop_missing
from barloom.operators.grouped import apply_per_group, to_matrix
from barloom.operators.moments import column_moments
from barloom.operators.splits import expanding_fold, with_split
from barloom.sources.scratch import create_small_df

ALPHAS = tuple(10 ** (-3 + 6 * step / 99) for step in range(100))
N_FOLDS = 5
# Validation errors within this tolerance are treated as tied, and the smallest alpha is selected.
TIE_TOLERANCE = 1e-12
INTERCEPT = "intercept"


def build_design_matrix(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    train_percent: int = 80,
    by: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Assemble rows without missing values into a ``features`` array and ``actual`` target, with split and fold.

    Series with too few training rows for at least one per fold are dropped.
    """
    # Filtering on the keys too gives fitting and scoring identical scans, so Spark reuses the shuffle.
    complete_df = drop_missing(df, [*by.keys, target, *features])
    assembled_df = complete_df.select(
        *by.columns,
        to_double_array(features).alias("features"),
        F.col(target).alias("actual"),
    )
    split_df = with_split(assembled_df, train_percent, by).filter(
        F.col("n_train") > N_FOLDS
    )
    return split_df.select(
        *assembled_df.columns, "split", expanding_fold(N_FOLDS).alias("fold")
    )


def _get_training_rows(design_df: DataFrame) -> DataFrame:
    return design_df.filter(F.col("split") == "train").drop("split")


def _validate_alphas(alphas: Sequence[float]) -> np.ndarray:
    if not len(alphas) or min(alphas) <= 0:
        raise ValueError("ridge needs at least one penalty, and all must be positive")
    return np.sort(np.asarray(alphas, dtype=float))


def _cross_validate(series: pa.Table, alphas: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each alpha's mean MSE over the expanding-window folds, and the index of the best alpha."""
    x = to_matrix(series["features"])
    y = series["actual"].to_numpy()
    fold_ids = series["fold"].to_numpy()
    mse = np.zeros(len(alphas))
    for fold_id in range(N_FOLDS):
        val_idx = np.flatnonzero(fold_ids == fold_id)
        intercepts, coefficients = ridge_path(x[: val_idx[0]], y[: val_idx[0]], alphas)
        mse += np.mean(
            (y[val_idx, None] - x[val_idx] @ coefficients - intercepts) ** 2, axis=0
        )
    mse /= N_FOLDS
    return mse, int(np.argmax(mse <= mse.min() + TIE_TOLERANCE))


def search_alphas(
    design_df: DataFrame, alphas: Sequence[float] = ALPHAS, by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Cross-validate on the training rows, returning ``mean_mse`` and ``is_best`` per series and alpha."""
    alpha_grid = _validate_alphas(alphas)

    def evaluate_alphas(series: pa.Table) -> dict:
        mse, best_idx = _cross_validate(series, alpha_grid)
        indices = np.arange(len(alpha_grid))
        return {
            "alpha_no": indices,
            "alpha": alpha_grid,
            "mean_mse": mse,
            "is_best": indices == best_idx,
        }

    output_schema = "alpha_no int, alpha double, mean_mse double, is_best boolean"
    return apply_per_group(
        _get_training_rows(design_df),
        by.keys,
        evaluate_alphas,
        output_schema,
        order=by.time,
    )


def fit_models(
    design_df: DataFrame, alphas: Sequence[float] = ALPHAS, by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Fit one model per series on its training rows only, using the alpha with the lowest ``cv_mse``."""
    alpha_grid = _validate_alphas(alphas)

    def fit_series(series: pa.Table) -> dict:
        mse, best_idx = _cross_validate(series, alpha_grid)
        intercept, coefficients = ridge_path(
            to_matrix(series["features"]),
            series["actual"].to_numpy(),
            alpha_grid[[best_idx]],
        )
        cv_result = {
            "alpha": alpha_grid[[best_idx]],
            "cv_mse": mse[[best_idx]],
            "n_train": [len(series)],
        }
        return cv_result | {
            "intercept": intercept,
            "coefficients": [coefficients[:, 0]],
        }

    output_schema = "alpha double, cv_mse double, n_train bigint, intercept double, coefficients array<double>"
    return apply_per_group(
        _get_training_rows(design_df), by.keys, fit_series, output_schema, order=by.time
    )


def unpivot_coefficients(
    models: DataFrame, features: Sequence[str], by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Unpivot models to long format, with one ``coefficient`` per series and ``term``."""
    weights = F.array_append("coefficients", F.col("intercept"))
    exploded_df = models.select(
        *by.keys, "n_train", F.posexplode(weights).alias("column_no", "coefficient")
    )
    return exploded_df.select(
        *by.keys,
        column_name([*features, INTERCEPT]).alias("term"),
        "coefficient",
        "n_train",
    )


def prediction_expr(n_features: int) -> Column:
    """Build the prediction for a row joined to its model: ``intercept`` + dot(``features``, ``coefficients``)."""
    return F.expr(
        " + ".join(
            [
                "intercept",
                *(f"features[{i}] * coefficients[{i}]" for i in range(n_features)),
            ]
        )
    )


def predict(
    design_df: DataFrame, models: DataFrame, n_features: int, by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Score each row with its series' model, returning ``actual``, ``predicted`` and ``residual``."""
    scored_df = design_df.join(models, list(by.keys)).withColumn(
        "predicted", prediction_expr(n_features)
    )
    residual = F.col("actual") - F.col("predicted")
    return scored_df.select(
        *by.columns, "split", "alpha", "actual", "predicted", residual.alias("residual")
    )


def fit_pooled(
    train_df: DataFrame, features: Sequence[str], target: str, alpha: float
) -> DataFrame:
    """Fit a single model on all complete rows. Return one coefficient per term, or no terms if there are no rows."""
    moments = column_moments(train_df, [*features, target])
    intercept, coefficients = moments.regress(target, features, alpha)
    terms = (
        zip([*features, INTERCEPT], [*coefficients, intercept], strict=True)
        if moments.n_rows
        else []
    )
    model_rows = [(term, value, moments.n_rows) for term, value in terms]
    return create_small_df(
        train_df.sparkSession,
        model_rows,
        "term string, coefficient double, n_train bigint",
    )


def predict_pooled(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted`` using a model from ``fit_pooled``, which has one row per term."""
    weights = {row.term: row.coefficient for row in model.collect()}
    terms = [double(weights.pop(INTERCEPT, None))]
    terms += [
        f"{double(weight)} * {quoted(feature)}" for feature, weight in weights.items()
    ]
    return df.withColumn("predicted", F.expr(" + ".join(terms)))
