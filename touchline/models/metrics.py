"""Regression metrics as aggregate expressions. Unlike MLlib's evaluator, they can be computed per group."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, var_pop, when


def mean_squared_error(label: str, prediction: str) -> Column:
    error = col(label) - col(prediction)
    return avg(error * error)


def rmse(label: str, prediction: str) -> Column:
    return sqrt(mean_squared_error(label, prediction))


def mae(label: str, prediction: str) -> Column:
    return avg(F.abs(col(label) - col(prediction)))


def r_squared(label: str, prediction: str) -> Column:
    """Return 1 - MSE / label variance. For a constant label, return 1 if the predictions are exact and 0 otherwise."""
    mse = mean_squared_error(label, prediction)
    return when(F.min(label) < F.max(label), 1 - mse / var_pop(label)).otherwise(
        (mse == 0).cast("double")
    )
