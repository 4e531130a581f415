"""The points model: a feature encoder and MLlib gradient-boosted trees, fitted and saved together."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    from_json,
    lit,
    stddev_pop,
    struct,
    to_json,
)

from touchline.models.binned import fit_binned
from touchline.models.encoding import (
    indicator_values,
    category_levels_agg,
    scaling_stats_agg,
    numeric_input_columns,
    scaled_numerics_sql,
    ordinal_codes_sql,
    tree_indicators,
    with_sparse_vector,
)
from touchline.models.scoring import make_block_scorer
from touchline.operators.player_form import form_columns
from touchline.operators.training import DEFAULT_WINDOW, LABEL, filter_labelled
from touchline.schemas import CATEGORICAL_COLUMNS, FACT_KEY
from touchline.scratch import checkpoint
from touchline.session import WeightedSemaphore
from touchline.sources import files

PREDICTION = "predicted_points"

# Fill value for missing numeric features. It is far below any standardised value, so a split can isolate it.
_MISSING_SENTINEL = -1e9
_MAX_BINS = 64

# Boosting scans the data once per tree level, so tasks with fewer rows than this are mostly overhead.
_SINGLE_TASK_ROWS = 12_000

# Above this row count, the cost of scanning the data outweighs job startup overhead.
_ROWS_OF_A_LARGE_FIT = 500_000
_TWELVE_TASK_ROWS = 5_000_000

# Each fit caches its own copy of the training data. Copies that spill to disk are re-read at every tree level.
MAX_ROWS_SETTING = "spark.touchline.boosting.maxConcurrentRows"
_DEFAULT_MAX_ROWS = 16_000_000
_fit_row_limiter = WeightedSemaphore()


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. ``min_leaf_rows`` is an absolute minimum, independent of the training set size.

    MLlib does not regularise leaf values, so the minimum leaf size limits overfitting instead.
    """

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    min_leaf_rows: int = 100
    seed: int = 0

    def regressor(self) -> GBTRegressor:
        # MLlib's trees fit the gradient of (y - p)^2, which is twice the residual.
        return GBTRegressor(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate / 2,
            lossType="squared",
            maxBins=_MAX_BINS,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


@dataclass(frozen=True)
class FeatureEncoder:
    """A feature encoding fitted on one training set, held as plain values with their Spark data type.

    A saved encoding without the ``paired`` flag uses one indicator per level.
    """

    numbers: Sequence[str]
    values: dict
    data_type: str
    paired: bool = False

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column. Rows with missing numeric values or unseen categories are kept."""
        encoding = from_json(lit(json.dumps(self.values)), self.data_type)
        indicators = [
            sql for _, sql in tree_indicators(self.values["levels"], self.paired)
        ]
        features = array_to_vector(
            F.expr(
                f"array({', '.join(indicators + scaled_numerics_sql(self.numbers, _MISSING_SENTINEL))})"
            )
        )
        return (
            df.withColumn("scales", encoding["scales"])
            .withColumn("features", features)
            .drop("scales")
        )

    def compact(self, df: DataFrame) -> DataFrame:
        """Return the features in compact form (one column per input, categoricals ordinal-encoded), then ``label``."""
        compact_df = self._with_learned(df).selectExpr(*self._compact_sql(), "label")
        return compact_df.toDF(*self.compact_columns(), "label")

    def encode_compactly(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as an array of the compact columns."""
        features = F.expr(f"array({', '.join(self._compact_sql())})")
        return (
            self._with_learned(df)
            .withColumn("features", features)
            .drop("levels", "scales")
        )

    def compact_columns(self) -> list[str]:
        return [*CATEGORICAL_COLUMNS, *self.numbers]

    def compact_slots(self) -> list[tuple[str, list[float] | None]]:
        """Return each feature slot's compact column and, for an indicator, its value for each ordinal code."""
        return [
            *indicator_values(self.values["levels"], self.paired),
            *((name, None) for name in self.numbers),
        ]

    def slot_inputs(self) -> list[str]:
        """Return the input column name for each slot in ``features``."""
        return [
            *(name for name, _ in tree_indicators(self.values["levels"], self.paired)),
            *self.numbers,
        ]

    def _with_learned(self, df: DataFrame) -> DataFrame:
        encoding = from_json(lit(json.dumps(self.values)), self.data_type)
        return df.withColumns(
            {field: encoding[field] for field in ("levels", "scales")}
        )

    def _compact_sql(self) -> list[str]:
        return [
            *ordinal_codes_sql(),
            *scaled_numerics_sql(self.numbers, _MISSING_SENTINEL),
        ]


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, labelled training data that can be reused across fits. Large sets are fitted in ``compact`` form."""

    encoder: FeatureEncoder
    matrix: DataFrame
    num_rows: int
    label_mean: float
    label_deviation: float
    label: str
    compact: DataFrame | None = None


def fitting_tasks(num_rows: int) -> int:
    """Return the number of partitions to use for a fit.

    Tasks shuffle histograms all-to-all at every tree level, so large fits use large partitions. Their
    partition count is a multiple of 12, which divides evenly across common core counts.
    """
    if num_rows > _ROWS_OF_A_LARGE_FIT:
        return 12 * math.ceil(num_rows / _TWELVE_TASK_ROWS)
    return math.ceil((num_rows / _SINGLE_TASK_ROWS) ** (2 / 3))


def fitting_order(num_rows: int, window: int = DEFAULT_WINDOW) -> list[str]:
    """Return the within-partition sort columns. Scans are faster when adjacent rows follow the same tree path."""
    locality_cols = form_columns(window, [LABEL, "value", "selected_by_percent"])
    return [*locality_cols, *FACT_KEY] if num_rows > _ROWS_OF_A_LARGE_FIT else FACT_KEY


def compute_training_stats(
    train_df: DataFrame, numeric_cols: Sequence[str], label: str
) -> DataFrame:
    """Return one row with the fitted ``encoding``, the row count, and the mean and standard deviation of ``label``.

    Levels are aggregated separately from distinct values. Sharing an aggregate with the numeric statistics
    would prevent code generation for those statistics.
    """
    levels_df = (
        train_df.select(*CATEGORICAL_COLUMNS).distinct().agg(category_levels_agg())
    )
    agg_exprs = {
        "num_rows": count("*"),
        "label_mean": avg(label),
        "label_deviation": stddev_pop(label),
    }
    stats_df = train_df.agg(
        scaling_stats_agg(numeric_cols),
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )
    return stats_df.select(
        struct(levels_df.scalar().alias("levels"), "scales").alias("encoding"),
        *agg_exprs,
    )


def prepare_training_set(
    train_df: DataFrame, label: str = LABEL, window: int = DEFAULT_WINDOW
) -> TrainingSet | None:
    """Fit the encoder on the labelled rows of ``train_df`` and encode them. Return None if there are none.

    MLlib picks split candidates from a seeded sample. Rows are repartitioned by key and sorted deterministically
    so that the sample, and therefore the model, does not depend on the storage layout or the cluster.
    """
    train_df = filter_labelled(train_df, label)
    numeric_cols = numeric_input_columns(window)
    stats_df = compute_training_stats(train_df, numeric_cols, label)
    encoding_json, num_rows, mean, stddev = stats_df.withColumn(
        "encoding", to_json("encoding")
    ).first()
    if num_rows == 0:
        return None
    encoder = FeatureEncoder(
        numeric_cols,
        json.loads(encoding_json, parse_float=_round_for_determinism),
        dict(stats_df.dtypes)["encoding"],
        paired=True,
    )

    sorted_df = train_df.repartition(
        fitting_tasks(num_rows), *FACT_KEY
    ).sortWithinPartitions(*fitting_order(num_rows, window))
    input_df = sorted_df.select(
        *CATEGORICAL_COLUMNS, *numeric_cols, col(label).cast("double").alias("label")
    )
    if num_rows > _ROWS_OF_A_LARGE_FIT:
        input_df = checkpoint(input_df)
        matrix = encoder.encode(input_df).select("features", "label")
        return TrainingSet(
            encoder, matrix, num_rows, mean, stddev, label, encoder.compact(input_df)
        )
    encoded_df = with_sparse_vector(
        encoder.encode(input_df), "features", len(encoder.slot_inputs())
    )
    # Truncate the lineage, or each of the hundreds of boosting stages would serialise the whole feature plan.
    matrix = checkpoint(encoded_df.select("features", "label"))
    return TrainingSet(encoder, matrix, num_rows, mean, stddev, label)


def _round_for_determinism(number: str) -> float:
    """Round to 9 significant digits.

    The last digits of a mean depend on summation order, which can move a value across a split threshold.
    """
    return float(f"{float(number):.9g}")


@dataclass(frozen=True)
class PointsModel:
    encoder: FeatureEncoder
    trees: GBTRegressionModel
    train_rows: int
    label_mean: float
    label: str = LABEL

    @classmethod
    def fit(
        cls, training_set: TrainingSet, boosting: Boosting = Boosting()
    ) -> "PointsModel":
        """Fit on all rows of ``training_set``, blocking until there is capacity under the concurrent row limit."""
        max_rows = int(
            training_set.matrix.sparkSession.conf.get(
                MAX_ROWS_SETTING, str(_DEFAULT_MAX_ROWS)
            )
        )
        with _fit_row_limiter.taking(training_set.num_rows, max_rows):
            if training_set.compact is None:
                trees = boosting.regressor().fit(training_set.matrix)
            else:
                slots = training_set.encoder.compact_slots()
                trees = fit_binned(
                    training_set.compact,
                    training_set.num_rows,
                    slots,
                    boosting.regressor(),
                )
        return cls(
            training_set.encoder,
            trees,
            training_set.num_rows,
            training_set.label_mean,
            training_set.label,
        )

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add each row's prediction as ``output_col``. Models fitted on large training sets use block scoring."""
        if self.train_rows > _ROWS_OF_A_LARGE_FIT:
            columns = self.encoder.compact_columns()
            slots = self.encoder.compact_slots()
            score_udf = make_block_scorer(df.sparkSession, self.trees, columns, slots)
            return (
                self.encoder.encode_compactly(df)
                .withColumn(output_col, score_udf("features"))
                .drop("features")
            )
        return (
            self.trees.transform(self.encoder.encode(df))
            .drop("features")
            .withColumnRenamed("prediction", output_col)
        )

    def save(self, spark: SparkSession, location: str) -> None:
        self.trees.write().overwrite().save(f"{location}/trees")
        metadata = {
            "train_rows": self.train_rows,
            "label_mean": self.label_mean,
            "label": self.label,
        }
        files.write_json(
            spark,
            f"{location}/model.json",
            metadata | {"encoder": asdict(self.encoder)},
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "PointsModel":
        trees = GBTRegressionModel.load(f"{location}/trees")
        metadata = files.read_json(spark, f"{location}/model.json")
        return cls(FeatureEncoder(**metadata.pop("encoder")), trees, **metadata)
