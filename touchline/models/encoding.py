"""Encode the training table as a feature matrix: categorical indicators followed by standardised numeric features.

An *encoding* is fitted on training rows and consists of two structs: the ``levels`` of each categorical column
and the ``scales`` of each numeric column. Both are plain aggregates, so one pass fits them for every season,
and the expressions below read them from columns with those names. MLlib's built-in transformers are unsuitable:
they sort numeric categories as strings, scale by the sample standard deviation and cannot preserve missing values.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.player_form import form_columns
from touchline.operators.seasons import with_season_summary
from touchline.operators.team_form import TEAM_FEATURES
from touchline.operators.training import DEFAULT_WINDOW
from touchline.schemas import CATEGORICAL_COLUMNS


def numeric_input_columns(window: int = DEFAULT_WINDOW) -> list[str]:
    """Return the numeric input columns in feature matrix order."""
    return [*sorted(form_columns(window)), *TEAM_FEATURES]


def category_levels_agg() -> Column:
    """Build an aggregate of each categorical column's levels in ascending order. Null, if present, is the last level."""
    level_exprs = [
        f"sort_array(collect_set(bigint({name}))) || if(any({name} IS NULL), array(bigint(NULL)), array()) AS {name}"
        for name in CATEGORICAL_COLUMNS
    ]
    return F.expr(f"struct({', '.join(level_exprs)}) AS levels")


def scaling_stats_agg(numeric_cols: Sequence[str]) -> Column:
    """Build an aggregate of each column's mean and population standard deviation (1 for a constant column)."""
    scale_exprs = [
        f"if(min({name}) < max({name}), struct(avg({name}) AS mean, stddev_pop({name}) AS deviation), "
        f"struct(min({name}) AS mean, 1D AS deviation)) AS {name}"
        for name in numeric_cols
    ]
    return F.expr(f"struct({', '.join(scale_exprs)}) AS scales")


def with_season_levels(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the per-season ``levels`` fitted on ``train_df``; null for seasons with no training rows."""
    return with_season_summary(
        df,
        train_df.select("season", *CATEGORICAL_COLUMNS).distinct(),
        category_levels_agg(),
        how="left",
    )


def with_season_scales(
    df: DataFrame, train_df: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Add the per-season ``scales`` fitted on ``train_df``; null for seasons with no training rows."""
    return with_season_summary(
        df, train_df, scaling_stats_agg(numeric_cols), how="left"
    )


def num_slots_sql(categorical_cols: Sequence[str] = tuple(CATEGORICAL_COLUMNS)) -> str:
    """Return SQL for the total number of indicator slots used by ``categorical_cols``."""
    sizes = [f"coalesce(array_size(levels.{name}), 0)" for name in categorical_cols]
    return f"({' + '.join(['0L', *sizes])})"


def category_index_sql(name: str) -> str:
    """Return SQL for the index of a categorical column's active indicator; null for a value unseen in training."""
    return f"{num_slots_sql(CATEGORICAL_COLUMNS[: CATEGORICAL_COLUMNS.index(name)])} + nullif({_ordinal_code_sql(name)}, 0) - 1"


def scaled_sql(name: str) -> str:
    """Return SQL for a column's z-score, using the training mean and standard deviation. Nulls are preserved."""
    return f"try_divide({name} - scales.{name}.mean, scales.{name}.deviation)"


def features_sql(numeric_cols: Sequence[str], missing: float | None = None) -> str:
    """Return SQL for a feature matrix row as an array of doubles. ``missing`` is the numeric fill value, if any."""
    return f"concat({', '.join(map(_indicators_sql, CATEGORICAL_COLUMNS))}, array({', '.join(scaled_numerics_sql(numeric_cols, missing))}))"


def scaled_numerics_sql(
    numeric_cols: Sequence[str], missing: float | None = None
) -> list[str]:
    """Return SQL to standardise each of ``numeric_cols``, filling nulls and NaNs with ``missing`` if given."""
    scaled_exprs = [scaled_sql(name) for name in numeric_cols]
    return (
        scaled_exprs
        if missing is None
        else [f"coalesce(nanvl({expr}, NULL), {missing}D)" for expr in scaled_exprs]
    )


def tree_indicators(
    levels: Mapping[str, Sequence[int | None]], paired: bool
) -> list[tuple[str, str]]:
    """Return the source column and SQL expression of each indicator, given precomputed ``levels``.

    If ``paired``, two levels share an indicator as -1 and 1, with 0 for all others. Each of its two thresholds
    isolates one level, so a tree has the same candidate splits with half the columns.
    """
    indicators = []
    for name, group in _indicator_levels(levels, paired):
        match_exprs = [
            f"double(bigint({name}) <=> {'NULL' if level is None else level})"
            for level in reversed(group)
        ]
        indicators.append((name, " - ".join(match_exprs)))
    return indicators


def indicator_values(
    levels: Mapping[str, Sequence[int | None]], paired: bool
) -> list[tuple[str, list[float]]]:
    """Return the source column and lookup table for each of the :func:`tree_indicators`.

    A lookup table holds the indicator's value for every code from :func:`ordinal_codes_sql`.
    """
    indicators = []
    for name, group in _indicator_levels(levels, paired):
        signs = dict(zip(reversed(group), (1.0, -1.0)))
        indicators.append(
            (name, [0.0, *(signs.get(level, 0.0) for level in levels[name])])
        )
    return indicators


def ordinal_codes_sql() -> list[str]:
    """Return SQL for each categorical column's 1-based ordinal code; 0 for a value unseen in training."""
    return [_ordinal_code_sql(name) for name in CATEGORICAL_COLUMNS]


def with_sparse_vector(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Compress ``vector_col`` to sparse form where that is smaller. Most indicators are 0, so this saves space and compute."""
    sized_df = df.withMetadata(vector_col, {"ml_attr": {"num_attrs": size}})
    compressed_df = VectorAssembler(
        inputCols=[vector_col], outputCol="_sparse"
    ).transform(sized_df)
    return compressed_df.drop(vector_col).withColumnRenamed("_sparse", vector_col)


def _indicator_levels(
    levels: Mapping[str, Sequence[int | None]], paired: bool
) -> list[tuple[str, tuple]]:
    # Don't pair a two-level column: no training row would be 0, so an unseen value would fall exactly on the threshold.
    group_sizes = {
        name: 2 if paired and len(levels[name]) > 2 else 1
        for name in CATEGORICAL_COLUMNS
    }
    return [
        (name, group)
        for name, size in group_sizes.items()
        for group in batched(levels[name], size)
    ]


def _ordinal_code_sql(name: str) -> str:
    """Return SQL for a value's 1-based index in its column's levels; 0 if it is not found."""
    levels = f"levels.{name}"
    null_code = f"if(element_at({levels}, -1) IS NULL, array_size({levels}), 0)"
    return f"int(coalesce(if({name} IS NULL, {null_code}, array_position({levels}, bigint({name}))), 0))"


def _indicators_sql(name: str) -> str:
    """Return SQL to one-hot encode a categorical column.

    Uses transform because array_insert and similar functions generate a method too large to JIT-compile.
    """
    return f"transform(coalesce(levels.{name}, array()), level -> double(level <=> bigint({name})))"
