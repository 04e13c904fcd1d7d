"""Logistic regression on categorical factors, with a standard normal prior on the weights.

The log-odds of an outcome are the sum of the weights of an example's levels, one per factor. A
null or unseen level has zero weight.

Spark aggregates the examples to one count per combination of levels, and the counts remain
distributed. Each pass sums a gradient or curvature per level, and Newton steps are solved with
preconditioned conjugate gradients. Only vectors with one value per level reach the driver.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    col,
    count,
    count_if,
    exp,
    explode,
    from_json,
    lit,
    when,
    zeroifnull,
)

from rowsmith.operators.skew import lookup_join
from rowsmith.sources.records import from_records
from rowsmith.sources.storage import materialize

# The preconditioner uses the exact Hessian block for this many of the most frequent levels.
_LEADING_LEVELS = 256
_TOLERANCE = 1e-5
_MAX_STEPS = 200


def fit_weights(examples: DataFrame, factors: Sequence[str], outcome: str) -> DataFrame:
    """Fit a ``weight`` per ``factor`` and ``level`` (as a string) for a boolean ``outcome``."""
    aggregations = count("*").alias("trials"), count_if(outcome).alias("successes")
    return fit_counts(examples.groupBy(*factors).agg(*aggregations), factors)


def fit_counts(counts: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Fit weights from the ``trials`` and ``successes`` of each combination of levels.

    The weights minimise the total negative log-likelihood plus half their squared L2 norm. Stops
    when the Newton step is within tolerance, and raises ``ArithmeticError`` on non-convergence.
    """
    levels, indexed_counts = _index_levels(materialize(counts, "counts"), factors)
    indices = np.arange(len(levels))
    factor_groups = _LEADING_LEVELS + np.array(
        [factors.index(level["factor"]) for level in levels], int
    )
    _, groups = np.unique(
        np.where(indices < _LEADING_LEVELS, indices, factor_groups), return_inverse=True
    )
    weights = _minimise(indexed_counts, groups, len(factors)) if levels else []
    records = [
        level | {"weight": weight}
        for level, weight in zip(levels, weights, strict=True)
    ]
    return from_records(
        counts.sparkSession, records, "factor string, level string, weight double"
    )


def predict(
    examples: DataFrame, factors: Sequence[str], weights: DataFrame
) -> DataFrame:
    """Add the ``probability`` of the outcome to each example."""
    scored = examples.withColumn("_log_odds", lit(0.0))
    for factor in factors:
        level = col(factor).cast("string").alias("_level")
        level_weights = (
            weights.filter(col("factor") == factor)
            .drop("factor")
            .toDF("_level", "_weight")
        )
        scored = (
            lookup_join(
                scored.select("*", level),
                level_weights,
                "_level",
                "left",
                examples.select(level),
            )
            .withColumn("_log_odds", col("_log_odds") + zeroifnull("_weight"))
            .drop("_level", "_weight")
        )
    return scored.withColumn("probability", 1 / (1 + exp(-col("_log_odds")))).drop(
        "_log_odds"
    )


def _index_levels(
    counts: DataFrame, factors: Sequence[str]
) -> tuple[list[dict], DataFrame]:
    """Return the levels, most frequent first, and the counts with level indices in ``places``."""
    counts = counts.withColumns(
        {factor: col(factor).cast("string") for factor in factors}
    )
    unpivoted = counts.unpivot("trials", list(factors), "factor", "level").dropna()
    totals = (
        unpivoted.groupBy("factor", "level")
        .agg(F.sum("trials").alias("trials"))
        .collect()
    )
    ranked = sorted(totals, key=lambda row: (-row.trials, row.factor, row.level))
    levels = [row.asDict() | {"_place": index} for index, row in enumerate(ranked)]
    levels_df = from_records(
        counts.sparkSession, levels, "factor string, level string, _place int"
    )
    indexed_counts = counts.withColumn("_places", array().cast("array<int>"))
    for factor in factors:
        lookup = (
            levels_df.filter(col("factor") == factor)
            .drop("factor")
            .toDF(factor, "_place")
        )
        joined = lookup_join(indexed_counts, lookup, factor, "left", counts)
        indexed_counts = joined.withColumn(
            "_places", array_append("_places", col("_place"))
        )
        indexed_counts = indexed_counts.drop("_place")
    indices = array_compact("_places").alias("places")
    return levels, materialize(
        indexed_counts.select(indices, "trials", "successes"), "counts"
    )


def _minimise(counts: DataFrame, groups: np.ndarray, factor_count: int) -> np.ndarray:
    weights = np.zeros(len(groups))
    for _ in range(_MAX_STEPS):
        step = _QuadraticApproximation(counts, weights, groups).minimum()
        # Upper bound on the log-odds change. Damping with it guarantees a lower logistic loss.
        max_change = factor_count * np.abs(step).max()
        if max_change < _TOLERANCE:
            return weights + step
        weights += step * np.log1p(max_change) / max_change
    raise ArithmeticError(
        f"The weights still move by {max_change:.2g} after {_MAX_STEPS} steps"
    )


class _QuadraticApproximation:
    """Second-order approximation of the objective around the given weights.

    The preconditioner is exact between ``groups`` of levels and diagonal within each group.
    """

    def __init__(
        self, counts: DataFrame, weights: np.ndarray, groups: np.ndarray
    ) -> None:
        probability = col("chance")
        self._groups = groups
        self._counts = counts.withColumn(
            "chance", 1 / (1 + exp(-_sum_at_indices(weights)))
        ).select(
            "places",
            (col("trials") * probability - col("successes")).alias("slope"),
            (col("trials") * probability * (1 - probability)).alias("curvature"),
        )
        # Pairs with the sentinel -1 aggregate by level; pairs of levels aggregate by group.
        group_ids = _array_literal(groups, "int")
        is_sentinel = col("other") < 0
        keys = [
            when(is_sentinel, index).otherwise(group_ids[index])
            for index in map(col, ("place", "other"))
        ]
        sums = (
            self._counts.withColumn("place", explode("places"))
            .withColumn("other", explode(array_append("places", -1)))
            .groupBy(*keys)
            .agg(F.sum("slope"), F.sum("curvature"))
        )
        self._gradient = weights.copy()
        self._diagonal = np.ones(len(weights))
        self._between = np.diag(np.bincount(groups).astype(float))
        for i, j, gradient, curvature in sums.collect():
            if j < 0:
                self._gradient[i] += gradient
                self._diagonal[i] += curvature
            else:
                self._between[i, j] += curvature

    def minimum(self) -> np.ndarray:
        """Solve for the Newton step using preconditioned conjugate gradients."""
        step = np.zeros_like(self._gradient)
        residual = -self._gradient
        direction = self._precondition(residual)
        initial_error = error = residual @ direction
        for _ in range(_MAX_STEPS):
            if error <= 1e-6 * initial_error:
                break
            hessian_product = self._curvature_along(direction)
            step_size = error / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            preconditioned = self._precondition(residual)
            direction = preconditioned + direction * (residual @ preconditioned) / error
            error = residual @ preconditioned
        return step

    def _precondition(self, residual: np.ndarray) -> np.ndarray:
        group_totals = np.bincount(self._groups, residual)
        group_means = group_totals / np.bincount(self._groups, self._diagonal)
        within_group = residual / self._diagonal - group_means[self._groups]
        return within_group + np.linalg.solve(self._between, group_totals)[self._groups]

    def _curvature_along(self, direction: np.ndarray) -> np.ndarray:
        change = (col("curvature") * _sum_at_indices(direction)).alias("change")
        changes = self._counts.select("places", change).withColumn(
            "place", explode("places")
        )
        indices, sums = zip(
            *changes.groupBy("place").sum("change").collect(), strict=True
        )
        return direction + np.bincount(indices, sums)


def _sum_at_indices(vector: np.ndarray) -> Column:
    """Sum the vector's entries at the indices in each row's ``places`` array."""
    values = _array_literal(vector, "double")
    return aggregate("places", lit(0.0), lambda acc, index: acc + values[index])


def _array_literal(vector: np.ndarray, data_type: str) -> Column:
    """Build an array literal in one JVM call; ``lit`` would make one call per element."""
    return from_json(lit(json.dumps(vector.tolist())), f"array<{data_type}>")
