"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only built-in Spark functions.

Runs the concentration steps of Rousseeuw and Van Driessen (1999) from two deterministic initial estimates. The identity
matrix is added to every covariance, as in the regularised estimator of Boudt et al. (2020), so a feature that is
constant for most points cannot make it singular. Scale coordinates so that a difference of 1 is negligible.

Cohorts are never sorted or collected. Each step sums the points' moments in narrow distance bins (``shell``), with
partial aggregation before the shuffle, then accumulates the bins nearest first. The boundary bin gets partial weight.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, count

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs
from voyagemart.operators.joins import null_safe_join
from voyagemart.runtime.scratch import Materializer

_BINS_PER_LOG_UNIT = 64
_REWEIGHTING_QUANTILE = 0.975
_CONVERGENCE_TOLERANCE = 0.01
_STANDARD_NORMAL_IQR = 1.349


class RobustCovariance:
    """Robust covariance estimator for points with a ``cohort`` column and the given non-null coordinate columns.

    Each model is a row of ``cohort``, ``centre_<i>``, ``precision_<i>_<j>`` for ``i <= j``, and ``log_det``.
    ``support`` is the fraction of each cohort used for the estimate; the remaining points may be arbitrary outliers.
    """

    def __init__(
        self, coordinates: Sequence[str], support: float = 0.75, max_steps: int = 30
    ):
        if not 0.5 <= support < 1:
            raise ValueError("support must be at least 0.5 and below 1")
        self._coordinates = coordinates
        self._support = support
        self._max_steps = max_steps
        self._axes = range(len(coordinates))
        self._cells = list(combinations_with_replacement(self._axes, 2))
        self._moments = {
            **{f"m_{i}": coordinates[i] for i in self._axes},
            **{
                f"m_{i}_{j}": f"{coordinates[i]} * {coordinates[j]}"
                for i, j in self._cells
            },
        }

    @property
    def squared_distance(self) -> str:
        """SQL expression for the squared Mahalanobis distance of a point joined to its model."""
        deviations = [
            f"({name} - centre_{i})" for i, name in enumerate(self._coordinates)
        ]
        terms = (
            f"{1 if i == j else 2} * precision_{i}_{j} * {deviations[i]} * {deviations[j]}"
            for i, j in self._cells
        )
        return f"abs({' + '.join(terms)})"

    def fit(self, points: DataFrame, materializer: Materializer) -> DataFrame:
        """Fit one reweighted model per cohort. Each step scans ``points`` once and materializes the models."""
        preceding_count = "sum(n) OVER (PARTITION BY cohort, start ORDER BY shell) - n"
        support_size = (
            f"ceil({self._support} * sum(n) OVER (PARTITION BY cohort, start))"
        )
        bin_weight = (
            f"greatest(0, least(1, ({support_size} - ({preceding_count})) / n))"
        )

        models = materializer(self._starts(points))
        for _ in range(self._max_steps):
            models = materializer(
                self._refit(points, models, bin_weight, self._support)
            )
            if not models.selectExpr(
                f"any(abs(log_det - last_log_det) > {_CONVERGENCE_TOLERANCE})"
            ).first()[0]:
                break

        rank_expr = "row_number() OVER (PARTITION BY cohort ORDER BY round(log_det, 9), start) AS place"
        best_models = materializer(
            models.selectExpr("*", rank_expr).filter("place = 1")
        )
        cutoff_bin = _distance_bin(
            f"{chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._axes))}D"
        )
        return self._refit(
            points, best_models, f"int(shell <= {cutoff_bin})", _REWEIGHTING_QUANTILE
        ).drop("start", "last_log_det")

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial models per cohort: the classical estimate and one from coordinate medians and IQRs."""
        # Rounding bounds the number of distinct values that an exact percentile has to count.
        quartiles = [
            f"percentile(rint({name} * 4) / 4, array(0.25, 0.5, 0.75)) AS q_{i}"
            for i, name in enumerate(self._coordinates)
        ]
        means = [f"avg({expr}) AS {name}" for name, expr in self._moments.items()]
        variance_template = "pow((q_{0}[2] - q_{0}[0]) / {1}, 2)"
        robust_moments = [
            *(f"q_{i}[1]" for i in self._axes),
            *(
                f"q_{i}[1] * q_{j}[1] + {variance_template.format(i, _STANDARD_NORMAL_IQR) if i == j else 0}"
                for i, j in self._cells
            ),
        ]
        moment_columns = ", ".join(self._moments)
        stack_expr = f"stack(2, 'mean', {moment_columns}, 'median', {', '.join(robust_moments)}) AS (start, {moment_columns})"
        cohort_stats = points.groupBy("cohort").agg(*exprs(*quartiles, *means))
        return self._models(
            cohort_stats.selectExpr("cohort", "0D AS last_log_det", stack_expr), 1.0
        )

    def _refit(
        self, points: DataFrame, models: DataFrame, weight_expr: str, coverage: float
    ) -> DataFrame:
        """Refit from weighted distance bins. ``coverage`` is the fraction of a normal distribution the weights keep."""
        # After a plain join, Spark would reuse the join's partitioning and aggregate a whole cohort in one task.
        distance_bins = (
            null_safe_join(points, models, ["cohort"], "inner")
            .selectExpr("*", f"{_distance_bin(self.squared_distance)} AS shell")
            .groupBy(*exprs("cohort", "start", "log_det AS last_log_det", "shell"))
            .agg(
                *exprs(
                    "count(*) AS n",
                    *(f"sum({expr}) AS {name}" for name, expr in self._moments.items()),
                )
            )
        )
        moments = (
            distance_bins.selectExpr("*", f"{weight_expr} AS weight")
            .groupBy("cohort", "start", "last_log_det")
            .agg(
                *exprs(
                    *(
                        f"sum(weight * {name}) / sum(weight * n) AS {name}"
                        for name in self._moments
                    )
                )
            )
        )
        # Apply a consistency factor, because truncating a normal distribution reduces its variance.
        num_dims = len(self._axes)
        return self._models(
            moments,
            coverage
            / chi_square_cdf(chi_square_quantile(coverage, num_dims), num_dims + 2),
        )

    def _models(self, moments: DataFrame, consistency_factor: float) -> DataFrame:
        num_dims = len(self._axes)
        covariance = ", ".join(
            f"{consistency_factor}D * (m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j}) + {int(i == j)}"
            for i in self._axes
            for j in self._axes
        )
        return moments.selectExpr(
            "*", f"inline(array({_sweep_matrix(f'array({covariance})', num_dims)}))"
        ).selectExpr(
            "cohort",
            "start",
            "last_log_det",
            "log_det",
            *(f"m_{i} AS centre_{i}" for i in self._axes),
            *(
                f"-cells[{i * num_dims + j}] AS precision_{i}_{j}"
                for i, j in self._cells
            ),
        )


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape = degrees_of_freedom / 2
    half_value = value / 2
    total = 0.0
    for k in count():
        term = math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        total += term
        if k > half_value and term < 1e-17:
            return total


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if chi_square_cdf(mid, degrees_of_freedom) < probability
            else (low, mid)
        )
    return high


def _distance_bin(squared_distance: str) -> str:
    return f"floor(log1p({squared_distance}) * {_BINS_PER_LOG_UNIT})"


def _sweep_matrix(matrix: str, size: int) -> str:
    """Return SQL that sweeps a row-major positive definite matrix into ``cells`` (negated inverse) and ``log_det``."""
    pivot = f"m.cells[k * {size + 1}]"
    return f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', {matrix}, 'log_det', 0D),
        (m, k) -> named_struct(
            'cells', transform(m.cells, (cell, at) -> CASE
                WHEN at = k * {size + 1} THEN -1 / cell
                WHEN at div {size} = k OR at % {size} = k THEN cell / {pivot}
                ELSE cell - m.cells[at - at % {size} + k] * m.cells[k * {size} + at % {size}] / {pivot} END),
            'log_det', m.log_det + ln({pivot})))"""
