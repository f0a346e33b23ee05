"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

The search uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the half of a group
closest to the current estimate, re-estimate from it, and repeat while the determinant decreases. It runs from two
deterministic initial estimates, the classical estimate and the coordinate-wise median, and keeps the result with the
smaller determinant. Reweighting then refits on all inliers. As in Boudt et al. (2020), each covariance is regularised
with a diagonal matrix, which keeps it invertible when most points have the same value in some coordinate.

No group's points are ever sorted or collected. They are aggregated map-side into narrow distance bins (shells), and the
closest half is computed from the bins. The Cholesky factors are column expressions, so estimates stay distributed.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thresher.operators.lookup import LookupTable
from thresher.sources.storage import materialize

SHELLS_PER_DOUBLING = 32
# A search has converged once a step reduces the log-determinant by less than this.
MIN_IMPROVEMENT = 0.01
REWEIGHTING_QUANTILE = 0.975
# Outliers inflate the initial covariance, so the first reweighting step trims too little. The second corrects this.
REWEIGHTING_STEPS = 2
# The interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half_x = dof / 2, x / 2
    terms = range(int(4 * half_x) + 60)
    return math.fsum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(share: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 200
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, dof) < share else (low, mid)
    return high


def fit_mcd(
    points: DataFrame, std_errors: Sequence[str | float], min_points: int
) -> DataFrame:
    """Fit ``center``, ``covariance`` and ``factor`` for each ``group`` with at least ``min_points`` points.

    Column ``x`` must be an array of finite doubles. ``std_errors`` gives a positive standard error for each dimension,
    as a number or a SQL expression over the columns of ``points``. ``factor`` holds the rows of the lower Cholesky
    factor of the covariance, after adding the group's mean squared standard errors to the diagonal. ``points`` is read
    once per iteration, so it should be materialized. The search always terminates, because each step must reduce the
    log-determinant by at least ``MIN_IMPROVEMENT`` and the determinant is bounded below.
    """
    n_dims = len(std_errors)
    points_per_start = points.withColumn("start", F.explode(F.lit([0, 1])))
    active = _factorize(_initial_estimates(points, std_errors, min_points), n_dims)
    converged = []
    model_cols = ["center", "factor", *_ridge_columns(n_dims)]
    while True:
        estimates = LookupTable(
            active.select("group", "start", *model_cols, "log_det"), ["group", "start"]
        )
        if estimates.table.isEmpty():
            break
        half_sums = _closest_half_sums(
            with_mahalanobis_distance(estimates.attach(points_per_start), n_dims),
            n_dims,
        )
        updated = materialize(
            _factorize(_estimate(half_sums, n_dims, share=0.5), n_dims)
        )
        has_improved = F.col("log_det_before") - F.col("log_det") >= MIN_IMPROVEMENT
        active = updated.filter(has_improved)
        converged.append(updated.filter(~has_improved).select(estimates.table.columns))

    candidates = reduce(DataFrame.unionByName, converged, estimates.table)
    best = F.min_by(F.struct(*model_cols), F.struct("log_det", "start"))
    fit = candidates.groupBy("group").agg(best.alias("best")).select("group", "best.*")
    for _ in range(REWEIGHTING_STEPS):
        fit = _reweight(points, fit, n_dims)
    return fit.drop(*_ridge_columns(n_dims))


def with_mahalanobis_distance(df: DataFrame, n_dims: int) -> DataFrame:
    """Add the Mahalanobis ``squared_distance`` of ``x`` given ``center`` and ``factor``, using forward substitution."""
    for i in range(n_dims):
        solved_terms = "".join(f" - factor[{i}][{k}] * z{k}" for k in range(i))
        df = df.selectExpr(
            "*", f"(x[{i}] - center[{i}]{solved_terms}) / factor[{i}][{i}] AS z{i}"
        )
    z_cols = [f"z{i}" for i in range(n_dims)]
    return df.selectExpr(
        "*", " + ".join(f"{z} * {z}" for z in z_cols) + " AS squared_distance"
    ).drop(*z_cols)


def with_noise_adjusted_distance(
    df: DataFrame, std_errors: Sequence[str | float]
) -> DataFrame:
    """Add the ``squared_distance`` of ``x`` from ``center``, inflating ``covariance`` by each row's ``std_errors``."""
    n_dims = len(std_errors)
    with_ridge = df.withColumns(
        {
            name: F.expr(f"pow({error}, 2)")
            for name, error in zip(_ridge_columns(n_dims), std_errors)
        }
    )
    return with_mahalanobis_distance(_factorize(with_ridge, n_dims), n_dims).select(
        *df.columns, "squared_distance"
    )


def _initial_estimates(
    points: DataFrame, std_errors: Sequence[str | float], min_points: int
) -> DataFrame:
    n_dims = len(std_errors)
    summary = points.groupBy("group").agg(
        F.count("*").alias("n"),
        *(
            F.expr(f"avg(pow({error}, 2)) AS {name}")
            for name, error in zip(_ridge_columns(n_dims), std_errors)
        ),
        F.expr(_vector_sql(lambda i: f"avg(x[{i}])", n_dims)).alias("mean"),
        F.expr(_lower_triangle_sql(lambda i, j: f"avg(x[{i}] * x[{j}])", n_dims)).alias(
            "product"
        ),
        F.expr(
            _vector_sql(
                lambda i: f"percentile_approx(x[{i}], array(0.25, 0.5, 0.75), 1000)",
                n_dims,
            )
        ).alias("quartile"),
    )
    classical_cov = _lower_triangle_sql(
        lambda i, j: f"product[{i}][{j}] - mean[{i}] * mean[{j}]", n_dims
    )
    median = _vector_sql(lambda i: f"quartile[{i}][1]", n_dims)
    diagonal_cov = _lower_triangle_sql(
        lambda i, j: (
            f"pow((quartile[{i}][2] - quartile[{i}][0]) / {NORMAL_IQR}D, 2)"
            if i == j
            else "0D"
        ),
        n_dims,
    )
    starts_sql = f"stack(2, 0, mean, {classical_cov}, 1, {median}, {diagonal_cov}) AS (start, center, covariance)"
    return summary.filter(F.col("n") >= min_points).selectExpr(
        "group", *_ridge_columns(n_dims), starts_sql
    )


def _closest_half_sums(distances: DataFrame, n_dims: int) -> DataFrame:
    """Sum the moments of the closest half of the points per group and start. The boundary bin is weighted pro rata."""
    keys = ["group", "start", "log_det", *_ridge_columns(n_dims)]
    distance_bin = F.floor(
        SHELLS_PER_DOUBLING * F.log2(F.col("squared_distance") + 2**-10)
    )
    bin_sums = _moment_sums(
        distances.withColumn("shell", distance_bin), [*keys, "shell"], n_dims
    )
    by_distance = Window.partitionBy(*keys).orderBy("shell")
    subset_size = (
        F.sum("n").over(
            by_distance.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        + n_dims
        + 1
    ) / 2
    n_closer = F.sum("n").over(by_distance) - F.col("n")
    weighted = bin_sums.withColumn(
        "weight", F.least(F.lit(1.0), (subset_size - n_closer) / F.col("n"))
    ).filter("weight > 0")
    sums = weighted.groupBy(*keys).agg(
        *(
            F.expr(f"sum(weight * {name}) AS {name}")
            for name in _moment_expressions(n_dims)
        )
    )
    return sums.withColumnRenamed("log_det", "log_det_before")


def _reweight(points: DataFrame, fit: DataFrame, n_dims: int) -> DataFrame:
    keys = ["group", *_ridge_columns(n_dims)]
    # Use a weight: a filter would be pushed below the forward substitution, inlining each step into all later ones.
    is_inlier = F.col("squared_distance") <= chi_square_quantile(
        REWEIGHTING_QUANTILE, n_dims
    )
    distances = with_mahalanobis_distance(
        LookupTable(fit, ["group"]).attach(points), n_dims
    )
    sums = _moment_sums(
        distances.withColumn("weight", is_inlier.cast("double")), keys, n_dims, "weight"
    )
    return _factorize(_estimate(sums, n_dims, REWEIGHTING_QUANTILE), n_dims).select(
        *keys, "center", "covariance", "factor"
    )


def _ridge_columns(n_dims: int) -> list[str]:
    """Return the names of the columns holding the ridge term added to each variance."""
    return [f"ridge{i}" for i in range(n_dims)]


def _moment_expressions(n_dims: int) -> dict[str, str]:
    products = {
        f"sum{i}_{j}": f"x[{i}] * x[{j}]" for i in range(n_dims) for j in range(i + 1)
    }
    return {"n": "1D"} | {f"sum{i}": f"x[{i}]" for i in range(n_dims)} | products


def _moment_sums(
    points: DataFrame, keys: Sequence[str], n_dims: int, weight: str = "1"
) -> DataFrame:
    sums = (
        F.expr(f"sum({weight} * {term}) AS {name}")
        for name, term in _moment_expressions(n_dims).items()
    )
    return points.groupBy(*keys).agg(*sums).filter("n > 0")


def _estimate(sums: DataFrame, n_dims: int, share: float) -> DataFrame:
    """Compute ``center`` and ``covariance``, correcting for trimming a normal sample to its central ``share``."""
    consistency_factor = share / chi_square_cdf(
        chi_square_quantile(share, n_dims), n_dims + 2
    )
    center = _vector_sql(lambda i: f"sum{i} / n", n_dims)
    covariance = _lower_triangle_sql(
        lambda i, j: f"{consistency_factor}D * (sum{i}_{j} - sum{i} * sum{j} / n) / n",
        n_dims,
    )
    return sums.selectExpr(
        "*", f"{center} AS center", f"{covariance} AS covariance"
    ).drop(*_moment_expressions(n_dims))


def _factorize(estimates: DataFrame, n_dims: int) -> DataFrame:
    """Add the Cholesky ``factor`` and ``log_det`` of the regularised ``covariance``."""
    input_cols = estimates.columns
    for j, ridge in enumerate(_ridge_columns(n_dims)):
        residuals = [
            f"covariance[{i}][{j}]"
            + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            for i in range(n_dims)
        ]
        pivot = f"sqrt(greatest({residuals[j]}, 0D) + {ridge})"
        below_diagonal = [
            f"({residuals[i]}) / {pivot} AS l{i}_{j}" for i in range(j + 1, n_dims)
        ]
        estimates = estimates.selectExpr("*", f"{pivot} AS l{j}_{j}", *below_diagonal)
    factor = _lower_triangle_sql(lambda i, j: f"l{i}_{j}", n_dims)
    log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in range(n_dims))
    return estimates.selectExpr(
        *input_cols, f"{factor} AS factor", f"{log_det} AS log_det"
    )


def _vector_sql(element_sql: Callable[[int], str], length: int) -> str:
    return f"array({', '.join(element_sql(i) for i in range(length))})"


def _lower_triangle_sql(element_sql: Callable[[int, int], str], n_dims: int) -> str:
    return _vector_sql(
        lambda i: _vector_sql(lambda j: element_sql(i, j), i + 1), n_dims
    )
