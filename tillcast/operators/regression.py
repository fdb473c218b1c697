"""Least squares per key from sums that Spark aggregates.

The covariances of all pairs of columns are one aggregation with map-side combine, so the rows of a key never
meet in one task.  What is left per key is a matrix with a row and a column for each covariate and the target.
Sweeping it on a covariate (Gauss-Jordan elimination in place) brings that covariate into the fit; once all are in,
the matrix holds the coefficients, the inverse cross products and the squared errors together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.correlogram import let, total

DEPENDENT = 1e-9  # share of a covariate's variance that the others leave unexplained, below which it adds nothing


def _swept(matrix: Column, k: Column) -> Column:
    """The matrix (an array of rows) after a sweep on its k-th row and column, counted from 0."""
    pivot_row = F.element_at(matrix, k + 1)
    pivot = F.element_at(pivot_row, k + 1)

    def row(cells: Column, i: Column) -> Column:
        here = F.element_at(cells, k + 1)
        return F.transform(cells, lambda cell, j: F.when((i == k) & (j == k), -1 / pivot)
                           .when(i == k, cell / pivot).when(j == k, here / pivot)
                           .otherwise(cell - here * F.element_at(pivot_row, j + 1) / pivot))

    return F.transform(matrix, row)


def least_squares(df: DataFrame, keys: list[str], target: str, covariates: list[str]) -> DataFrame:
    """Ordinary least squares of ``target`` on a constant and the covariates, per key.

    Returns ``(keys, n, r_squared, intercept, terms)``; ``terms`` holds ``(term, estimate, std_error)`` for each covariate.
    Rows with a null among the columns are left out.  A covariate with a single value stays out of the fit and has nulls.
    Everything is null if the target is constant, no covariate is left, covariates depend linearly
    on each other, or the rows don't outnumber the coefficients.
    """
    names = [*covariates, target]
    rows = df.select(*keys, *[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(names)]).dropna(
        subset=[f"_{i}" for i in range(len(names))])
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(f"_{i}") for i in range(len(names))]).alias("means"),
        F.array(*[F.min(f"_{i}") < F.max(f"_{i}") for i in range(len(names))]).alias("varies"),
        *[F.covar_pop(f"_{i}", f"_{j}").alias(f"c{i}_{j}") for i, j in pairs])

    last = len(covariates)  # the target's place, counted from 0
    cells = F.array(*[F.array(*[F.col(f"c{min(i, j)}_{max(i, j)}") for j in range(last + 1)]) for i in range(last + 1)])
    fit = sums.select(*keys, "n", "means", "varies", cells.alias("cells")).select(
        *keys, "n", _fitted(F.col("n"), F.col("means"), F.col("varies"), F.col("cells"), covariates).alias("fit"))
    return fit.select(*keys, F.col("n").cast("bigint").alias("n"), "fit.*")


def _fitted(n: Column, means: Column, varies: Column, cells: Column, covariates: list[str]) -> Column:
    """``(r_squared, intercept, terms)`` from the covariances of the covariates and, last, the target."""
    last = len(covariates)

    def at(array: Column, i: Column | int) -> Column:
        return F.element_at(array, i + 1)

    def swept(used: Column, unit: Column) -> Column:
        # correlations instead of covariances: the test for dependence is then free of units
        matrix = F.transform(cells, lambda row, i: F.transform(row, lambda cell, j: cell / (at(unit, i) * at(unit, j))))

        def step(s: Column, k: Column) -> Column:
            # a pivot is what the covariates before it leave unexplained of this one
            sound = s["sound"] & (at(at(s["m"], k), k) > DEPENDENT)
            return F.struct(F.when(sound, _swept(s["m"], k)).otherwise(s["m"]).alias("m"), sound.alias("sound"))

        return F.aggregate(used, F.struct(matrix.alias("m"), F.lit(True).alias("sound")), step)

    def read(used: Column, unit: Column, state: Column) -> Column:
        free = n - F.size(used) - 1
        sound = state["sound"] & at(varies, last) & (F.size(used) > 0) & (free > 0)
        rest = F.greatest(at(at(state["m"], last), last), F.lit(0.0))  # unexplained share

        def term(name: Column, i: Column) -> Column:
            row, known, scale = at(state["m"], i), sound & at(varies, i), at(unit, last) / at(unit, i)
            return F.struct(name.alias("term"), F.when(known, at(row, last) * scale).alias("estimate"),
                            F.when(known, F.sqrt(rest / free * -at(row, i)) * scale).alias("std_error"))

        def whole(terms: Column) -> Column:
            explained = total(F.zip_with(terms, F.slice(means, 1, last), lambda t, mean: F.coalesce(t["estimate"] * mean, F.lit(0.0))))
            return F.struct(F.when(sound, 1 - rest).alias("r_squared"), F.when(sound, at(means, last) - explained).alias("intercept"), terms.alias("terms"))

        return let(F.transform(F.lit(covariates), term), whole)

    used = F.filter(F.sequence(F.lit(0), F.lit(last - 1)), lambda i: at(varies, i))
    unit = F.transform(cells, lambda row, i: F.when(at(varies, i), F.sqrt(at(row, i))).otherwise(F.lit(1.0)))
    return let(used, lambda u: let(unit, lambda s: let(swept(u, s), lambda state: read(u, s, state))))
