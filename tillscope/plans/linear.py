"""Solver for sparse linear systems whose matrix and vectors are DataFrames."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.plans.lineage import ScratchTables, materialize

MAX_ITERATIONS = 200


def solve_symmetric(
    equations: DataFrame,
    key: str,
    multiply_off_diagonal: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve ``diagonal * x - M x = 1`` and return ``equations`` with the solution in column ``x``.

    The full matrix must be symmetric positive definite. ``multiply_off_diagonal`` multiplies by
    ``M``: it takes and returns ``key, value`` rows, and its output is then summed per key.
    The solver converges when every absolute residual is at most ``tolerance``.

    Uses the conjugate gradient method with a diagonal (Jacobi) preconditioner, in the variant with
    one matrix-vector product and one global reduction per iteration (Chronopoulos and Gear, 1989).
    """
    residual = F.col("residual")
    matvec = F.col("image")
    preconditioned = residual / F.col("diagonal")
    zeros = {name: F.lit(0.0) for name in ("x", "direction", "direction_image")}
    state = checkpoint = equations.withColumns({"residual": F.lit(1.0), **zeros})
    prev_gamma, alpha = float("inf"), 1.0
    with ScratchTables() as scratch:
        for _ in range(MAX_ITERATIONS):
            terms = multiply_off_diagonal(
                state.select(key, preconditioned.alias("value"))
            )
            product = terms.groupBy(key).agg(F.sum("value").alias("image"))
            state = state.join(product, key).withColumn("image", residual - matvec)
            state = checkpoint = scratch.replace(checkpoint, state)
            max_residual, gamma, delta = state.agg(
                F.max(F.abs(residual)),
                F.sum(residual * preconditioned),
                F.sum(matvec * preconditioned),
            ).head()
            if (max_residual or 0.0) <= tolerance:
                return materialize(state.select(*equations.columns, "x"))

            beta = gamma / prev_gamma
            alpha, prev_gamma = gamma / (delta - beta * gamma / alpha), gamma
            direction = preconditioned + beta * F.col("direction")
            direction_matvec = matvec + beta * F.col("direction_image")
            state = state.select(
                *equations.columns,
                (residual - alpha * direction_matvec).alias("residual"),
                (F.col("x") + alpha * direction).alias("x"),
                direction.alias("direction"),
                direction_matvec.alias("direction_image"),
            )
    raise RuntimeError(f"no solution within {tolerance} after {MAX_ITERATIONS} steps")
