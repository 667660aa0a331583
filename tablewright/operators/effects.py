"""Ridge-penalised two-way fixed effects for categorical factors of any cardinality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import null_safe_join
from tablewright.scratch import materialize, materialized

_MAX_ITERATIONS = 1000


def _compute_subject_effects(
    cells: DataFrame, total: Column, penalty: float
) -> DataFrame:
    """Compute each subject's `count` and `effect`: the sum of `total` over `count + penalty`."""
    row_count = F.sum("rows")
    return cells.groupBy("subject").agg(
        row_count.alias("count"), (F.sum(total) / (row_count + penalty)).alias("effect")
    )


def _init_solver_state(cells: DataFrame, penalty: float) -> DataFrame:
    row_count = F.col("rows")
    cell_weight = row_count / (F.col("count") + penalty)
    with_subjects = null_safe_join(
        cells, _compute_subject_effects(cells, F.col("total"), penalty), ["subject"]
    )
    state = with_subjects.groupBy("control").agg(
        (F.sum(row_count) + penalty).alias("weight"),
        (F.sum(row_count * (1 - cell_weight)) + penalty).alias("diagonal"),
        (F.sum(cell_weight * penalty) + penalty).alias("row_sum"),
        F.sum(F.col("total") - row_count * F.col("effect")).alias("residual"),
    )
    direction = F.col("residual") / F.col("diagonal")
    return state.withColumns({"solution": F.lit(0.0), "direction": direction})


def _with_matrix_vector_product(
    cells: DataFrame, state: DataFrame, penalty: float
) -> DataFrame:
    """Add the `product` of the system matrix and the search `direction` to the solver state."""
    with_direction = cells.join(state.select("control", "direction"), "control")
    subject_effects = _compute_subject_effects(
        with_direction, F.col("rows") * F.col("direction"), penalty
    )
    absorbed = (
        null_safe_join(cells, subject_effects, ["subject"], "inner")
        .groupBy("control")
        .agg(F.sum(F.col("rows") * F.col("effect")).alias("absorbed"))
    )
    product = F.col("weight") * F.col("direction") - F.col("absorbed")
    return (
        state.join(absorbed, "control").withColumn("product", product).drop("absorbed")
    )


def _solve_control_effects(
    cells: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for control effects by preconditioned conjugate gradients, with subjects eliminated.

    All vectors are columns of one DataFrame with a row per control; only aggregates are collected.
    The matrix is diagonally dominant, so each effect's error is at most the largest ratio of a
    residual to its row sum, which is in turn bounded using the preconditioned residual norm.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("product")
    diagonal = F.col("diagonal")
    norm_sq_expr = F.sum(residual * residual / diagonal)
    inner_products = [
        norm_sq_expr,
        F.sum(direction * product),
        F.sum(residual * product / diagonal),
        F.sum(product * product / diagonal),
    ]

    state = materialize(_init_solver_state(cells, penalty))
    norm_sq, error_bound_factor = state.agg(
        norm_sq_expr, F.max(diagonal / F.col("row_sum") ** 2)
    ).first()
    for _ in range(_MAX_ITERATIONS):
        if not norm_sq or norm_sq * error_bound_factor <= tolerance**2:
            return state.select("control", "solution")
        state = materialize(_with_matrix_vector_product(cells, state, penalty))
        prev_norm_sq, curvature, cross_term, quadratic_term = state.agg(
            *inner_products
        ).first()
        step_size = prev_norm_sq / curvature
        norm_sq = (
            prev_norm_sq - 2 * step_size * cross_term + step_size**2 * quadratic_term
        )
        next_residual = residual - product * step_size
        state = state.withColumns(
            {
                "solution": F.col("solution") + direction * step_size,
                "residual": next_residual,
                "direction": next_residual / diagonal
                + direction * (norm_sq / prev_norm_sq),
            }
        )
    raise ArithmeticError(f"The effects have not settled after {_MAX_ITERATIONS} steps")


@materialized
def adjusted_effects(
    df: DataFrame,
    subject: str,
    control: str,
    value: str,
    penalty: float,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Return each subject's `count` and estimated `effect` on `value`, adjusted for `control`.

    Fits `value = mean + subject effect + control effect` by least squares with an L2 `penalty`
    on the effects, which shrinks levels with few observations towards zero.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not unique")
    cell_totals = materialize(
        df.groupBy(
            F.col(subject).alias("subject"), F.col(control).alias("control")
        ).agg(F.count(value).alias("rows"), F.sum(value).alias("total"))
    )
    global_mean = (
        cell_totals.agg(F.try_divide(F.sum("total"), F.sum("rows"))).first()[0] or 0.0
    )
    cells = cell_totals.withColumn(
        "total", F.col("total") - F.col("rows") * global_mean
    )

    with_controls = null_safe_join(
        cells, _solve_control_effects(cells, penalty, tolerance), ["control"]
    )
    residual_total = F.col("total") - F.col("rows") * F.col("solution")
    return _compute_subject_effects(
        with_controls, residual_total, penalty
    ).withColumnRenamed("subject", subject)
