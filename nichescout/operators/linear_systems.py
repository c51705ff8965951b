"""Solver for sparse, symmetric positive definite systems built from co-occurrence counts.

Uses the conjugate gradient method, with one join and one materialized state per iteration. The
unknowns are hash-partitioned into blocks of bounded size, and each iteration solves every diagonal
block within a task. This block-Jacobi preconditioner greatly reduces the number of iterations,
which dominates the runtime in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.operators.blocks import map_groups
from nichescout.sources.scratch import materialize, materialize_with_metrics

# The dense matrix for a block of this size takes 8 MB.
BLOCK_UNKNOWNS = 1_000

_VECTORS = ("value", "residual", "direction", "image")
# The residual and the image (matrix times search direction) after preconditioning.
_PRECONDITIONED_VECTORS = ("eased_residual", "eased_image")


def solve(
    system: DataFrame, block_size: int = BLOCK_UNKNOWNS, tolerance: float = 1e-11
) -> DataFrame:
    """Solve the linear system and return the `value` of each unknown `item`.

    `system` holds one triangle of the matrix as `(item, partner, coefficient)`. Every unknown must
    have a diagonal entry, which also stores its equation's right-hand side in `constant`.
    """
    system, metrics = materialize_with_metrics(
        system.select("item", "partner", "coefficient", "constant"),
        {"unknowns": F.count_if(F.col("item") == F.col("partner"))},
    )
    transposed = system.filter("item <> partner").select(
        "partner", "item", "coefficient"
    )
    matrix = system.drop("constant").union(transposed)

    def assign_block(name: str) -> Column:
        return F.pmod(
            F.hash(name), F.lit(max(1, math.ceil(metrics["unknowns"] / block_size)))
        )

    def precondition(state: DataFrame) -> DataFrame:
        block_diagonal = system.drop("constant").filter(
            assign_block("item") == assign_block("partner")
        )
        combined = state.unionByName(block_diagonal, allowMissingColumns=True)
        schema = ", ".join(
            [
                "item string",
                *(f"{name} double" for name in _VECTORS + _PRECONDITIONED_VECTORS),
            ]
        )
        return map_groups(
            combined.withColumn("block", assign_block("item")),
            ["block"],
            _apply_preconditioner,
            schema,
        )

    initial_state = system.filter("item = partner").selectExpr(
        "item",
        "0D AS value",
        "double(constant) AS residual",
        "0D AS direction",
        "0D AS image",
    )
    state = materialize(precondition(initial_state)).withColumn(
        "direction", F.col("eased_residual")
    )
    # These inner products determine both the step size and the next residual norm.
    inner_products = {
        "error": F.expr("coalesce(sum(residual * eased_residual), 0)"),
        "curvature": F.expr("sum(direction * image)"),
        "image_size": F.expr("sum(image * eased_image)"),
        "overlap": F.expr("sum(residual * eased_image)"),
    }
    target_error = None
    # In exact arithmetic, n unknowns need at most n iterations. Allow extra for rounding error.
    for _ in range(10 * metrics["unknowns"] + 10):
        state = state.drop("image", *_PRECONDITIONED_VECTORS)
        matvec = (
            matrix.join(state.selectExpr("item AS partner", "direction"), "partner")
            .groupBy("item")
            .agg(F.expr("sum(coefficient * direction) AS image"))
        )
        state, sums = materialize_with_metrics(
            precondition(state.join(matvec, "item")), inner_products
        )
        error = sums["error"]
        target_error = error * tolerance**2 if target_error is None else target_error
        if error <= target_error:
            return state.select("item", "value")

        step = error / sums["curvature"]
        next_error = max(
            error - 2 * step * sums["overlap"] + step**2 * sums["image_size"], 0.0
        )
        next_preconditioned = F.col("eased_residual") - step * F.col("eased_image")
        state = state.withColumns(
            {
                "value": F.col("value") + step * F.col("direction"),
                "residual": F.col("residual") - step * F.col("image"),
                "direction": next_preconditioned
                + next_error / error * F.col("direction"),
            }
        )
    raise ArithmeticError("The system is not positive definite.")


def _apply_preconditioner(block: pa.Table) -> Iterator[dict]:
    is_entry = pc.field("partner").is_valid()
    entries = block.filter(is_entry)
    state = block.filter(~is_entry).sort_by("item")
    items = state["item"].combine_chunks()
    rows, columns = (
        pc.index_in(entries[name], items).to_numpy() for name in ("item", "partner")
    )
    matrix = np.zeros((len(items), len(items)))
    matrix[rows, columns] = matrix[columns, rows] = entries["coefficient"].to_numpy()
    solution = np.linalg.solve(
        matrix, np.column_stack([state["residual"], state["image"]])
    )
    yield {name: state[name] for name in ("item", *_VECTORS)} | dict(
        zip(_PRECONDITIONED_VECTORS, solution.T)
    )
