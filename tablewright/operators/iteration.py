"""Iterative per-group computations that run until convergence.

Small groups run all iterations within a single task. For hot keys, each iteration is a
distributed aggregation whose result is joined back to the rows for the next iteration.
"""

from collections.abc import Callable, Sequence
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.operators.partitioning import Operator
from tablewright.scratch import materialize, materialized

UNCONVERGED_COL = "_moving"


def solve_per_group(
    df: DataFrame,
    keys: Sequence[str],
    solver: Callable[..., list[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Call `solver` on each small group, passing its non-key columns as NumPy arrays.

    `solver` must return rows matching the `result_ddl` schema.
    """
    keys = list(keys)
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def solve_group(key: tuple, group: pa.Table) -> pa.Table:
        results = solver(
            *(column.to_numpy() for column in group.drop_columns(keys).columns)
        )
        rows = ((*(scalar.as_py() for scalar in key), *result) for result in results)
        return pa.table(list(map(list, zip(*rows))), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(solve_group, schema)


@materialized
def settle_across_tasks(
    state: DataFrame, step: Operator, max_steps: int | None = None
) -> DataFrame:
    """Apply `step` until no row has `UNCONVERGED_COL` set or `max_steps` is reached.

    `step` must leave converged rows unchanged. Each state is materialized so that its size is
    known and a small state can be joined without a shuffle.
    """
    state = materialize(state)
    for _ in islice(count(), max_steps):
        state = materialize(step(state))
        if state.where(UNCONVERGED_COL).isEmpty():
            break
    return state
