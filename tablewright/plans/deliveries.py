"""Incrementally upsert a feed into a stored table, in batches of complete deliveries."""

import math
from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.scratch import scratch_scope
from tablewright.sources.stored_table import StoredTable

# Maximum number of deliveries per pass. A larger backlog takes multiple passes.
_LISTED_DELIVERIES = 1000


def apply_deliveries(
    table: StoredTable,
    feed: DataFrame,
    compute_changes: Callable[[StoredTable, DataFrame], DataFrame],
    batches: int,
) -> None:
    """Upsert the unapplied deliveries in `feed` into `table`, in up to `batches` batches per pass.

    `compute_changes` takes the table and a batch, and returns the rows to upsert. Fewer batches
    mean fewer rereads of shared files; more batches mean less work is lost if the run is interrupted.
    """
    delivery, has_more = F.col("delivery"), True
    while has_more:
        pending_df = (
            feed.select(delivery).filter(~delivery.isin(table.applied())).distinct()
        )
        pending_ids = [
            delivery_id
            for (delivery_id,) in pending_df.orderBy(delivery).take(_LISTED_DELIVERIES)
        ]
        has_more = len(pending_ids) == _LISTED_DELIVERIES
        for delivery_ids in batched(
            pending_ids, max(math.ceil(len(pending_ids) / batches), 1)
        ):
            with scratch_scope():
                table.upsert(
                    compute_changes(table, feed.filter(delivery.isin(*delivery_ids))),
                    delivery_ids,
                )
