"""Keyed tables kept current by micro-batches through idempotent merges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from labtrail.sinks.keyed import KeyedTable


def batch_merger(table: KeyedTable, combine: list[Column], partial: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function that reduces each batch with ``partial`` and merges it into ``table``.

    A batch rewrites only the buckets its keys fall in, each completely before readers
    see it, so they and a restarted stream always have whole rows.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        table.combine(partial(batch), combine)

    return run
