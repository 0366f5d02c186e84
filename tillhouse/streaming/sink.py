"""Exactly-once database sink for streaming micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.model.table import Table
from tillhouse.sources.database import Database, Transaction
from tillhouse.sources.scratch import temporary_pins

MERGE_FILES_EVERY = 25


def exactly_once(
    stream: DataFrame,
    database: Database,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    appends_to: Sequence[Table] = (),
) -> DataStreamWriter:
    """Return an unstarted writer that atomically commits each batch's writes and progress.

    On restart, Spark may replay the last batch. A committed batch is skipped; an uncommitted one is
    safe to retry because none of its writes were visible. The checkpoint is stored inside the
    database so that both are retained or lost together. Small files in the `appends_to` tables are
    compacted periodically so that a long-running stream does not slow down.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        database.refresh()
        if batch_id < database.batches_done(name):
            # Force evaluation: stateful operators only persist state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_pins(), database.begin() as txn:
            apply_batch(txn, batch_df)
            txn.record_progress(name, batches=batch_id + 1)
            if txn.batches_done(name) % MERGE_FILES_EVERY == 0:
                for table in appends_to:
                    txn.merge_small_writes(table)

    restarts = database.progress(name).get("restarts", 0)
    checkpoint = database.folder.resolve(f"_checkpoints/{name}-{restarts}")
    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint
    )
