"""Current tracking state of the supply schedule, maintained as buyers' edits land.

The stream removes edits that land twice (streaming de-duplication on the edit
id) and keeps, per schedule line, the winning edit (greatest ``edited_at``,
ties to the greater ``edit_id``) and the number of distinct edits in a
streaming aggregation. A late-landing older edit therefore never replaces a
newer one. Nulls in the line key form their own group.

Each micro-batch emits the lines whose state changed ("update" mode). They are
appended to a state log together with the batch id; the current state of a
line is its row from the largest batch id. A micro-batch replayed after a
restart appends the same rows with the same batch id again, which the reader
absorbs, so the state is exact after any stop and restart and no file is ever
rewritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plancast.operators.edits import LINE_KEY, TRACKING
from plancast.streaming.ingest import (
    default_checkpoint,
    landing_stream,
    run_query,
    start_query,
    with_trigger,
)

STATE_COLUMNS = LINE_KEY + TRACKING + ["edited_by", "edited_at", "edit_id", "n_edits"]


def latest_edits_stream(edits: DataFrame) -> DataFrame:
    """Streaming aggregation: winning edit and edit count per schedule line."""
    payload = F.struct(*[F.col(c) for c in TRACKING + ["edited_by", "edited_at", "edit_id"]])
    order = F.struct(F.col("edited_at"), F.col("edit_id"))
    return (edits.dropDuplicates(["edit_id"])
            .groupBy(*LINE_KEY)
            .agg(F.max_by(payload, order).alias("w"), F.count(F.lit(1)).alias("n_edits"))
            .select(*LINE_KEY, "w.*", "n_edits"))


def _append_versions(state_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(state_dir))
    return write


def start_edits_state(spark: SparkSession, landing_dir: str, schema: StructType,
                      state_dir: str, checkpoint_dir: str | None = None,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None,
                      wait: bool = True, state_partitions: int | None = None,
                      trigger_interval: str | None = None) -> StreamingQuery:
    """Maintain the tracking-state log at ``state_dir`` from edit files landing in ``landing_dir``.

    Progress and state are kept in ``checkpoint_dir`` (default: below
    ``spark.checkpoint.dir``).
    """
    checkpoint_dir = checkpoint_dir or default_checkpoint(spark, "edits_state", state_dir)
    state = latest_edits_stream(landing_stream(spark, landing_dir, schema, max_files_per_trigger))
    writer = (state.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_append_versions(state_dir)))
    writer = with_trigger(writer, available_now, trigger_interval)
    return run_query(start_query(writer, spark, state_partitions), wait)


def read_edits_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current tracking state per schedule line: each line's row from its latest batch."""
    log = spark.read.parquet(state_dir)
    row = F.struct(*[F.col(c) for c in STATE_COLUMNS if c not in LINE_KEY])
    return (log.groupBy(*LINE_KEY)
            .agg(F.max_by(row, "batch_id").alias("s"))
            .select(*LINE_KEY, "s.*"))
