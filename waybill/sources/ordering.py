"""Replay saved messages as a stream in offset order, for order-sensitive jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waybill.schema import MESSAGE_SCHEMA
from waybill.sources.files import Folder
from waybill.sources.tables import Target

_TABLE = "ordered_messages"


def stream_in_order(
    messages: DataFrame,
    target: Target,
    min_batches: int = 4,
    messages_per_core: int = 1_000_000,
) -> DataFrame:
    """Stream `messages` in micro-batches that cover consecutive offset ranges.

    Source files may contain arbitrary offsets, so messages are first range-partitioned into a
    staging table in the target. Later runs append only messages above the maximum staged offset.
    The stream has `min_batches` batches, or more if needed to limit each core to roughly
    `messages_per_core` messages per batch.
    """
    staged = target.table(_TABLE, MESSAGE_SCHEMA)
    cores = target.spark.sparkContext.defaultParallelism

    def order_latest_commit_files() -> None:
        # The file stream source processes files in order of modification time.
        for commit in staged.commits()[-1:]:
            Folder(
                target.spark, f"{target.path}/{_TABLE}/{commit.name}"
            ).age_in_name_order()

    # A previous run may have stopped after committing but before setting modification times.
    order_latest_commit_files()
    max_offset = staged.read().agg(F.max("msg_offset")).first()[0]
    new_df = (
        messages
        if max_offset is None
        else messages.filter(col("msg_offset") > max_offset)
    )
    if count := new_df.count():
        num_files = max(min_batches * cores, count // messages_per_core + 1)
        staged.append(new_df.repartitionByRange(num_files, "msg_offset"))
        order_latest_commit_files()
    return staged.read_stream(maxFilesPerTrigger=str(cores))
