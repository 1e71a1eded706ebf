"""The raw line stream as a SQL table while it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postlens.schemas import POST_LINES
from postlens.sources.catalog import create_table


def stream_to_table(lines: DataFrame, table: str, checkpoint: str, location: str | None = None,
                    every: str | None = "2 seconds", once: bool = False) -> StreamingQuery:
    """Append every line, unparsed, to ``table``; SQL sees each committed
    micro-batch while the stream runs.  With ``location`` the table is
    created there first (a Parquet table outside the default warehouse)."""
    if location is not None:
        create_table(lines.sparkSession, table, POST_LINES, location)
    writer = (lines.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.toTable(table)

