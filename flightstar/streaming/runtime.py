"""Start file-source streams on a landing zone and replay historical data through them."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightstar.schemas import INPUT_SCHEMAS, to_ddl
from flightstar.sources.tables import read_table
from flightstar.storage import (
    exists,
    make_folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

TRIGGER_INTERVAL = "30 minutes"
BATCH_BYTES = 16 << 30

# A replay splits each table into NUM_DELIVERIES deliveries, or more if they would exceed ROWS_PER_DELIVERY rows each.
NUM_DELIVERIES = 3
ROWS_PER_DELIVERY = 200_000_000

ARRIVAL_ORDER_COLUMNS = {"flight_feed": "ingest_seq", "flight_details": "detail_seq"}

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class LandingZone:
    """A directory that receives Parquet files under `<folder>/<table>`, with trigger and rate limit settings.

    With an `interval`, the stream runs until stopped. Without one, it processes the available files and terminates.
    Files are read oldest first, and any beyond `batch_bytes` are deferred to the next micro-batch.
    """

    folder: str
    interval: str | None = TRIGGER_INTERVAL
    batch_bytes: int | None = BATCH_BYTES

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read an input table's files as a streaming DataFrame."""
        make_folder(spark, path := f"{self.folder}/{table_name}")
        rate_limit_options = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table_name]))
        return reader.options(recursiveFileLookup=True, **rate_limit_options).parquet(
            path
        )

    def start(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_dir: str,
        checkpoint_name: str,
    ) -> StreamingQuery:
        """Start an update-mode query that passes each micro-batch to `handler` and checkpoints under `output_dir`."""
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                handler(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            checkpointLocation=f"{output_dir}/progress/{checkpoint_name}"
        )


def materialize_batch(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Materialize a micro-batch in the caller's session, since a stateful stream's session can't split skewed keys."""
    path = f"{create_scratch_folder(spark)}/batch"
    batch_df.write.parquet(path)
    return spark.read.schema(batch_df.schema).parquet(path)


def replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start_query: Callable[[LandingZone], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
    tables: Sequence[str] = ("flight_feed",),
) -> None:
    """Backfill a stream by replaying historical data through its landing zone.

    Rows whose sequence numbers are not yet in `<output_dir>/landing` are copied there unchanged, in arrival order and
    in deliveries of bounded size. Rows added to the source table out of order are therefore delivered as late data.
    After each delivery, the stream resumes from its checkpoint, processes the delivery as one micro-batch and stops.
    """
    landing_zone = LandingZone(f"{output_dir}/landing", interval=None, batch_bytes=None)
    pending_deliveries = [
        _split_into_deliveries(
            read_table(spark, data_dir, table_name),
            landing_zone,
            table_name,
            num_deliveries,
        )
        for table_name in tables
    ]
    for delivery_dfs in list(zip_longest(*pending_deliveries)) or [()]:
        for table_name, delivery_df in zip(tables, delivery_dfs):
            if delivery_df is not None:
                delivery_df.write.mode("append").parquet(
                    f"{landing_zone.folder}/{table_name}"
                )
        start_query(landing_zone).awaitTermination()


def _split_into_deliveries(
    df: DataFrame, landing_zone: LandingZone, table_name: str, min_deliveries: int
) -> list[DataFrame]:
    """Split the rows not yet in the landing zone into sequence number ranges of roughly equal row count."""
    spark = df.sparkSession
    seq_column = ARRIVAL_ORDER_COLUMNS[table_name]
    path = f"{landing_zone.folder}/{table_name}"
    high_water_mark = None
    if exists(spark, path):
        landed_df = (
            spark.read.schema(f"{seq_column} bigint")
            .option("recursiveFileLookup", "true")
            .parquet(path)
        )
        df, high_water_mark = (
            materialize(df.join(landed_df, seq_column, "left_anti")),
            landed_df.agg(F.max(seq_column)).first()[0],
        )
    row_count, min_seq, max_seq = df.agg(
        F.count("*"), F.min(seq_column), F.max(seq_column)
    ).first()
    if not row_count:
        return []
    num_deliveries = max(min_deliveries, math.ceil(row_count / ROWS_PER_DELIVERY))
    percentiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    upper_bounds = df.agg(
        F.percentile_approx(seq_column, percentiles, 100 * num_deliveries)
    ).first()[0][:-1]
    # The remainder of an interrupted delivery must not be split, or its rows would be processed out of order.
    min_boundary = min_seq if high_water_mark is None else max(min_seq, high_water_mark)
    boundaries = sorted(
        {
            min_seq - 1,
            *(bound for bound in upper_bounds if min_boundary <= bound < max_seq),
            max_seq,
        }
    )
    return [
        df.filter(F.col(seq_column).between(start + 1, end))
        for start, end in pairwise(boundaries)
    ]
