"""Read Parquet folders as file streams, and replay whole tables through them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voyagemart.runtime.concurrency import map_concurrently
from voyagemart.runtime.scratch import Scratch
from voyagemart.schema import Table, Tables


def read_file_stream(
    spark: SparkSession, table: Table, folder: str, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Stream the files that arrive under ``folder``, processing any backlog at ``batch_bytes`` per trigger."""
    # By default Spark silently ignores a file that is a week older than the newest it has seen.
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": batch_bytes,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(table.ddl).options(**options).parquet(folder)


def replay_tables(
    inputs: Tables,
    tables: Sequence[Table],
    start_query: Callable[..., StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Replay whole tables through a streaming job in several deliveries, for backfills or testing.

    ``start_query`` takes one stream per table. It is called after each delivery, so the job must
    resume from its checkpoint. Rows are hash-partitioned across deliveries, so they arrive out of order.
    """
    spark = inputs[tables[0].name].sparkSession
    with Scratch(spark, "replay") as scratch:
        staging_path = f"{scratch.path}/waiting"
        landing_path = f"{scratch.path}/arrived"

        def prepare_stream(table: Table) -> DataFrame:
            partitioned = table.conform(inputs[table.name]).selectExpr(
                "*", f"pmod(xxhash64(*), {num_deliveries}) AS delivery"
            )
            partitioned.write.partitionBy("delivery").parquet(
                f"{staging_path}/{table.name}"
            )
            scratch.make_folder(f"{landing_path}/{table.name}")
            return read_file_stream(spark, table, f"{landing_path}/{table.name}")

        streams = map_concurrently(spark, prepare_stream, tables)
        for delivery_id in range(num_deliveries):
            for table in tables:
                delivery_path = f"{staging_path}/{table.name}/delivery={delivery_id}"
                if scratch.exists(delivery_path):
                    scratch.move(
                        delivery_path, f"{landing_path}/{table.name}/{delivery_id}"
                    )
            start_query(*streams).awaitTermination()
