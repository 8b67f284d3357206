"""Answer recommendation requests and rulebook questions as they arrive, once per request.

Client retries are exact copies of a request. The stream's state remembers every
request id it has answered, without a time limit, so a retry is never answered
again and a request is answered however late it arrives. The state grows by one
id for each request; for long histories configure Spark's RocksDB state store.
Each micro-batch is then answered with the batch operators and written to its
own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ludex.streaming.tables import read_batches, write_batch

Answer = Callable[[DataFrame], DataFrame]


def start(
    requests: DataFrame,
    answer: Answer,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Deduplicate arriving requests and answer each micro-batch with ``answer``."""
    unique = requests.dropDuplicates(["request_id"])

    def respond(batch: DataFrame, batch_id: int) -> None:
        write_batch(answer(batch), table_path, batch_id)

    writer = unique.writeStream.foreachBatch(respond).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_answers(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    return read_batches(spark, table_path, schema)
