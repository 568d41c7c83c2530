"""Message topics as streams (needs the Kafka connector on the classpath)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               options: dict | None = None) -> DataFrame:
    """A stream of a topic's messages as UTF-8 text with their offsets.

    ``starting`` applies only when the query has no checkpoint yet; after that the
    checkpointed offsets decide, so a restart neither repeats nor skips a message.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("offset", F.col("value").cast("string").alias("value"))
