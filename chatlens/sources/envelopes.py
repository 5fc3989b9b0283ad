"""The message topic: publishing keyed JSON envelopes and reading them back.

An envelope is ``(key binary, value binary)``: the author's ``UserID`` as UTF-8
and the JSON payload.  Two transports are supported:

* ``kafka``: a real topic, through Spark's Kafka connector (only when its
  package is on the classpath);
* ``parquet`` (default): an append-only folder of envelope files that a file
  stream reads in arrival order, one or more files per micro-batch.

Records with one key go to one partition in both, so one author's messages keep
their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.schemas import ENVELOPE_SCHEMA
from chatlens.sources.fs import path_exists


def publish_envelopes(envelopes: DataFrame, target: str, fmt: str = "parquet",
                      partitions: int | None = None, options: dict[str, str] | None = None) -> None:
    """Append envelopes to a topic (``fmt="kafka"``, ``target`` = topic) or a folder.

    For Kafka the producer partitions by key and ``acks=all`` waits for every
    replica.  In a folder each key belongs to one of ``partitions`` topic
    partitions (default: the session's shuffle partitions), and offsets follow
    the order of the rows; a busy partition is written by several tasks.
    Offsets continue after the largest one in the folder, so publish to a folder
    from one job at a time.
    """
    data = envelopes.select("key", "value")
    if fmt == "kafka":
        writer = data.write.format("kafka").option("topic", target).option("kafka.acks", "all")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    parts = partitions or int(envelopes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = 0
    if path_exists(envelopes.sparkSession, target):
        last = read_envelopes(envelopes.sparkSession, target).agg(F.max("topic_offset")).head()[0]
        first = 0 if last is None else last + 1
    (data.withColumn("topic_offset", F.monotonically_increasing_id() + first)
     .withColumn("topic_partition", F.pmod(F.hash("key"), F.lit(parts)))
     .withColumn("broker_ts", F.current_timestamp())
     .repartition(parts, "topic_partition", F.shiftright("topic_offset", 17))
     .sortWithinPartitions("topic_partition", "topic_offset")
     .select([f.name for f in ENVELOPE_SCHEMA.fields])
     .write.mode("append").parquet(target))


def read_envelopes(spark: SparkSession, source: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of everything in a topic or envelope folder."""
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("subscribe", source) \
            .option("startingOffsets", "earliest").option("failOnDataLoss", "false")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return _kafka_envelopes(reader.load())
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(source)


def read_envelope_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None,
                         max_offsets_per_trigger: int | None = None,
                         options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic from its earliest offset, or follow an envelope folder.

    Lost Kafka offsets do not fail the query (``failOnDataLoss=false``).  The
    per-trigger limits bound the size of one micro-batch during a backfill.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", source) \
            .option("startingOffsets", "earliest").option("failOnDataLoss", "false")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return _kafka_envelopes(reader.load())
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(source)


def _kafka_envelopes(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").cast("int").alias("topic_partition"),
                     F.col("offset").alias("topic_offset"),
                     F.col("timestamp").alias("broker_ts"), "key", "value")
