"""Streaming sources of trade-topic records, with the broker's fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import RECORD_SCHEMA


def stream_topic_files(
    spark: SparkSession, directory: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay a folder of stored topic records (Parquet) as a stream. New files
    are picked up as they land; each file is read once per checkpoint."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(directory)


def stream_topic_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", **options
) -> DataFrame:
    """Subscribe to the trade topic (needs the Kafka connector on the class
    path); ``starting_offsets="latest"`` matches a live deployment that skips
    history."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in RECORD_SCHEMA.fields])
