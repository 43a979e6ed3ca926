"""Message topics.

A topic carries one text ``value`` per message.  Two bindings share one
interface:

* **Kafka** (``bootstrap_servers`` set): Spark's ``kafka`` source and sink.
  It needs the ``spark-sql-kafka-0-10`` package on the classpath.
* **Folder** (``path`` set): a folder of JSON-lines text files, one message per
  line.  Spark's file source and sink give the same ``value`` column, resume
  from checkpoints and commit each micro-batch exactly once.

The raw sensor topic additionally exposes each message's position
(``topic_partition``, ``topic_offset``) and broker time (``arrival_time``).
Offline, a landed export of it is a folder of Parquet files with those columns
and ``payload``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlens import schemas

# Messages take several times the room in memory that they take in a compressed export.
TASKS_PER_SPLIT = 4


@dataclass(frozen=True)
class Topic:
    """A topic of text messages, on Kafka or in a folder of JSON lines."""

    name: str
    path: str | None = None
    bootstrap_servers: str | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if (self.path is None) == (self.bootstrap_servers is None):
            raise ValueError("a topic needs exactly one of path or bootstrap_servers")

    @property
    def on_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def kafka_read_options(self, starting_offsets: str | dict = "earliest") -> dict:
        offsets = (starting_offsets if isinstance(starting_offsets, str)
                   else json.dumps({self.name: {str(p): o for p, o in starting_offsets.items()}}))
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "subscribe": self.name,
                "startingOffsets": offsets, **self.options}

    def kafka_write_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.name,
                **self.options}

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic's messages as a stream with one string column ``value``,
        from the earliest message."""
        if self.on_kafka:
            return (spark.readStream.format("kafka").options(**self.kafka_read_options()).load()
                    .select(F.col("value").cast("string").alias("value")))
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(self.path)

    def read_batch(self, spark: SparkSession) -> DataFrame:
        if self.on_kafka:
            return (spark.read.format("kafka").options(**self.kafka_read_options()).load()
                    .select(F.col("value").cast("string").alias("value")))
        return spark.read.text(self.path)

    def write_stream(self, values: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Append a stream of ``value`` strings to the topic, checkpointed."""
        writer = values.select("value").writeStream.outputMode("append").option(
            "checkpointLocation", checkpoint)
        if self.on_kafka:
            return writer.format("kafka").options(**self.kafka_write_options())
        return writer.format("text").option("path", self.path)

    def write_batch(self, values: DataFrame) -> None:
        """Append the ``value`` strings of a batch DataFrame to the topic."""
        if self.on_kafka:
            values.select("value").write.format("kafka").options(**self.kafka_write_options()).save()
        else:
            values.select("value").write.mode("append").text(self.path)


@dataclass(frozen=True)
class SensorTopic:
    """The raw sensor topic with message positions.

    On Kafka the position and broker time come from the record metadata;
    offline they are columns of a Parquet export.  ``path_glob`` picks the
    export's files inside a shared folder.  ``min_partitions`` spreads each
    read over at least that many tasks: Kafka splits offset ranges itself
    (``minPartitions``); a folder of few large files is dealt round-robin.
    """

    name: str = "sensors-sample"
    path: str | None = None
    path_glob: str | None = None
    bootstrap_servers: str | None = None
    options: dict = field(default_factory=dict)
    min_partitions: int | None = None

    @property
    def on_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def _kafka(self, reader, starting_offsets):
        t = Topic(self.name, bootstrap_servers=self.bootstrap_servers, options=self.options)
        reader = reader.format("kafka").options(**t.kafka_read_options(starting_offsets))
        if self.min_partitions:
            reader = reader.option("minPartitions", self.min_partitions)
        raw = reader.load()
        return raw.select(F.col("partition").alias("topic_partition"),
                          F.col("offset").alias("topic_offset"),
                          F.col("timestamp").alias("arrival_time"),
                          F.col("value").cast("string").alias("payload"))

    def _files(self, reader):
        reader = reader.schema(schemas.SENSOR_MESSAGES)
        if self.path_glob:
            reader = reader.option("pathGlobFilter", self.path_glob)
        df = reader.parquet(self.path).select(*[f.name for f in schemas.SENSOR_MESSAGES.fields])
        return df.repartition(self.min_partitions) if self.min_partitions else df

    def read_stream(self, spark: SparkSession, starting_offsets: str | dict = "earliest",
                    max_files_per_trigger: int | None = None) -> DataFrame:
        """Messages as a stream, from the earliest offset or from per-partition
        starting offsets (a dict partition -> offset; unnamed partitions start
        at 0)."""
        if self.on_kafka:
            return self._kafka(spark.readStream, starting_offsets)
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return from_offsets(self._files(reader), starting_offsets)

    def read_batch(self, spark: SparkSession, starting_offsets: str | dict = "earliest") -> DataFrame:
        if self.on_kafka:
            return self._kafka(spark.read, starting_offsets)
        return from_offsets(self._files(spark.read), starting_offsets)


def from_offsets(messages: DataFrame, starting_offsets: str | dict) -> DataFrame:
    """Messages at or after their partition's starting offset (others from 0)."""
    if isinstance(starting_offsets, str):
        if starting_offsets != "earliest":
            raise ValueError("offline topics start from 'earliest' or explicit offsets")
        return messages
    start = F.lit(0).cast("long")
    for partition, offset in sorted(starting_offsets.items()):
        start = F.when(F.col("topic_partition") == F.lit(int(partition)), F.lit(int(offset))).otherwise(start)
    return messages.where(F.col("topic_offset") >= start)


def sensor_topic_of(data_dir: str, min_partitions: int | None = None) -> SensorTopic:
    """The offline sensor topic export stored as ``sensor_messages.parquet``, one file or a folder of them.

    A stream source takes a folder or a pattern, not one file, so the name is written as a pattern
    that matches itself alone.
    """
    return SensorTopic(path=f"{data_dir}/sensor_messages.parque[t]", min_partitions=min_partitions)


def export_topic(spark: SparkSession, data_dir: str) -> SensorTopic:
    """The topic export of ``data_dir`` as a stream source, spread over all cores (an export can be a
    single file), or over several tasks for each of its splits, so that no task's share grows with it."""
    splits = sensor_topic_of(data_dir).read_batch(spark).rdd.getNumPartitions()
    return sensor_topic_of(data_dir, max(spark.sparkContext.defaultParallelism, TASKS_PER_SPLIT * splits))
