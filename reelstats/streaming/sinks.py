"""Stream plumbing: file-stream sources, tables merged by key with each batch, changelogs and the current-table view."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.session import full_path, join_path, output_path, output_root
from reelstats.sources.sinks import latest_version, new_version, read_written, write_table
from reelstats.sources.tables import table_path


# Version of the streams' state and output layout; a change of layout gets fresh folders
# instead of resuming from a checkpoint whose state no longer fits.
LAYOUT_VERSION = 4

# After so many batches the log is merged into one row for each key, so a reader never
# has to merge more batches than these.
BATCHES_PER_SNAPSHOT = 50

# How reading fails while no batch has been written.
NOTHING_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def stream_name(name: str, tables_dir: str) -> str:
    """A stable per-input name, so each input folder keeps its own checkpoint and output."""
    digest = hashlib.sha1(full_path(tables_dir).encode()).hexdigest()[:10]
    return f"{name}-v{LAYOUT_VERSION}-{digest}"


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream; new files matching the table's name are picked up.

    The path is a one-file glob (``name.parquet`` or ``name.parquet/`` parts), which the
    file source accepts for a single file as well as for a folder of parts.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def changelog_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return join_path(out_dir or output_root(spark), "streams", name, "changelog")


def stream_checkpoint_path(spark: SparkSession, name: str, out_dir: str | None = None,
                           checkpoint_dir: str | None = None) -> str:
    """Progress and state of a stream.

    By default it sits beside the stream's output, because the two only make sense
    together: a checkpoint resumed against another output folder would skip rows that
    folder never received.
    """
    if checkpoint_dir:
        return join_path(checkpoint_dir, name)
    return join_path(out_dir or output_root(spark), "streams", name, "_checkpoint")


def _read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_YET:
            raise
        return None


def _merged(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The latest row of every key: the newest snapshot merged with the batches after it."""
    log, snapshots = _read_if_any(spark, path), _read_if_any(spark, f"{path}-snapshots")
    if log is None:
        return None
    if snapshots is not None:
        newest = snapshots.orderBy(F.desc("batch_id")).first()
        log = log.where(F.col("batch_id") > newest.batch_id).unionByName(spark.read.parquet(newest.path))
    values = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*keys, "_v.*")


def start_changelog(updates: DataFrame, name: str, keys: list[str], out_dir: str | None = None,
                    checkpoint_dir: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Run an update-mode streaming aggregate, appending each batch's changed rows with its id.

    Now and then the log is merged by ``keys`` into a snapshot.  A snapshot counts once it is
    listed, which happens after all of it is written.
    """
    spark = updates.sparkSession
    path = changelog_path(spark, name, out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            snapshot = f"{path}-{batch_id}-{uuid.uuid4().hex}"
            _merged(spark, path, keys).write.parquet(snapshot)
            listed = spark.createDataFrame([(batch_id, snapshot)], "batch_id bigint, path string")
            listed.write.mode("append").parquet(f"{path}-snapshots")

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", stream_checkpoint_path(spark, name, out_dir, checkpoint_dir))
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def merged_slices(spark: SparkSession, name: str, out_dir: str | None = None) -> dict[int, str]:
    """Where each slice of a table kept by ``start_merge`` lies now; there are as many as it was first started with."""
    if latest_version(spark, f"streams/{name}/slices", out_dir) is None:
        return {}
    return {r.slice: r.path for r in read_written(spark, f"streams/{name}/slices", out_dir).collect()}


def merged_table(spark: SparkSession, name: str, schema: str, out_dir: str | None = None) -> DataFrame:
    """The table kept by ``start_merge`` as of its last whole batch: one row for each key, nothing left to merge."""
    paths = [path for path in merged_slices(spark, name, out_dir).values() if path]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def start_merge(rows: DataFrame, name: str, keys: list[str], newest: list[str], out_dir: str | None = None,
                checkpoint_dir: str | None = None, available_now: bool = True, slices: int = 32) -> StreamingQuery:
    """Merges each batch into a table that holds, for every key, the row whose ``newest`` columns are the greatest.

    The table is dealt into ``slices`` by a hash of the keys.  A batch writes anew only the slices it has rows for, each in one
    task, and readers see them all at once when the new list of slices is published.  Choose the number for slices of about a
    gigabyte; a table keeps the one it began with.  Merging a batch again changes nothing, so a restart is safe, and the stream
    has no state besides the table.
    """
    spark = rows.sparkSession
    schema = rows.select(*keys, *newest).schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        held = merged_slices(spark, name, out_dir) or dict.fromkeys(range(slices), "")
        place = F.pmod(F.xxhash64(*keys), F.lit(len(held))).cast("int")
        best = F.max(F.struct(*newest)).alias("_best")
        arrived = batch.groupBy(*keys).agg(best).select(*keys, "_best.*").withColumn("slice", place).persist()
        touched = [r.slice for r in arrived.select("slice").distinct().collect()]
        if touched:
            both, earlier = arrived, [held[i] for i in touched if held[i]]
            if earlier:
                both = arrived.unionByName(spark.read.schema(schema).parquet(*earlier).withColumn("slice", place))
            path = output_path(spark, f"streams/{name}/merged-{new_version()}", out_dir)
            merged = both.repartition("slice").groupBy("slice", *keys).agg(best).select("slice", *keys, "_best.*")
            merged.write.partitionBy("slice").parquet(path)
            held |= {i: f"{path}/slice={i}" for i in touched}
            write_table(spark.createDataFrame(list(held.items()), "slice int, path string"), f"streams/{name}/slices", out_dir)
        arrived.unpersist()

    writer = (
        rows.writeStream.foreachBatch(merge)
        .option("checkpointLocation", stream_checkpoint_path(spark, name, out_dir, checkpoint_dir))
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_append(rows: DataFrame, name: str, out_dir: str | None = None, checkpoint_dir: str | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Append rows to a Parquet table with Spark's exactly-once file sink."""
    spark = rows.sparkSession
    path = join_path(out_dir or output_root(spark), "streams", name, "rows")
    writer = (
        rows.writeStream.outputMode("append").format("parquet")
        .option("path", path)
        .option("checkpointLocation", stream_checkpoint_path(spark, name, out_dir, checkpoint_dir))
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current(spark: SparkSession, name: str, keys: list[str], values: list[str], schema, out_dir: str | None = None) -> DataFrame:
    """Latest value of every key in a changelog: the row from the highest batch id.

    Rows of a replayed batch are identical, so any of them may be taken.
    """
    merged = _merged(spark, changelog_path(spark, name, out_dir), keys)
    return spark.createDataFrame([], schema) if merged is None else merged.select(*keys, *values)


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, surfacing its failure if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
