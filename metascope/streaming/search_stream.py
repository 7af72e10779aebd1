"""Continuous attribute search with Structured Streaming.

Step attributes arrive as files appended to a folder; transformations are a
static table. Each micro-batch filters new rows by the pattern, joins the
folder id (a stream-static left join, so no state is kept for it) and
drops rows already emitted. De-duplication state holds only the *matching*
keys, never the whole stream. Output goes to a Parquet folder through the
file sink, whose commit log together with the checkpoint makes a restarted
query resume where it stopped, with no row lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metascope.functions.text import like_upper
from metascope.operators.search import SEARCH_KEY, transformation_folders
from metascope.sources.tables import TABLE_SCHEMAS

# Files count as new however old they are, so backfills and copies that keep their times are read.
MAX_FILE_AGE = "36500d"


def matching_stream(attributes: DataFrame, transformations: DataFrame, pattern: str) -> DataFrame:
    """Streaming DataFrame of distinct matching ``(id_transformation, code, value_str, id_directory)``."""
    hits = attributes.where(like_upper(F.col("value_str"), pattern)).select(
        "id_transformation", "code", "value_str"
    )
    joined = hits.join(transformation_folders(transformations), "id_transformation", "left")
    return joined.select(*SEARCH_KEY).dropDuplicates(SEARCH_KEY)


def _watched_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file source watches folders; a single file is watched as its folder filtered by name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return hpath.getParent().toString(), hpath.getName()


def start_attribute_search_stream(
    spark: SparkSession,
    attributes_path: str,
    transformations: DataFrame,
    pattern: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the search over files under ``attributes_path``, appending to ``output_path``.

    ``attributes_path`` is a folder that receives new Parquet files, or one
    Parquet file (its folder is then watched for that file name only).

    ``available_now`` processes everything present and stops (a scheduled
    incremental run); otherwise the query keeps watching the folder.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS["step_attributes"]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name_glob = _watched_folder(spark, attributes_path)
    if name_glob is not None:
        reader = reader.option("pathGlobFilter", name_glob)
    attributes = reader.parquet(folder)
    writer = (
        matching_stream(attributes, transformations, pattern)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
