"""Read a landing folder of uploads as a table with one row per file.

The folder has a subfolder for each feed, such as `claims/` or `lookup/`. The table has the columns
`file_id`, `feed` (the subfolder name), `landed_at` and `content`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, substring_index, xxhash64

from benefold.sources.filesystem import escape_glob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _load(reader, landing_dir: str) -> DataFrame:
    files_df = reader.load(
        escape_glob(landing_dir),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )
    feed_and_filename = substring_index("path", "/", -2)
    return files_df.select(
        xxhash64(feed_and_filename).alias("file_id"),
        substring_index(feed_and_filename, "/", 1).alias("feed"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def read_uploads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the files currently in `landing_dir`. A file's id depends only on its feed and name."""
    return _load(spark.read, landing_dir)


def read_uploads_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read existing and newly arriving files in `landing_dir` as a stream."""
    return _load(spark.readStream, landing_dir)
