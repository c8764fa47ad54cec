"""Finding the records of CSV files in splits, although a split may begin inside a quoted field.

Each split is cut into chunks of whole lines. A chunk is summed up twice, as if it began outside
quotes and as if it began inside: how it ends, and how many records start in it. A scan of those
summaries tells every chunk which is true. Only records that cross a chunk's edge are shuffled.
"""

import posixpath
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    lag,
    last,
    lead,
    least,
    length,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    try_element_at,
    when,
    zeroifnull,
)

from benefold.functions.csv_text import split_csv_records, ends_inside_quotes
from benefold.functions.expressions import evaluate_once
from benefold.operators.skew import lookup_join
from benefold.sources.filesystem import escape_glob
from benefold.sources.scratch import materialize

CHUNK_BYTES = 1 << 19
# Candidate delimiters for detection, in tie-break order.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}

_CHUNK_KEYS = ["file", "split", "part"]


def detect_delimiter(header: Column) -> Column:
    """Return the delimiter from `DELIMITERS` that occurs most often outside quotes in `header`."""
    unquoted_text = regexp_replace(header, '"[^"]*+"', "")
    candidates = (
        struct(
            length(replace(unquoted_text, lit(delimiter))),
            lit(rank),
            lit(delimiter).alias("mark"),
        )
        for rank, delimiter in enumerate(DELIMITERS.values())
    )
    return least(*candidates)["mark"]


def _is_blank() -> Column:
    return col("value").isin("", "\r")


def _chunk_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines into `text` chunks, whose order in a `file` is (`split`, `part`)."""
    chunk_bytes = CHUNK_BYTES

    # Nested so that it is pickled by value and executors do not need this package installed.
    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split, part = None, 0
        for batch in filter(len, batches):
            files, splits, lines = batch.columns
            chunk_ids = np.cumsum(pc.binary_length(lines).to_numpy() + 1) // chunk_bytes
            is_boundary = (
                np.diff(splits)
                | np.diff(chunk_ids)
                | pc.not_equal(files[1:], files[:-1])
            )
            offsets = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines.cast(pa.string())), "\n"
            )
            parts = []
            for start, _ in pairwise(offsets):
                part = part + 1 if current_split == (files[start], splits[start]) else 0
                current_split = files[start], splits[start]
                parts.append(part)
            columns = [
                files.take(offsets[:-1]),
                splits.take(offsets[:-1]),
                pa.array(parts),
                texts,
            ]
            yield pa.record_batch(columns, ["file", "split", "part", "text"])

    return (
        lines_df.select("_metadata.file_path", "_metadata.file_block_start", "value")
        .mapInArrow(concat_lines, "file string, split bigint, part bigint, text string")
        .withColumn("text", concat("text", lit("\n")))
    )


def _split_chunk(starts_in_quotes: Column) -> Column:
    """Split a chunk into records and fragments. Only an unterminated one ends in a line feed."""
    text = concat(repeat(lit('"'), starts_in_quotes), "text")
    return split_csv_records(text, col("delimiter"), maybe_cut=True)


def _summarize_chunk(starts_in_quotes: int) -> Column:
    def build_summary(fragments: Column) -> Column:
        ends_in_quotes = (
            try_element_at(fragments, lit(-1)).endswith("\n").eqNullSafe(True)
        )
        return struct(
            ends_in_quotes.cast("int").alias("end"),
            (size(fragments) - starts_in_quotes).alias("n"),
        )

    return evaluate_once(_split_chunk(lit(starts_in_quotes)), build_summary)


def _resolve_quote_states(summaries_df: DataFrame) -> DataFrame:
    """Compute each chunk's starting (`inside`) and ending (`end`) quote state and record offsets.

    A chunk either resets the state to a fixed value, preserves it or flips it. The current state
    is therefore the state after the latest reset, toggled once for each flip since then.
    """
    file_window = Window.partitionBy("file").orderBy("split", "part")
    end_if_outside, end_if_inside = (col("summary")[state]["end"] for state in (0, 1))
    base_state = when(end_if_outside == end_if_inside, end_if_outside - col("flips"))
    end_state = (
        zeroifnull(last(base_state, ignorenulls=True).over(file_window)) + col("flips")
    ) % 2
    has_unclosed_quote = lead("part").over(file_window).isNull() & (col("end") == 1)
    quote_error = raise_error(concat("file", lit(" ends inside a quoted field")))
    chunks_df = materialize(
        summaries_df.withColumn(
            "flips", count_if(end_if_outside > end_if_inside).over(file_window)
        )
        .withColumn("end", end_state.cast("int"))
        .withColumn(
            "inside",
            when(has_unclosed_quote, quote_error).otherwise(
                lag("end", 1, 0).over(file_window)
            ),
        )
        .withColumn("n", col("summary")[col("inside")]["n"])
        .withColumn("before", F.sum("n").over(file_window) - col("n"))
        .select(*_CHUNK_KEYS, "inside", "end", "n", "before"),
        "csv-scan",
    )
    # The unpartitioned window has only one row per file. Record counts exclude the header.
    record_count = greatest(F.sum("n") - 1, lit(0))
    offset = F.sum(record_count).over(Window.orderBy("file")) - record_count
    return chunks_df.join(chunks_df.groupBy("file").agg(offset.alias("offset")), "file")


class CsvRecords:
    """Reads raw records from a CSV file or folder, detecting `delimiter` per file if it is None."""

    def __init__(self, spark: SparkSession, path: str, delimiter: str | None):
        if delimiter is not None and len(delimiter) != 1:
            raise ValueError(f"a delimiter is one character, not {delimiter!r}")
        self._path, self._delimiter = path, delimiter
        self._lines = spark.read.text(
            escape_glob(path), lineSep="\n", recursiveFileLookup=True
        )

    def _delimiter_of(self, header: Column) -> Column:
        return lit(self._delimiter) if self._delimiter else detect_delimiter(header)

    def _entry(self) -> Column:
        file_path = col("file")
        folder = f"/{posixpath.basename(self._path)}/"
        entry = substring_index(substring_index(file_path, folder, -1), "/", 1)
        return when(file_path.contains(folder), entry).otherwise("").alias("entry")

    def some_header(self) -> DataFrame:
        """Return any one file's header `record` and `delimiter`; no rows if all files are empty."""
        record = regexp_replace("value", r"\r\z", "")
        return (
            self._lines.filter(~_is_blank())
            .limit(1)
            .select(
                record.alias("record"), self._delimiter_of(record).alias("delimiter")
            )
        )

    def _is_line_by_line(self) -> bool:
        if self._delimiter is None:
            return False
        is_blank_or_partial = _is_blank() | ends_inside_quotes(
            col("value"), self._delimiter
        )
        return self._lines.filter(is_blank_or_partial).isEmpty()

    def _stored_chunks(self) -> DataFrame:
        chunks_df = materialize(_chunk_lines(self._lines), "csv-chunks")
        if self._delimiter:
            return chunks_df.withColumn("delimiter", lit(self._delimiter))
        delimiters_df = (
            chunks_df.withColumn("line", regexp_extract("text", r"[^\r\n]+", 0))
            .filter(col("line") != "")
            .groupBy("file")
            .agg(
                self._delimiter_of(min_by("line", struct(*_CHUNK_KEYS))).alias(
                    "delimiter"
                )
            )
        )
        return lookup_join(
            chunks_df,
            materialize(delimiters_df, "csv-files"),
            ["file"],
            "inner",
            by=_CHUNK_KEYS,
        )

    def read(self, add_position: bool) -> DataFrame:
        """Return each `record` with its `file`, `delimiter` and `is_header` flag.

        `entry` is the top-level file or subfolder containing the record, or empty if the input is
        a single file. With `add_position`, `position` is the zero-based index of each data record,
        ordered by file name and then by position in the file. Without it, the quote state scan is
        skipped if every line is a complete record.
        """
        if not add_position and self._is_line_by_line():
            chunks_df = _chunk_lines(self._lines).withColumn(
                "delimiter", lit(self._delimiter)
            )
            is_header = greatest("split", "part", "place") == 0
            lines = split(replace("text", lit("\r\n"), lit("\n")), "\n")
            return (
                chunks_df.select("*", posexplode_outer(lines).alias("place", "record"))
                .filter(col("record") != "")
                .select(
                    "file",
                    self._entry(),
                    "delimiter",
                    is_header.alias("is_header"),
                    "record",
                )
            )

        chunks_df = self._stored_chunks()
        quote_states_df = _resolve_quote_states(
            chunks_df.select(
                *_CHUNK_KEYS,
                array(_summarize_chunk(0), _summarize_chunk(1)).alias("summary"),
            )
        )
        is_continuation = col("place") < col("inside")
        fragments_df = (
            lookup_join(
                chunks_df,
                materialize(quote_states_df.select("*", self._entry()), "csv-scan"),
                _CHUNK_KEYS,
            )
            .select(
                "*", posexplode(_split_chunk(col("inside"))).alias("place", "record")
            )
            .withColumn("number", col("before") + col("place") - col("inside"))
            .withColumn("is_cut", is_continuation | col("record").endswith("\n"))
        )
        record_keys = ["file", "entry", "delimiter", "offset", "number"]
        text = substr("record", 1 + is_continuation.cast("int")).alias("text")
        sorted_fragments = sort_array(collect_list(struct("split", "part", text)))[
            "text"
        ]
        partial_records_df = fragments_df.filter(greatest("inside", "end") == 1).filter(
            "is_cut"
        )
        reassembled_df = partial_records_df.groupBy(record_keys).agg(
            array_join(sorted_fragments, "")
        )
        return (
            fragments_df.filter(~col("is_cut"))
            .select(*record_keys, "record")
            .union(reassembled_df)
            .withColumn("is_header", col("number") == 0)
            .withColumn("position", col("offset") + col("number") - 1)
        )
