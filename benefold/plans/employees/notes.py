"""Parsing free-text employee notes into long and wide tables."""

import itertools
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, inline, map_keys

from benefold.functions.notes import parse_note_pairs, parse_key_values
from benefold.operators.skew import ensure_min_parallelism
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.scratch import materialize


def explode_notes(employees: DataFrame) -> DataFrame:
    """Explode notes into one row per employee record and note key."""
    pairs = inline(parse_note_pairs(col("notes"))).alias("note_key", "note_value")
    return employees.select("row_pos", pairs)


def _column_names(keys: Iterable[str]) -> dict[str, str]:
    """Map each key to a column name that needs no quoting and is case-insensitively unique."""
    used_names, names = {"row_pos"}, {}
    for key in keys:
        base_name = re.sub(r"\W", "_", key) or "blank"
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{n}" for n in itertools.count(2))
        )
        names[key] = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(names[key].lower())
    return names


def pivot_notes(employees: DataFrame, max_columns: int | None = None) -> DataFrame:
    """Pivot notes into one row per employee record and one column per key.

    Each column stores its original key in the `note_key` metadata field. Raises ValueError if
    `max_columns` is set and the number of keys exceeds it.
    """
    pairs = parse_key_values(col("notes")).alias("pairs")
    notes = ensure_min_parallelism(employees.select("row_pos", "notes"), "row_pos")
    parsed = materialize(notes.select("row_pos", pairs), "notes")
    key_counts = (
        parsed.select(explode(map_keys("pairs")).alias("key")).groupBy("key").count()
    )
    sorted_keys = key_counts.orderBy(desc("count"), "key")
    keys = (
        sorted_keys.collect()
        if max_columns is None
        else sorted_keys.take(max_columns + 1)
    )
    if max_columns is not None and len(keys) > max_columns:
        raise ValueError(f"the notes have more than {max_columns} keys")
    columns = [
        col("pairs")[key].alias(name, metadata={"note_key": key})
        for key, name in sorted(_column_names(row.key for row in keys).items())
    ]
    return parsed.select("row_pos", *columns)


def notes_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per key-value pair in the notes, for filtering and grouping."""
    return explode_notes(Inputs(spark, data_dir).employees(ordered=True))


def notes_wide_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_columns: int | None = None,
) -> DataFrame:
    """Write the notes with one column per key, for tools that do not support map columns."""
    notes = pivot_notes(Inputs(spark, data_dir).employees(ordered=True), max_columns)
    return Outputs(spark, output_dir).parquet("employee_notes", notes)
