"""Parsing and formatting of key-value pairs in free text, such as "lead: Ana; unit:Ledger"."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    get,
    instr,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

from benefold.functions.expressions import evaluate_once
from benefold.functions.text import strip

# Delimiters between the key-value pairs in a note.
PAIR_SEPARATORS = "[;|,]"


def _parse_indexed_pair(piece: Column, position: Column) -> Column:
    key = substring_index(piece, ":", 1)
    value = substr(piece, instr(piece, ":") + 1)
    return struct(
        strip(key).alias("key"), position.alias("position"), strip(value).alias("value")
    )


def _keep_last_per_key(pairs: Column) -> Column:
    return F.filter(
        pairs, lambda pair, i: ~pair["key"].eqNullSafe(get(pairs, i + 1)["key"])
    )


def parse_note_pairs(notes: Column) -> Column:
    """Parse a note into (key, value) structs sorted by key. Null input gives an empty array.

    Each segment is split on its first colon and both sides are trimmed. Segments without a colon
    are dropped, and duplicate keys keep their last value.
    """
    segments = split(coalesce(notes, lit("")), PAIR_SEPARATORS)
    pairs = transform(
        F.filter(segments, lambda piece: piece.contains(":")), _parse_indexed_pair
    )
    deduplicated = evaluate_once(sort_array(pairs), _keep_last_per_key)
    return transform(deduplicated, lambda pair: pair.dropFields("position"))


def parse_key_values(notes: Column) -> Column:
    """Parse a note's key-value pairs into a map."""
    return map_from_entries(parse_note_pairs(notes))


def format_key_values(pairs: Column) -> Column:
    """Serialize a map as "key:value;key:value", sorted by key."""
    entries = sort_array(map_entries(pairs))
    return array_join(
        transform(entries, lambda e: concat_ws(":", e["key"], e["value"])), ";"
    )
