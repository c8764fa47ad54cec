"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are collapsed first, then the remaining lines are joined on their deletion
variants. Lines that share a fully narrowed variant are all near-duplicates of each other, so each
is compared only with the earliest one rather than pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    expr,
    first,
    greatest,
    inline_outer,
    length,
    levenshtein,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from benefold.functions.expressions import evaluate_once
from benefold.llm.columns import (
    WHITE_SPACE,
    WORD_PATTERN,
    text_or_empty,
    unpack_row,
    pack_row,
)
from benefold.llm.deletion_variants import narrow_variants, hash_128, widest_variants
from benefold.operators.joins import stack
from benefold.operators.skew import broadcast_if_small, lookup_join
from benefold.sources.scratch import materialize

# Composite key that identifies documents and defines their sort order.
_DOCUMENT_KEYS = ["no_id", "id", "text_hash"]


def _with_document_keys(docs: DataFrame) -> DataFrame:
    return docs.select(
        pack_row(),
        col("doc_id").isNull().alias("no_id"),
        coalesce("doc_id", lit(0).cast(docs.schema["doc_id"].dataType)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _lines() -> Column:
    return split(text_or_empty("row.text"), "\n")


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only when present, since `btrim` scans the whole line."""
    padded = [
        check(char)
        for char in WHITE_SPACE
        for check in (line.startswith, line.endswith)
    ]
    return when(greatest(*padded), btrim(line, lit(WHITE_SPACE))).otherwise(line)


def _first_occurrences(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each distinct line's first position (`place`) and its widest variants' `keys`."""
    variants = widest_variants("line", "length", max_edits) if max_edits else []
    keys = array(*(expr(f"if({v.fits}, {v.key}.high, NULL)") for v in variants))
    return (
        docs.select(*_DOCUMENT_KEYS, posexplode_outer(_lines()).alias("number", "line"))
        .withColumn("line", _trim_line(col("line")))
        .withColumn("length", length("line"))
        .filter(col("length") >= min_chars)
        .select(
            expr(hash_128("line")).alias("hash"),
            struct(*_DOCUMENT_KEYS, "number").alias("place"),
            keys.cast("array<bigint>").alias("keys"),
        )
        .groupBy("hash.high", "hash.low")
        .agg(F.min("place").alias("place"), first("keys").alias("keys"))
        .select("place", "keys")
    )


def _filter_shared_keys(df: DataFrame, key: Column) -> DataFrame:
    """Keep rows whose `key` occurs more than once."""
    keyed = df.withColumn("shared", key)
    counts = materialize(
        keyed.groupBy("shared").count().filter(col("count") > 1), "shared-keys"
    )
    matched = lookup_join(
        keyed, counts, ["shared"], "semi", census=counts, weight="count"
    )
    return matched.drop("shared")


def _shared_widest_variants(
    docs: DataFrame, deduped: DataFrame, max_edits: int
) -> DataFrame:
    """Find the widest variants shared between lines by key, then fetch the text for those only."""
    keys = deduped.select("place", posexplode("keys").alias("which", "key")).dropna(
        subset="key"
    )
    candidates = materialize(
        _filter_shared_keys(keys, col("key")).select("place.*", "which"),
        "suspect-lines",
    )
    by_document = candidates.groupBy(_DOCUMENT_KEYS).agg(
        collect_list(struct("number", "which")).alias("wanted")
    )
    variants = [expr(v.packed()) for v in widest_variants("line", "length", max_edits)]

    def with_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("line", lines[entry["number"]])
        )

    return (
        docs.join(broadcast_if_small(by_document, candidates.count()), _DOCUMENT_KEYS)
        .select(*_DOCUMENT_KEYS, inline_outer(evaluate_once(_lines(), with_text)))
        .distinct()
        .withColumn("line", _trim_line(col("line")))
        .withColumn("length", length("line"))
        .select(
            struct(*_DOCUMENT_KEYS, "number").alias("place"),
            array(*variants)[col("which")].alias("variant"),
        )
    )


def _find_near_duplicates(widest: DataFrame, max_edits: int) -> DataFrame:
    """Return the position (`place`) of each line within `max_edits` of an earlier, different line.

    Two rounds of square-root decomposition keep the cost near O(n^1.5) for one edit on a line of n
    characters. Edit distance is verified only on the substring around the deletions (`stretch`);
    matching keys imply that the rest of the line is equal.
    """
    coarse = narrow_variants(widest, max_edits, fully=False)
    shared = _filter_shared_keys(materialize(coarse, "variants"), col("variant.key"))
    refined = narrow_variants(
        shared.withColumn("stretch", col("variant.deleted")), max_edits, fully=True
    )
    variants = materialize(
        refined.select("variant.key", "place", "stretch"), "variants"
    )
    earliest = materialize(
        variants.groupBy("key")
        .agg(
            F.min(struct("place", "stretch")).alias("first"), count("*").alias("count")
        )
        .filter(col("count") > 1),
        "earliest",
    )
    return (
        lookup_join(
            variants, earliest, ["key"], "inner", census=earliest, weight="count"
        )
        .filter(col("place") > col("first.place"))
        .filter(levenshtein("stretch", "first.stretch", max_edits) >= 0)
        .select("place")
    )


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 1,
    *,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove from `text` each line within `max_edits` character edits of any earlier line.

    Lines are split on line feeds and trimmed for comparison. Lines shorter than `min_chars` (by
    default, only blank lines) are always kept. Lines are ordered by `doc_id` (nulls last), text
    hash and line number. An earlier line counts as a match even if it is itself removed.

    All rows are returned, with `n_lines` and `n_removed` added or replaced and other columns
    unchanged. Null text stays null and, like empty text, has zero lines. Lines may be of any
    length. Rows with the same ID and text are treated as one document and get the same result.
    Empty input produces empty output. If `drop_emptied` is set, rows that had lines removed and
    have no words left are dropped.
    """
    if max_edits < 0 or min_chars < 1:
        raise ValueError("max_edits must be at least 0 and min_chars at least 1")
    keyed_docs = _with_document_keys(docs)
    deduped = materialize(_first_occurrences(keyed_docs, max_edits, min_chars), "lines")
    keep_flags = [deduped.select("place.*", lit(True).alias("stays"))]
    if max_edits:
        widest = materialize(
            _shared_widest_variants(keyed_docs, deduped, max_edits), "variants"
        )
        near_duplicates = _find_near_duplicates(widest, max_edits)
        keep_flags.append(near_duplicates.select("place.*", lit(False).alias("stays")))

    def collect_indices(condition: Column) -> Column:
        return collect_list(when(condition, col("number")))

    unique = array_except(collect_indices(col("stays")), collect_indices(~col("stays")))
    by_document = stack(keep_flags).groupBy(_DOCUMENT_KEYS).agg(unique.alias("unique"))

    def is_short(line: Column) -> Column:
        return substring(_trim_line(line), min_chars, 1) == ""

    short_indices = array_compact(
        transform("lines", lambda line, i: when(is_short(line), i))
    )
    retained_indices = sort_array(concat(coalesce("unique", array()), short_indices))
    text = array_join(transform("kept", lambda i: col("lines")[i]), "\n")
    n_lines = when(col("row.text") != "", size("lines")).otherwise(0)
    result = (
        keyed_docs.join(materialize(by_document, "kept-lines"), _DOCUMENT_KEYS, "left")
        .withColumn("lines", _lines())
        .withColumn("kept", retained_indices)
    )
    if drop_emptied:
        has_word = exists(
            "lines", lambda line: is_short(line) & line.rlike(WORD_PATTERN)
        )
        is_unchanged = size("kept") == size("lines")
        result = result.filter((size("unique") > 0) | is_unchanged | has_word)
    return unpack_row(
        result,
        text=when(col("row.text").isNotNull(), text),
        n_lines=n_lines.cast("bigint"),
        n_removed=(size("lines") - size("kept")).cast("bigint"),
    )
