"""Generate the deletion neighbourhood of a line as hashed keys, from coarse to fine.

Two lines are within edit distance k if and only if both match one pattern with k holes, each of
which a line fills with one character or leaves empty. A variant is a line with its holes deleted,
and its key is a hash of the remaining text and the hole positions. See Bocek, Hunt and Stiller,
"Fast similarity search in large dictionaries" (2007).

A line of n characters has about n^k variants, nearly all of which match nothing, so holes start
as wide spans and are narrowed in steps. Lines that share a variant also share the wider one that
contains it, so narrowing only the variants shared with another line loses no matches.

Expressions are built as Spark SQL strings because they have too many nodes for the Column API.
"""

from collections.abc import Sequence
from itertools import accumulate, combinations_with_replacement, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


class Hole(NamedTuple):
    """A pattern span. Up to its end, the line has `short` fewer characters than the pattern."""

    start: str
    width: str
    short: str

    def part(self, index: str, n_parts: str) -> "Hole":
        """Split this span into `n_parts` near-equal parts and return the one at `index`."""
        low, high = (
            f"({self.width} * {bound} div {n_parts})"
            for bound in (index, f"({index} + 1)")
        )
        return Hole(f"({self.start} + {low})", f"({high} - {low})", self.short)

    def packed(self) -> str:
        return f"named_struct('start', {self.start}, 'width', {self.width}, 'short', {self.short})"


class Variant(NamedTuple):
    """The hash `key` of the retained text, the `deleted` text, and `holes` as spans of `deleted`.

    `fits` is false if the line is too short to have this variant.
    """

    key: str
    deleted: str
    holes: str
    fits: str

    def packed(self) -> str:
        return f"named_struct('key', {self.key}, 'deleted', {self.deleted}, 'holes', {self.holes})"


def hash_128(*exprs: str) -> str:
    """Return SQL for a 128-bit hash. A 64-bit hash would collide on the lines of a large corpus."""
    args_sql = ", ".join(exprs)
    return f"named_struct('high', xxhash64({args_sql}), 'low', xxhash64(1, {args_sql}))"


def _delete_spans(
    text: str, length: str, key_prefix: str, holes: Sequence[Hole]
) -> Variant:
    """Delete `holes` from `text`. They must be identical or disjoint; duplicates are deleted once."""

    def substring_sql(start: str, end: str) -> str:
        return f"substring({text}, int({start} + 1), int({end} - {start}))"

    key_parts = []
    deleted = []
    rebased_holes = []
    conditions = []
    previous, end, offset = Hole("-1", "0", "0"), "0", "0"
    for hole in holes:
        is_duplicate = f"{hole.start} = {previous.start}"
        start = f"if({is_duplicate}, {end}, {hole.start} - {previous.short})"
        key_parts += [hole.start, substring_sql(end, start)]
        shortfalls = (
            f"if({other.start} = {hole.start}, {other.short}, 0)" for other in holes
        )
        end = f"({hole.start} + {hole.width} - greatest(0, {', '.join(shortfalls)}))"
        deleted.append(substring_sql(start, end))
        offset = f"({offset} + if({is_duplicate}, 0, {previous.width}))"
        rebased_holes.append(hole._replace(start=offset).packed())
        conditions += [
            f"{hole.start} >= {previous.start}",
            f"{hole.width} > 0",
            f"{end} >= {start}",
        ]
        previous = hole
    return Variant(
        hash_128(key_prefix, *key_parts, substring_sql(end, length)),
        f"concat({', '.join(deleted)})",
        f"array({', '.join(rebased_holes)})",
        " AND ".join(conditions),
    )


def widest_variants(line: str, length: str, max_edits: int) -> list[Variant]:
    """Return the variants that delete up to `max_edits` of a line's `max_edits` + 1 parts."""
    variants = []
    for empty_flags in product((0, 1), repeat=max_edits):
        width = f"(bigint({length}) + {sum(empty_flags)})"
        for part_indices in combinations_with_replacement(
            range(max_edits + 1), max_edits
        ):
            holes = [
                Hole("0", width, str(shortfall)).part(
                    str(part_index), str(max_edits + 1)
                )
                for part_index, shortfall in zip(
                    part_indices, accumulate(empty_flags), strict=True
                )
            ]
            variants.append(_delete_spans(line, length, width, holes))
    return variants


def narrow_variants(df: DataFrame, max_edits: int, *, fully: bool) -> DataFrame:
    """Explode each `variant` into all variants that delete just one part of each of its holes.

    A hole of w characters is split into ceil(sqrt(w)) parts, or into w parts if `fully` is set.
    """
    other_cols = [name for name in df.columns if name != "variant"]
    df = df.select(*other_cols, "variant.*").withColumn("length", F.length("deleted"))
    holes = []
    for i in range(max_edits):
        hole = Hole(*(f"holes[{i}].{name}" for name in Hole._fields))
        n_parts = hole.width if fully else f"ceil(sqrt({hole.width}))"
        df = df.selectExpr("*", f"explode(sequence(0, {n_parts} - 1)) AS pick{i}")
        df = df.withColumn(f"hole{i}", expr(hole.part(f"pick{i}", n_parts).packed()))
        holes.append(Hole(*(f"hole{i}.{name}" for name in Hole._fields)))
    variant = _delete_spans("deleted", "length", "key", holes)
    return df.filter(variant.fits).selectExpr(
        *other_cols, f"{variant.packed()} AS variant"
    )
