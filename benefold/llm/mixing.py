"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each document gets a deterministic sampling hash (`draw`). A source is repeated for as many full
epochs as fit its target, plus a partial epoch of the documents whose hash is below a threshold.
The threshold comes from a histogram of word counts by hash prefix, in which only the boundary
bucket is refined further.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    col,
    count_if,
    get,
    greatest,
    inline,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from benefold.functions.expressions import nulls_last_sort_key
from benefold.llm.columns import WORD_PATTERN, text_or_empty, pack_row, words
from benefold.llm.ordering import SortedRanges
from benefold.operators.joins import join_null_safe, stack
from benefold.operators.skew import lookup_join
from benefold.sources.scratch import materialize

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 12


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` to sources round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    ranked = SortedRanges(sources, nulls_last_sort_key("source")).with_rank(sources)
    weight = get(array(*map(lit, weights)), (col("rank") % len(weights)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of sources over `max_epochs`."""
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    is_capped, prev_n_capped = lit(False), -1
    while True:
        total, allocated, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        share = (
            weight * (budget * total - allocated) / uncapped_weight
            if uncapped_weight
            else lit(0.0)
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            target = when(is_capped, capacity).otherwise(share)
            return sources.withColumns({"budget": lit(float(budget)), "target": target})
        is_capped = is_capped | (share > capacity)
        prev_n_capped = n_capped


def _refine_boundary_buckets(
    doc_sizes: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Narrow each pending `prefix` to the sub-bucket that exhausts its remaining quota (`rest`)."""
    keys = ["source", "prefix"]
    candidates = doc_sizes.withColumn("prefix", shiftright("draw", shift + BUCKET_BITS))
    if shift + BUCKET_BITS < SAMPLE_HASH_BITS:
        candidates = lookup_join(
            candidates, pending.select(keys), keys, "semi", null_safe=True
        )
    histogram = candidates.groupBy(
        *keys, shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"), (F.min("draw") == F.max("draw")).alias("single")
    )
    words_before = F.sum("words").over(
        Window.partitionBy(keys).orderBy("bucket")
    ) - col("words")
    return (
        join_null_safe(
            histogram.withColumn("below", words_before), pending, keys, "inner"
        )
        .withColumns({"rest": col("rest") - col("below"), "prefix": col("bucket")})
        .filter((col("rest") >= 0) & (col("rest") < col("words")))
        .select(*pending.columns, "words", "single")
    )


def _compute_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the number of full `epochs` and the hash `threshold` for the partial epoch.

    The boundary document is included if that brings the total at least as close to the target.
    """
    target_words = F.round("target").cast("bigint")
    size = greatest("source_size", lit(1))
    plans = targets.withColumns(
        {
            "epochs": call_function("div", target_words, size),
            "rest": target_words % size,
        }
    )
    resolved = [plans.filter(col("rest") == 0).withColumn("threshold", lit(0))]
    pending = plans.filter(col("rest") > 0).withColumn("prefix", lit(0).cast("bigint"))
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize(
            _refine_boundary_buckets(doc_sizes, pending, shift), "boundaries"
        )
        include_boundary = (2 * col("rest") >= col("words")).cast("int")
        threshold = shiftleft(col("prefix") + include_boundary, shift)
        resolved.append(boundaries.filter("single").withColumn("threshold", threshold))
        pending = boundaries.filter(~col("single")).drop("words", "single")
        if pending.isEmpty():
            break
    return stack(resolved).select(*targets.columns, "epochs", "threshold")


class SourceMixture:
    """A weighted sample of `docs` in which `weights` sets the share of words for each `source`.

    Each value in `budgets` is a multiple of the corpus word count. Samples are nested: a larger
    budget includes every copy selected by a smaller one. No document is sampled more than
    `max_epochs` times, and each source is within half a document of its target.

    Null is treated as its own source. Sources without a weight and null or empty texts are
    excluded. Rows with the same ID (including null) and text have the same sampling hash, so they
    count as one document of their combined size. Other columns are ignored, and empty input
    produces an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_epochs: int = 3,
        seed: int = 0,
    ):
        self._docs, self._budgets = docs, set(budgets)
        self._draw = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - SAMPLE_HASH_BITS
        ).alias("draw")
        word_count = F.size(words(text_or_empty())).cast("bigint").alias("size")
        self._sized = materialize(
            docs.select("doc_id", "source", word_count, self._draw), "sizes"
        )
        totals = self._sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        weighted = join_null_safe(
            totals, weights.select("source", "weight"), ["source"], "left"
        )
        sources = materialize(weighted.fillna(0, ["weight"]), "sources")
        targets = stack(
            _allocate_budget(sources, budget, max_epochs) for budget in self._budgets
        )
        self.plan = materialize(
            _compute_sampling_thresholds(self._sized, targets), "thresholds"
        )

    def _with_copies(self, df: DataFrame, plan: DataFrame) -> DataFrame:
        joined = lookup_join(
            df,
            plan,
            ["source"],
            "inner",
            null_safe=True,
            census=self._sized,
            by=["draw"],
        )
        extra_copy = (col("draw") < col("threshold")).cast("int")
        copies = when(col("has_words"), col("epochs") + extra_copy).otherwise(0)
        return joined.withColumn("copies", copies)

    def allocation(self) -> DataFrame:
        """Return `size`, `source_size`, `target` and sampled `copies` for each row and `budget`."""
        df = self._sized.withColumn("has_words", col("size") > 0)
        return self._with_copies(df, self.plan).select(
            "doc_id", "source", "size", "budget", "source_size", "target", "copies"
        )

    def documents(self, budget: float = 1.0) -> DataFrame:
        """Return the rows of `docs` sampled for `budget`, repeated once per copy."""
        if budget not in self._budgets:
            raise ValueError(f"{budget} is not one of the planned budgets")
        has_words = text_or_empty().rlike(WORD_PATTERN).alias("has_words")
        df = self._docs.select(pack_row(), "source", self._draw, has_words)
        sampled = self._with_copies(df, self.plan.filter(col("budget") == budget))
        return sampled.select(inline(array_repeat("row", col("copies").cast("int"))))
