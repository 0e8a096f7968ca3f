"""Mix sources to target weights without sorting or shuffling documents.

Each source is repeated for as many full epochs as fit its target. The remainder is sampled by applying a threshold
to a deterministic document hash. The threshold comes from a histogram of token counts by hash bucket; only the bucket
containing the target is refined. Thresholds rise with the budget, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tollmark.llm.support.joins import lookup_join, unpack_row_struct, pack_row_struct
from tollmark.operators.joins import union_by_name
from tollmark.operators.running import with_row_number
from tollmark.workspace import materialize

_HASH_BITS = 60
_BUCKET_BITS = 12

# Either a mapping from source to weight (unlisted sources default to 0), or a sequence of weights assigned
# round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def count_words() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling quotas for one or more budgets. Created by ``plan_mix``."""

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def account(self, budget: float) -> DataFrame:
        """Report each planned row's ``size``, source size and ``target``, ``copies`` and sampled tokens (``taken``)."""
        copies_df = self._with_copies(self.sizes, budget).withColumn(
            "taken", col("size") * col("copies")
        )
        return copies_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "origin.source",
        )

    def apply(self, documents: DataFrame, budget: float) -> DataFrame:
        """Build the mix by emitting the planned number of copies of each document, preserving all columns."""
        copies_df = self._with_copies(
            pack_row_struct(
                documents, origin=_null_safe_source_key(), lot=_sampling_hash(self.seed)
            ),
            budget,
        )
        return unpack_row_struct(
            copies_df.select(
                "row", explode(array_repeat(lit(0), col("copies").cast("int")))
            )
        )

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"The plan has the budgets {self.budgets}, not {budget}.")
        joined = lookup_join(
            df, self.quotas.filter(col("budget") == budget), ["origin"]
        )
        return joined.withColumn(
            "copies", col("epochs") + (col("lot") < col("threshold")).cast("long")
        )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    *,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget, given as a multiple of the corpus size, across ``source`` values by weight.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed until no source
    exceeds its cap. Documents are never split, so a source deviates from its target by at most half a document.
    ``size`` is the per-document token count expression and defaults to ``count_words``.

    A null size counts as 0, and a null source is treated as its own source. Sources with no tokens or no weight get
    a target of 0 and are excluded. Rows with the same ``doc_id`` and ``text`` are all counted, and are sampled or
    dropped together. The result is deterministic for the given rows and seed. Empty input produces an empty mix.
    Other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_epochs) < 0
    ):
        raise ValueError(
            "Give at least one weight and one budget, and nothing negative."
        )
    token_count = coalesce(
        (count_words() if size is None else size).cast("long"), lit(0)
    )
    sizes = materialize(
        documents.select(
            "doc_id",
            _null_safe_source_key().alias("origin"),
            _sampling_hash(seed).alias("lot"),
            token_count.alias("size"),
        )
    )
    sources = materialize(
        _with_weight(
            sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), weights
        )
    )
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    targets = union_by_name(
        *[_with_target(sources, budget, max_epochs) for budget in budgets]
    )

    target_tokens = F.round("target").cast("long")
    epoch_tokens = greatest("source_size", lit(1))
    quotas = targets.withColumns(
        {
            "epochs": call_function("div", target_tokens, epoch_tokens),
            "missing": target_tokens % epoch_tokens,
        }
    )
    thresholds = _find_thresholds(
        sizes, quotas.filter("missing > 0").select("origin", "budget", "missing")
    )
    quotas = quotas.join(thresholds, ["origin", "budget"], "left").fillna(
        {"threshold": 0}
    )
    return MixPlan(sizes, materialize(quotas), budgets, seed)


def mix_sources(
    documents: DataFrame, weights: Weights, budget: float = 1.0, **options
) -> DataFrame:
    """Resample documents to the target source weights, preserving all columns. See ``plan_mix``."""
    return plan_mix(documents, weights, [budget], **options).apply(documents, budget)


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS)


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [((source,), float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "origin struct<source: string>, weight double"
        )
        return sources.join(weights_df, "origin", "left").fillna({"weight": 0.0})
    numbered = with_row_number(
        sources, [col("origin.source").asc_nulls_last()], "place"
    )
    weight_array = lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[(col("place") - 1) % len(weights)]
    ).drop("place")


def _with_target(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute targets by water-filling: raise the tokens per unit weight until no more sources reach their cap."""
    token_cap = col("source_size") * max_epochs
    weight = col("weight")
    level, previous_level = 0.0, -1.0
    while level > previous_level:
        is_capped = weight * level >= token_cap
        remaining_tokens = budget * F.sum("source_size") - F.sum(
            when(is_capped, token_cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_tokens, F.sum(when(~is_capped, weight)))
        ).first()[0]
        level, previous_level = max(level, next_level or 0.0), level
    return sources.withColumns(
        {
            "budget": lit(budget),
            "target": least(weight * level, token_cap.cast("double")),
        }
    )


def _find_thresholds(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source and budget, find the hash ``threshold`` whose sample is closest to ``missing`` tokens."""
    rows = sizes.filter("size > 0").drop("doc_id")
    remainders = remainders.withColumn("prefix", lit(0))
    # Each window partition holds one histogram, so its row count is bounded by the number of buckets.
    histogram_window = Window.partitionBy("origin", "prefix").orderBy("bucket")
    threshold_dfs = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histograms = (
            rows.groupBy("origin", shiftright("lot", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("tokens"),
                F.min("lot").alias("lowest"),
                F.max("lot").alias("highest"),
            )
            .withColumn("prefix", shiftright("bucket", _BUCKET_BITS))
            .withColumn(
                "before", F.sum("tokens").over(histogram_window) - col("tokens")
            )
        )
        boundaries = materialize(
            histograms.join(remainders, ["origin", "prefix"])
            .withColumn("missing", col("missing") - col("before"))
            .filter("missing >= 0 AND missing < tokens")
        )
        threshold = col("lowest") + (2 * col("missing") >= col("tokens")).cast("long")
        threshold_dfs.append(
            boundaries.filter("lowest = highest").select(
                "origin", "budget", threshold.alias("threshold")
            )
        )
        remainders = boundaries.filter("lowest < highest").selectExpr(
            "origin", "budget", "missing", "bucket AS prefix"
        )
        if remainders.isEmpty():
            break
        prefixed_df = rows.withColumn("prefix", shiftright("lot", shift))
        rows = materialize(
            lookup_join(prefixed_df, remainders, ["origin", "prefix"], "left_semi")
        )
    return union_by_name(*threshold_dfs)
