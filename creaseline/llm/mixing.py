"""Mix sources to target weights by upsampling and downsampling documents, entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.basic import is_finite, safe_divide
from creaseline.llm.frames import enrich, doc_id, unique_column_name
from creaseline.llm.words import word_count
from creaseline.operators.relational import skew_safe_join
from creaseline.runtime import SEED, stage


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last.

    There may be as many sources as hosts on the web, so they are numbered within range partitions,
    and only the per-partition counts are shuffled to a single task.
    """
    order = F.asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(order)
    sources = stage(partitioned.withColumn("part", F.spark_partition_id()))
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = sources.groupBy("part").count().select("part", offset.alias("before"))
    index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.lit([float(value) for value in cycle])[index % len(cycle)]
    return sources.join(offsets, "part").select("source", weight.alias("weight"))


def compute_sampling_rates(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    total_share: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return the `source_size`, `target` size and sampling `rate` (target / size) per `source`.

    `size` is a document's token count and defaults to its word count; null counts as 0. The token
    budget is `total_share` of all tokens, allocated in proportion to each source's `weight` in
    `weights`. Targets are capped at `max_rate` times the source size, and the excess is
    redistributed by weight. If every source is capped, the mix is smaller than requested.

    Null is treated as a separate source. Multiple weights for a source are summed. A source with
    no positive, finite weight or no tokens has rate 0.
    """
    size = word_count("text") if size is None else F.coalesce(size, F.lit(0))
    sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    valid_weights = weights.filter(is_finite("weight") & (F.col("weight") > 0))
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stage(
        skew_safe_join(sizes, source_weights, ["source"], "left").fillna(0.0, "weight")
    )

    cap = F.col("source_size") * float(max_rate)
    target = F.least(
        F.col("weight") * _tokens_per_weight(sources, cap, total_share), cap
    )
    rate = safe_divide(target, "source_size")
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _tokens_per_weight(sources: DataFrame, cap: Column, total_share: float) -> float:
    """Compute tokens per unit weight, redistributing excess until no more sources hit the cap."""
    per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * per_weight > cap
        total, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return per_weight
        per_weight = (total_share * total - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Emit each row unchanged `floor(rate)` times, plus once with probability `rate - floor(rate)`.

    Sampling hashes the seed and `doc_id`, so it is deterministic across reruns and task retries.
    Rows with the same id, including null, get the same random value. Rows whose source has no rate
    are dropped.
    """
    rate_col = unique_column_name(docs, "rate")
    copy_col = unique_column_name(docs, "copy")
    source_rates = rates.select("source", F.col("rate").alias(rate_col))
    with_rates = enrich(docs, source_rates, {"source": F.col("source")}, "inner")
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id()), 11) / float(
        1 << 53
    )
    n_copies = F.floor(rate_col) + (uniform < F.col(rate_col) - F.floor(rate_col)).cast(
        "int"
    )
    repeats = F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
    return with_rates.withColumn(copy_col, repeats).drop(rate_col, copy_col)
