"""Mix sources to target weights by sampling each document's copy count from a Poisson model."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.frames import materialize
from longshore.llm.documents import (
    document_key,
    join_lookup,
    unwrap_rows,
    text_or_empty,
)

# Maps a source's name and size to its weight. Weights are relative and need not sum to 1.
WeightFunction = Callable[[Column, Column], Column]

# Sampling rates above this cause skew: the few tasks that read a source write too many copies.
_HIGH_RATE = 16
# Target upper bound on the text sorted per task, even if few shuffle partitions are configured.
_TASK_BYTES = 1 << 30


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up each source in ``weights``, defaulting to 0."""
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")

    def get_weight(source: Column, _: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))

    return get_weight


def tempered_weights(exponent: float) -> WeightFunction:
    """Weight sources by ``size ** exponent``: 1 keeps the natural mix, and 0 is uniform."""
    return lambda _, size: F.pow(size, float(exponent))


def compute_sampling_rates(
    docs: DataFrame, weights: WeightFunction, epochs: float = 1.0
) -> DataFrame:
    """Return each ``source``, its ``size`` and the sampling ``rate`` needed to reach its weight.

    The rate is the mean number of copies per document. A document's size is its UTF-8 byte length
    plus one for a terminator, so no source has size 0. The mix is ``epochs`` times the size of the
    corpus. If all weights are 0, every rate is 0.
    """
    if not (math.isfinite(epochs) and epochs >= 0):
        raise ValueError("epochs must be finite and not negative")
    sizes = docs.groupBy(_source_column()).agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("size")
    )
    sources = materialize(
        sizes.withColumn("weight", weights(F.col("source"), F.col("size")))
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    scale = epochs * total_size / total_weight if total_weight else 0.0
    return sources.select(
        "source", "size", (F.col("weight") * scale / F.col("size")).alias("rate")
    )


def mix_sources(
    docs: DataFrame, weights: WeightFunction, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` gets its weighted share of the text.

    The seed and document are hashed to a uniform value, which is passed to the inverse CDF of a
    Poisson distribution whose mean is the source's rate. Sampling is therefore deterministic across
    runs and retries, regardless of partitioning. Each copy is a row with the added columns
    ``rate``, ``n_copies``, ``copy_no`` (zero-based) and ``shuffle_key``, the global sort key.

    Texts are shuffled once, on that key, so a hot source is distributed evenly. Small, heavily
    upsampled sources are repartitioned first, so that all tasks share the work of copying them.

    A null source is treated as its own source, and null text as empty. Duplicate rows get the same
    number of copies and the same sort keys. Input columns with the added names are replaced.
    """
    sources = compute_sampling_rates(docs, weights, epochs)
    max_rate, output_bytes = sources.agg(
        F.max("rate"), F.sum(F.col("rate") * F.col("size"))
    ).first()
    rates = sources.select(F.struct("source").alias("key"), "rate")
    rows = join_lookup(docs, F.struct(_source_column()), rates).select(
        "*", "row.doc_id", "row.text"
    )
    rows = rows.select("row", "rate", document_key().alias("key"))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 12) / 2.0**52
    sampled = rows.withColumn("uniform", uniform).withColumn(
        "n_copies", poisson_quantile(F.col("uniform"), F.col("rate"))
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(num_partitions, math.ceil((output_bytes or 0) / _TASK_BYTES))
    stripes = sampled.withColumns({"step": F.lit(1), "first": F.lit(0)})
    if (max_rate or 0) > _HIGH_RATE:
        is_high_rate = F.col("rate") > _HIGH_RATE
        stripes = stripes.filter(~is_high_rate).unionByName(
            _split_into_stripes(sampled.filter(is_high_rate), num_partitions)
        )
    copies = _explode_copies(stripes, seed)
    # Keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    partition_id = F.shiftright(
        F.shiftright("shuffle_key", 32) * num_partitions, 31
    ).cast("int")
    shuffled = copies.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")
    added_columns = ("rate", "n_copies", "copy_no", "shuffle_key")
    return unwrap_rows(shuffled, **{name: F.col(name) for name in added_columns})


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``uniform``.

    Only counts within about nine standard deviations are summed, so the cost is O(sqrt(mean)). The
    probability mass outside that range is below double-precision machine epsilon.
    """

    def make_state(log_pmf: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_term"), cdf.alias("total"), count.alias("count")
        )

    def accumulate(acc: Column, k: Column) -> Column:
        cdf = acc["total"] + F.exp(acc["log_term"])
        count = acc["count"] + (cdf <= uniform).cast("int")
        return make_state(acc["log_term"] + F.log(mean / (k + 1)), cdf, count)

    half_width = 9 * F.sqrt(mean) + 12
    lower_bound = F.when(
        mean - half_width >= 100, F.floor(mean - half_width)
    ).otherwise(0)
    log_pmf = F.when(lower_bound > 0, _poisson_log_pmf(lower_bound, mean)).otherwise(
        -mean
    )
    k_values = F.sequence(lower_bound, F.ceil(mean + half_width))
    final_state = F.aggregate(
        k_values, make_state(log_pmf, F.lit(0.0), lower_bound.cast("int")), accumulate
    )
    return F.when(mean > 0, final_state["count"]).otherwise(0)


def _poisson_log_pmf(count: Column, mean: Column) -> Column:
    """Approximate the log PMF with Stirling's series, to near double precision for count >= 100."""
    series = (
        F.log(2 * math.pi * count) / 2
        + 1 / (12.0 * count)
        - 1 / (360 * F.pow(count, 3))
    )
    return count * F.log1p((mean - count) / count) - (mean - count) - series


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _split_into_stripes(sampled: DataFrame, num_partitions: int) -> DataFrame:
    """Split a document's copies into stripes of every ``step``-th copy, starting at ``first``."""
    step = F.ceil(F.sqrt("n_copies")).cast("int")
    start_offsets = F.when(F.col("step") > 0, F.sequence(F.lit(0), F.col("step") - 1))
    stripes = sampled.withColumn("step", step).withColumn(
        "first", F.explode(start_offsets)
    )
    return stripes.repartition(num_partitions, "key", "first")


def _explode_copies(stripes: DataFrame, seed: int) -> DataFrame:
    copy_numbers = F.when(
        F.col("n_copies") > 0, F.sequence("first", F.col("n_copies") - 1, "step")
    )
    shuffle_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "copy_no"), 1)
    return stripes.withColumn("copy_no", F.explode(copy_numbers)).withColumn(
        "shuffle_key", shuffle_key
    )
