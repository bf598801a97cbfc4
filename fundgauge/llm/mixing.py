"""Mix sources to target weights by Poisson resampling, using only DataFrame operations."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from fundgauge.functions.sql import (
    FULL_PARTITION_FRAME,
    CUMULATIVE_FRAME,
    exprs,
    literal,
    over,
)
from fundgauge.llm.frames import materialize, uniform
from fundgauge.operators.skew import skew_aware_join

# Wrap the source in a struct to make the join key null-safe.
_SOURCE = "struct(string(source) AS name) AS source"

# A Poisson distribution has under 1e-15 of its mass further than this from its mean.
_POISSON_TAIL_WIDTH = "(8 * sqrt(rate) + 12)"


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: str = "length(text)",
) -> DataFrame:
    """Compute each source's sampling rate, the expected number of copies per document.

    Returns ``source, size, target_weight, rate``. Target weights are the normalized ``weights``;
    unlisted sources get 0. Without ``weights``, they are proportional to source size raised to
    ``exponent``. The mix is ``epochs`` times as large as ``docs``. ``size`` is a SQL expression
    for the size of a document.

    A null size counts as 0, and a null source forms its own group. The weight of a missing or
    zero-size source is redistributed to the others. Duplicate rows are all counted, other columns
    are ignored, and empty input returns no rows.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("weights and epochs must be finite and not negative")
    sizes = docs.selectExpr(
        "string(source) AS source", f"double(coalesce({size}, 0)) AS size"
    )
    weight = (
        F.pow("size", exponent) if weights is None else _lookup_source_weight(weights)
    )
    sources = materialize(
        sizes.groupBy("source")
        .agg(*exprs("sum(size) AS size"))
        .withColumn("weight", when(col("size") > 0, weight).otherwise(0.0))
    )
    total_size, total_weight = sources.agg(*exprs("sum(size)", "sum(weight)")).first()
    target_weight = f"weight / {literal(total_weight or 1)}"
    target_size = f"{target_weight} * {literal(epochs * (total_size or 0))}"
    return sources.selectExpr(
        "source",
        "size",
        f"{target_weight} AS target_weight",
        f"if(size > 0, {target_size} / size, 0) AS rate",
    )


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at their source's rate, returning one row per copy.

    Returns ``document, copy, target_weight, rate, shuffle_key``. ``document`` holds the input row
    as a struct to avoid column name collisions. Its number of copies is the Poisson quantile of a
    hash of ``seed``, its id and its text, so it is deterministic across runs and partitionings and
    equal for duplicate rows. Null ids and texts are hashed like other values. The output is
    repartitioned and sorted within partitions by the pseudorandom ``shuffle_key``. Empty input
    returns no rows.
    """
    hashed_docs = docs.selectExpr(
        "struct(*) AS document",
        _SOURCE,
        f"xxhash64({seed}L, doc_id, string(text)) AS lot",
    )
    num_copies = f"int(fewest + size(filter(cumulative, p -> p <= {uniform('lot')})))"
    return (
        skew_aware_join(
            hashed_docs, materialize(_build_poisson_cdfs(rates)), ["source"]
        )
        .selectExpr(
            "*", f"posexplode(array_repeat(true, {num_copies})) AS (copy, drawn)"
        )
        .selectExpr(
            "document",
            "copy",
            "target_weight",
            "rate",
            "xxhash64(lot, copy) AS shuffle_key",
        )
        .repartition("shuffle_key")
        .sortWithinPartitions("shuffle_key")
    )


def mix_sources(docs: DataFrame, seed: int = 0, **rate_options) -> DataFrame:
    """Return the resampled, shuffled mix with the same columns as ``docs``.

    ``rate_options`` are passed to :func:`compute_source_rates`.
    """
    return replicate(docs, compute_source_rates(docs, **rate_options), seed).select(
        "document.*"
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(value) for name, value in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())).cast("array<double>"),
    )
    fallback_weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(0.0)
    return coalesce(try_element_at(weight_map, "source"), fallback_weight)


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF, starting at its minimum copy count, ``fewest``.

    Probabilities are accumulated from log ratios of consecutive terms to avoid underflow.
    """
    running_window, full_window = (
        over(["source"], ["copies"], frame)
        for frame in (CUMULATIVE_FRAME, FULL_PARTITION_FRAME)
    )
    support = f"sequence(greatest(0, floor(rate - {_POISSON_TAIL_WIDTH})), ceil(rate + {_POISSON_TAIL_WIDTH}))"
    return (
        rates.filter("rate > 0")
        .selectExpr(_SOURCE, "target_weight", "rate", f"explode({support}) AS copies")
        .selectExpr(
            "*", f"sum(ln(rate / greatest(copies, 1))) {running_window} AS log_mass"
        )
        .selectExpr("*", f"exp(log_mass - max(log_mass) {full_window}) AS mass")
        .selectExpr(
            "*", f"sum(mass) {running_window} / sum(mass) {full_window} AS at_most"
        )
        .groupBy("source", "target_weight", "rate")
        .agg(
            *exprs(
                "min(copies) AS fewest",
                "sort_array(collect_list(at_most)) AS cumulative",
            )
        )
    )
