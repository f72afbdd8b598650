"""Temperature-based source mixing in pure Spark SQL, to keep large sources from dominating small ones.

A source's weight is its token share raised to an exponent: 1 preserves the corpus distribution, and 0 weights all
sources equally. The exponent is found by bisection. Each source is then hash-bucketed into blocks, which are randomly
reordered every epoch and read until the source's token quota is met. Only the final join shuffles document text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    xxhash64,
)

from courselens.llm.corpus import wrap_rows, unwrap_rows, text_or_empty
from courselens.operators.joins import lookup_join
from courselens.operators.windows import WindowAggregate, with_window_aggregates
from courselens.sources.scratch import materialize_as_parquet

# Each Spark job evaluates every midpoint reachable in this many bisection steps.
_BISECTION_STEPS_PER_JOB = 8
_BISECTION_JOBS = 3


@dataclass(frozen=True)
class MixTarget:
    """Target for a source mix. Weights are flattened until they reach the target entropy or the epoch limit.

    Attributes:
        flattening: target entropy, interpolated between the corpus entropy (0) and that of uniform weights (1).
        entropy_bits: explicit target entropy, overriding ``flattening``. A mix is never less uniform than its corpus.
        max_epochs: maximum number of passes over any source.
        budget_tokens: total tokens in the mix; defaults to the corpus size.
    """

    flattening: float = 0.8
    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None

    def __post_init__(self) -> None:
        if (
            not 0 <= self.flattening <= 1
            or self.max_epochs <= 0
            or (self.budget_tokens or 0) < 0
        ):
            raise ValueError(
                "flattening must be from 0 to 1, max_epochs positive and budget_tokens not negative"
            )


DEFAULT_TARGET = MixTarget()


def mix_sources(
    docs: DataFrame,
    target: MixTarget = DEFAULT_TARGET,
    tokens: Column | None = None,
    block_docs: int = 256,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample documents to the target mix, returning one row per sampled copy. Deterministic for a given seed.

    Each source meets its quota to within half a document, and sample counts within a source differ by at most one.
    A null source is treated as a separate source, and sources with no tokens are dropped. Otherwise, empty texts are
    sampled like any other document. Rows with the same ID, text and source are sampled together. Empty input
    produces empty output.

    Args:
        tokens: token count per document, with null treated as 0. Defaults to the word count; pass the ``n_tokens``
            column of :func:`courselens.llm.token_counts.count_tokens` to budget in a model's own tokens.
        block_docs: approximate number of documents per block, the unit of random reordering.
        annotate: whether to add or replace the source's ``weight``, the zero-based ``epoch``, and ``mix_order``, a
            sort key from 0 to 1 that interleaves the sources in proportion to their weights.
    """
    token_count = (
        regexp_count(text_or_empty(), lit(r"\S+"))
        if tokens is None
        else greatest(tokens, lit(0))
    )
    wrapped_df = wrap_rows(
        docs,
        source=col("source"),
        key=xxhash64(lit(seed), "doc_id", "text"),
        tokens=token_count.cast("long"),
    )
    doc_tokens_df = materialize_as_parquet(
        wrapped_df.groupBy("source", "key").agg(F.sum("tokens").alias("tokens")),
        "mix-units",
    )
    sizes_df = doc_tokens_df.groupBy("source").agg(
        F.sum("tokens").alias("source_tokens"), count("*").alias("source_docs")
    )
    quotas_df = compute_source_weights(sizes_df, target).filter("quota > 0")

    block_id = pmod("key", ceil(col("source_docs") / block_docs))
    bucketed_df = lookup_join(doc_tokens_df, quotas_df, ["source"], "inner").withColumn(
        "block", block_id
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("source", "block").orderBy("key")
    )
    midpoints_df = bucketed_df.withColumn(
        "middle", cumulative_tokens - col("tokens") / 2
    )
    samples_df = (
        lookup_join(
            midpoints_df,
            _compute_block_offsets(bucketed_df, seed),
            ["source", "block"],
            "inner",
        )
        .withColumn("mix_order", expr("(block_start + middle) / quota"))
        .filter("mix_order <= 1")
        .select("source", "key", "weight", "epoch", "mix_order")
    )
    mixed_df = lookup_join(
        wrapped_df.drop("tokens"), samples_df, ["source", "key"], "inner"
    )
    return (
        unwrap_rows(mixed_df, "weight", "epoch", "mix_order")
        if annotate
        else unwrap_rows(mixed_df)
    )


def compute_source_weights(
    sizes_df: DataFrame, target: MixTarget = DEFAULT_TARGET
) -> DataFrame:
    """Return the sources with positive ``source_tokens``, adding ``exponent``, ``weight`` and a token ``quota``.

    Scales to any number of sources, since only aggregates are collected to the driver. Raises ``ValueError`` if no
    weights can fill the budget within the epoch limit.
    """
    sizes_df = materialize_as_parquet(
        sizes_df.filter("source_tokens > 0"), "source-sizes"
    )
    num_sources, total_tokens, min_tokens = sizes_df.agg(
        count("*"), F.sum("source_tokens"), F.min("source_tokens")
    ).first()
    if not num_sources:
        return sizes_df.withColumns(
            {"exponent": lit(1.0), "weight": lit(0.0), "quota": lit(0).cast("long")}
        )
    budget = total_tokens if target.budget_tokens is None else target.budget_tokens
    if budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{total_tokens} tokens cannot fill a budget of {budget} in {target.max_epochs} epochs"
        )

    share = col("source_tokens") / total_tokens
    (best,) = _evaluate_exponents(sizes_df, share, [1.0])
    target_entropy = target.entropy_bits
    if target_entropy is None:
        target_entropy = best.entropy + target.flattening * (
            math.log2(num_sources) - best.entropy
        )

    def exceeds_limits(candidate: Row) -> bool:
        required_epochs = (
            (min_tokens / total_tokens) ** candidate.exponent
            / candidate.normaliser
            * budget
            / min_tokens
        )
        return candidate.entropy > target_entropy or required_epochs > target.max_epochs

    low, num_intervals = 0.0, 2**_BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        width = (best.exponent - low) / num_intervals
        candidates = _evaluate_exponents(
            sizes_df, share, [low + step * width for step in range(1, num_intervals)]
        )
        best = next(
            (candidate for candidate in candidates if not exceeds_limits(candidate)),
            best,
        )
        low = best.exponent - width

    weight = F.pow(share, best.exponent) / best.normaliser
    quota = F.round(weight * budget).cast("long")
    return sizes_df.withColumns(
        {"exponent": lit(best.exponent), "weight": weight, "quota": quota}
    )


def _evaluate_exponents(
    sizes_df: DataFrame, share: Column, exponents: list[float]
) -> list[Row]:
    """Return the normalization constant and the entropy in bits of the weights for each exponent, sorted by exponent."""
    exponent_col = expr(
        f"explode(array({', '.join(f'{exponent!r}D' for exponent in exponents)})) AS exponent"
    )
    raw_weights_df = sizes_df.select(share.alias("share"), exponent_col).withColumn(
        "raised", F.pow("share", "exponent")
    )
    entropy = expr(
        "log2(sum(raised)) - sum(raised * log2(raised)) / sum(raised) AS entropy"
    )
    return sorted(
        raw_weights_df.groupBy("exponent")
        .agg(F.sum("raised").alias("normaliser"), entropy)
        .collect()
    )


def _compute_block_offsets(bucketed_df: DataFrame, seed: int) -> DataFrame:
    """Return each block's start offset in its source's token stream, for every epoch."""
    blocks_df = bucketed_df.groupBy("source", "block", "quota", "source_tokens").agg(
        F.sum("tokens").alias("block_tokens")
    )
    epochs_df = blocks_df.withColumn(
        "epoch", expr("explode(sequence(0L, (quota - 1) DIV source_tokens))")
    )
    randomized_df = materialize_as_parquet(
        epochs_df.withColumn("draw", xxhash64(lit(seed), "source", "epoch", "block")),
        "mix-blocks",
    )
    cumulative_df = with_window_aggregates(
        randomized_df,
        ["source"],
        block_end=WindowAggregate(F.sum, "block_tokens", ("epoch", "draw", "block")),
    )
    offsets_df = cumulative_df.withColumn(
        "block_start", expr("block_end - block_tokens")
    ).filter("block_start <= quota")
    return offsets_df.select("source", "block", "epoch", "block_start")
