"""Document toxicity scoring with a factorization machine over hashed terms.

Some words are abusive on their own, others only when they co-occur with a mention of a group. A linear model cannot
distinguish the two, so the model also learns pairwise term interactions. Each passage is represented as an unweighted
set of terms, and no term can lower its score. A document's score is the maximum over its passages, so benign text
cannot dilute abuse, and any number of benign passages cannot add up to a toxic score. Scores depend only on the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    log,
    make_valid_utf8,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from courselens.llm.factorization import FactorizationMachine, fit_factorization_machine
from courselens.llm.ragged import RaggedArray, bounded_slices, sizes_to_offsets
from courselens.llm.terms import overlapping_passages, extract_term_sets
from courselens.sources.scratch import write_with_metrics, materialize_as_parquet

# Critical value of the G-test at p = 0.001.
_G_TEST_THRESHOLD = 10.83
# L2 penalty on the weight of a term that barely passes the G-test.
_MAX_PENALTY = 2.0
# Minimum effect size. In a large sample, common words also pass the G-test if toxic texts are slightly longer,
# but their odds ratios stay small.
_MIN_ODDS_RATIO = 2
_UNCERTAIN_SCORE_RANGE = (0.1, 0.9)
# Fixed feature dimension. If more terms are selected than this, multiple terms share a feature.
_FEATURES = 1 << 16
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes, sorted ascending, and the factorization machine that uses them as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column, passage_chars: int = 4000) -> Column:
        """Return the maximum toxicity probability over overlapping passages that cover the whole text.

        Null and empty texts get the same score as a text with no known terms.
        """

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in bounded_slices(
                    pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_BYTES
                ):
                    yield pa.array(
                        self._worst_passages(
                            texts[row_slice].to_pylist(), passage_chars
                        )
                    )

        return toxicity(make_valid_utf8(text))

    def _worst_passages(
        self, texts: list[str | None], passage_chars: int
    ) -> np.ndarray:
        passages_per_text = [
            list(overlapping_passages(text or "", passage_chars)) for text in texts
        ]
        term_batches = extract_term_sets(
            pa.array(chain.from_iterable(passages_per_text), pa.large_string())
        )
        scores = np.concatenate(
            [
                self.machine.probabilities(_to_feature_indices(term_sets, self.terms))
                for term_sets in term_batches
            ]
        )
        return np.maximum.reduceat(
            scores, sizes_to_offsets(list(map(len, passages_per_text)))[:-1]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = 8,
    max_examples: int = 100_000,
    max_entries: int = 20_000_000,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Executors count every term in the examples and select those associated with toxicity. A mention of a group may
    not be predictive on its own, so feature selection is repeated on the examples that the first model is uncertain
    about, and the model is refitted with any new terms. Null ids and labels are ignored. Examples are deduplicated
    by text and are toxic if any duplicate is labelled toxic. With no examples, every score is 0.5.

    Args:
        rank: dimension of each term's latent factor vector.
        max_examples: maximum number of labelled ids, which are sampled by hash and broadcast.
        max_entries: approximate limit on the occurrences of selected terms collected to the driver for fitting.
            Examples are downsampled by hash to meet it; terms are never dropped to save memory.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_docs.groupBy(make_valid_utf8("text").alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    examples, sizes = _materialize_examples(deduplicated)

    initial_terms = _find_associated_terms(examples, sizes, sizes["count"])
    model = _fit_model(examples, initial_terms, rank, max_entries)
    uncertain = _materialize_examples(
        examples.filter(model.score(col("text")).between(*_UNCERTAIN_SCORE_RANGE))
    )
    candidate_terms = _find_associated_terms(*uncertain, sizes["count"])
    new_terms = candidate_terms.filter(
        ~np.isin(candidate_terms["term"].to_numpy(), model.terms)
    )
    return (
        _fit_model(
            examples, pa.concat_tables([initial_terms, new_terms]), rank, max_entries
        )
        if len(new_terms)
        else model
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns; ``predicted`` is 1 if ``score >= threshold``, else 0.

    Rows are scored independently, including duplicates, without a shuffle.
    """
    scored = docs.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(model.score(col("text")) < threshold)


def _label_count_columns() -> dict[str, Column]:
    return {"toxic": count_if(col("toxic") == 1), "clean": count_if(col("toxic") == 0)}


def _materialize_examples(examples: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    return write_with_metrics(
        examples,
        lambda df: materialize_as_parquet(df, "examples", "zstd"),
        **_label_count_columns(),
    )


def _find_associated_terms(
    examples: DataFrame, sizes: dict[str, int], total_examples: int
) -> pa.Table:
    """Select the terms associated with toxicity in ``examples``, which may be a subset of the training sample.

    Returns each ``term`` with its G statistic (``evidence``), its log odds ratio (``log_odds``) and an upper bound
    on the number of examples in the full sample that contain it (``entries``).
    """

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy().astype(np.int8)
            for term_sets in extract_term_sets(batch["text"]):
                chunk_labels, labels = np.split(labels, [len(term_sets)])
                yield pa.record_batch(
                    {
                        "term": term_sets.values,
                        "toxic": np.repeat(chunk_labels, term_sets.sizes),
                    }
                )

    label_aggs = [count.alias(name) for name, count in _label_count_columns().items()]
    total_toxic = lit(sizes["toxic"])
    total_clean = lit(sizes["clean"])
    term_counts = (
        examples.mapInArrow(explode_terms, "term long, toxic byte")
        .groupBy("term")
        .agg(*label_aggs)
    )
    present = col("toxic"), col("clean")
    absent = total_toxic - col("toxic"), total_clean - col("clean")
    log_likelihood_ratio = (
        _log_likelihood(*present)
        + _log_likelihood(*absent)
        - _log_likelihood(total_toxic, total_clean)
    )
    term_stats = term_counts.withColumns(
        {
            "evidence": 2 * log_likelihood_ratio,
            "log_odds": _log_odds(*present) - _log_odds(*absent),
        }
    )
    significant_terms = term_stats.filter(
        f"evidence > {_G_TEST_THRESHOLD} AND log_odds > ln({_MIN_ODDS_RATIO})"
    )
    return significant_terms.select(
        "term", "evidence", "log_odds", (total_examples - sum(absent)).alias("entries")
    ).toArrow()


def _fit_model(
    examples: DataFrame, term_stats: pa.Table, rank: int, max_entries: int
) -> ToxicityModel:
    """Fit a model on the selected terms. Features are extracted on executors, so the text is never collected."""
    term_stats = term_stats.sort_by("term")
    terms = term_stats["term"].to_numpy()

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        feature_chunks = (
            _to_feature_indices(term_sets, terms)
            for term_sets in extract_term_sets(texts)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(chunk.offsets, chunk.values)
                for chunk in feature_chunks
            ]
        )

    sample_fraction = min(
        1, max_entries / max(1, term_stats["entries"].to_numpy().sum())
    )
    sampled = examples.filter(
        pmod(xxhash64("text"), lit(2**32)) < int(sample_fraction * 2**32)
    )
    featurized = sampled.select(
        xxhash64("text").alias("key"),
        "toxic",
        extract_features("text").alias("features"),
    )
    training_data = featurized.toArrow().sort_by("key")
    feature_sets = RaggedArray.of_lists(training_data["features"].combine_chunks())
    # Testing a million terms yields many false positives, so the least significant terms are regularized the most.
    shrinkage = _G_TEST_THRESHOLD / term_stats["evidence"].to_numpy()
    initial_weights = term_stats["log_odds"].to_numpy() * (1 - shrinkage)
    penalties = _MAX_PENALTY * shrinkage**4
    machine = fit_factorization_machine(
        feature_sets,
        training_data["toxic"].to_numpy(),
        initial_weights[:_FEATURES],
        penalties[:_FEATURES],
        rank,
    )
    return ToxicityModel(terms, machine)


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the Bernoulli log-likelihood of the toxic and clean counts at the maximum-likelihood rate."""
    return sum(
        when(n > 0, n * log(try_divide(n, toxic + clean))).otherwise(0)
        for n in (toxic, clean)
    )


def _log_odds(toxic: Column, clean: Column) -> Column:
    return log((toxic + 0.5) / (clean + 0.5))


def _to_feature_indices(term_sets: RaggedArray, terms: np.ndarray) -> RaggedArray:
    """Map each term set to feature indices, dropping terms that are not in the ``terms`` vocabulary."""
    positions = np.searchsorted(terms, term_sets.values)
    is_known = np.append(terms, -1)[positions] == term_sets.values
    return RaggedArray.of_sizes(
        (positions[is_known] % _FEATURES).astype(np.int32),
        RaggedArray(is_known, term_sets.offsets).sums(),
    )
