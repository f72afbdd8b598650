"""Tests for the factorization machine and the toxicity filter. The 'abusive' words used here are made up."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from courselens.llm import queries, toxicity
from courselens.llm.corpus import read_corpus
from courselens.llm.factorization import FactorizationMachine, fit_factorization_machine
from courselens.llm.ragged import RaggedArray
from courselens.llm.terms import overlapping_passages, extract_term_sets
from courselens.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, read_table_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def _reference_terms(text):
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    counts = Counter(f"{word}." for word in words)
    counts.update(
        word[:prefix_length]
        for word in words
        for prefix_length in range(3, min(len(word), 7) + 1)
    )
    return {
        (term, occurrence)
        for term, count in counts.items()
        for occurrence in range(min(count, 3))
    }


def test_hashed_term_overlap_matches_reference_term_overlap():
    rng = random.Random(16)
    long_text = random_text(rng, 40_000)
    texts = [
        None,
        "",
        "?!",
        "a",
        "a a",
        "A, a_a; a",
        "Straße",
        "STRASSEN\0x",
        "🙂 ab",
        long_text,
        long_text[3:],
        "ab" * 70_000,
    ]
    texts += [random_text(rng, 300) for _ in range(40)]
    hashed = [
        terms
        for term_sets in extract_term_sets(pa.array(texts))
        for terms in np.split(term_sets.values, term_sets.offsets[1:-1])
    ]
    assert all((np.diff(terms) > 0).all() for terms in hashed)
    term_set_pairs = [
        (set(terms.tolist()), _reference_terms(text))
        for terms, text in zip(hashed, texts, strict=True)
    ]
    for (left, reference_left), (
        right,
        reference_right,
    ) in combinations_with_replacement(term_set_pairs, 2):
        assert len(left & right) == len(reference_left & reference_right)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    parameters = [rng.normal(size=1), rng.normal(size=5), rng.normal(0, 0.5, (5, 3))]
    machine = FactorizationMachine(*parameters)
    examples = RaggedArray.of_sizes(
        np.array([0, 1, 4, 2, 1, 3]), np.array([3, 0, 1, 2])
    )
    labels = np.array([1, 0, 0, 1])

    def log_loss():
        return -np.log(np.abs(1 - labels - machine.probabilities(examples))).mean()

    for values, gradient in zip(parameters, machine.gradients(examples, labels)):
        for index in np.ndindex(values.shape):
            loss_before = log_loss()
            values[index] += 1e-7
            assert (log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_feature_interactions_learn_patterns_a_linear_model_cannot(spark):
    rng = random.Random(12)
    # Each slur is toxic only when paired with its target group, which a linear model cannot represent.
    label_by_phrase = {
        "blarg zorks": 1,
        "snerf quibs": 1,
        "blarg quibs": 0,
        "snerf zorks": 0,
        "": 0,
    }
    phrases = rng.choices(list(label_by_phrase), [1, 1, 1, 1, 6], k=1500)
    docs_df = documents(
        spark,
        [
            (doc_id, f"{random_text(rng, 8)} {phrase}")
            for doc_id, phrase in enumerate(phrases)
        ],
    )
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [
            (doc_id, label_by_phrase[phrase])
            for doc_id, phrase in enumerate(phrases[:1000])
        ],
    )

    def held_out_accuracy(rank):
        scored = score_toxicity(
            docs_df.filter("doc_id >= 1000"),
            train_toxicity_model(docs_df, labels_df, rank),
        ).collect()
        return np.mean(
            [
                row.predicted == label_by_phrase[phrases[row.doc_id]]
                for row in scored
                if phrases[row.doc_id]
            ]
        )

    assert held_out_accuracy(8) > 0.97 and held_out_accuracy(0) < 0.8


def test_term_with_no_marginal_signal_contributes_through_interactions(spark):
    rng = random.Random(17)
    # The group is mentioned in exactly half of the toxic texts and half of the clean ones.
    examples = [
        ("blarg zorks", 1),
        ("snerf", 1),
        ("blarg", 0),
        *[("zorks", 0)] * 4,
        *[("", 0)] * 3,
    ] * 150
    docs_df = documents(
        spark,
        [
            (doc_id, f"{random_text(rng, 8)} {phrase}")
            for doc_id, (phrase, _) in enumerate(examples)
        ],
    )
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples[:1000])],
    )
    scored = score_toxicity(
        docs_df.filter("doc_id >= 1000"), train_toxicity_model(docs_df, labels_df)
    ).collect()
    assert np.mean([row.predicted == examples[row.doc_id][1] for row in scored]) > 0.99


def test_size_limits_drop_training_examples_but_not_terms(spark, monkeypatch):
    rng = random.Random(18)
    slurs = ["".join(rng.choices("bcdfgjqvwxz", k=6)) for _ in range(10)]
    rows = [
        (
            doc_id,
            random_text(rng, 8) + f" {slurs[doc_id // 4 % 10]}" * (doc_id % 4 == 0),
        )
        for doc_id in range(1200)
    ]
    docs_df = documents(spark, rows)
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    )
    monkeypatch.setattr(toxicity, "_FEATURES", 16)
    model = train_toxicity_model(docs_df, labels_df, max_entries=800)
    assert len(model.terms) >= 50 and len(model.machine.weights) == 16
    assert {row.doc_id % 4 for row in drop_toxic(docs_df, model).collect()} == {1, 2, 3}


def test_score_matches_explicit_pairwise_sum_for_most_toxic_passage(spark):
    rng = random.Random(19)
    np_rng = np.random.default_rng(19)
    rows = [(doc_id, random_text(rng, 3 * doc_id)) for doc_id in range(25)]

    def extract_terms(text):
        return next(extract_term_sets(pa.array([text]))).values

    terms = np.sort(np_rng.choice(extract_terms(rows[-1][1]), 60, replace=False))
    machine = FactorizationMachine(
        np.array([-4.0]), np_rng.random(60) / 2, np_rng.random((60, 3)) / 4
    )

    def expected_probability(passage):
        active_features = np.flatnonzero(np.isin(terms, extract_terms(passage)))
        interaction_sum = sum(
            machine.factors[i] @ machine.factors[j]
            for i, j in combinations(active_features, 2)
        )
        return 1 / (
            1 + np.exp(4 - machine.weights[active_features].sum() - interaction_sum)
        )

    scored_df = documents(spark, rows).select(
        "doc_id", ToxicityModel(terms, machine).score(col("text"), 100)
    )
    assert_same_rows(
        scored_df,
        [
            (row[0], max(map(expected_probability, overlapping_passages(row[1], 100))))
            for row in rows
        ],
    )


def test_passages_split_on_word_boundaries_and_cover_all_ngrams():
    words = [f"w{i}" for i in range(2000)]
    passages = [
        passage.split() for passage in overlapping_passages(" ".join(words), 200)
    ]
    ngrams = {
        tuple(passage[i : i + 5])
        for passage in passages
        for i in range(len(passage) - 4)
    }
    assert ngrams == {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_long_documents_cause_no_false_positives_or_false_negatives(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rng = random.Random(20)
    model = queries.toxicity_model(spark, data_dir)
    labelled_df = read_corpus(spark, data_dir, "documents").join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    held_out = sorted(
        score_toxicity(
            labelled_df.filter("crc32(string(doc_id)) % 3 = 1"), model
        ).collect()
    )
    clean_texts = [row.text for row in held_out if not row.toxic and row.score < 0.1]
    toxic_texts = [
        row.text
        for row in held_out
        if row.toxic and row.predicted and len(row.text) < 1000
    ]
    clean_docs = [rng.sample(clean_texts, 300) for _ in range(30)]
    toxic_docs = [
        rng.sample([*doc, rng.choice(toxic_texts)], 301) for doc in clean_docs[:10]
    ]
    scored_df = score_toxicity(
        documents(spark, enumerate(map("\n".join, clean_docs + toxic_docs))), model
    )
    assert_same_rows(
        scored_df.select("doc_id", "predicted"), enumerate([0] * 30 + [1] * 10)
    )


def test_edge_case_rows(spark):
    rng = random.Random(13)
    training_rows = [
        (doc_id, random_text(rng, 10) + " blarg" * (doc_id % 5 == 0))
        for doc_id in range(300)
    ]
    training_rows += [(None, "x"), (300, None)]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (300, 0),
    ]
    model = train_toxicity_model(
        documents(spark, training_rows), create_df(spark, LABEL_SCHEMA, label_rows)
    )
    long_text = random_text(rng, 100_000)
    clean_rows = [(1, None), (2, ""), (None, long_text), (3, "fine"), (3, "fine")]
    assert_same_rows(
        drop_toxic(documents(spark, [*clean_rows, (4, f"{long_text} BLARG!")]), model),
        with_conflicting_columns(clean_rows),
    )

    empty_model = train_toxicity_model(
        documents(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    assert {
        row[-2:]
        for row in score_toxicity(documents(spark, clean_rows), empty_model).collect()
    } == {(0.5, 0)}


def test_adding_features_never_lowers_a_score():
    rng = np.random.default_rng(15)
    feature_mask = rng.random((400, 12)) < 0.3
    labels = (feature_mask[:, 0] & ~feature_mask[:, 1]).astype(int)
    superset_mask = feature_mask | feature_mask[::-1]
    feature_sets, supersets = (
        RaggedArray.of_sizes(mask.nonzero()[1], mask.sum(axis=1))
        for mask in (feature_mask, superset_mask)
    )
    machine = fit_factorization_machine(
        feature_sets, labels, np.zeros(12), np.full(12, 0.1)
    )
    assert (
        machine.probabilities(supersets) >= machine.probabilities(feature_sets) - 1e-12
    ).all()


@pytest.mark.parametrize("tables, min_recall", [("sf0.01", 0.6), ("sf0.1", 0.9)])
def test_held_out_recall_improves_with_more_labels(spark, tables, min_recall):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    scored = queries.toxicity_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in scored) == sorted(
        row[0] for row in read_table_rows(data_dir, "documents")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    true_labels = {row[0]: row[2] for row in read_table_rows(data_dir, "labels")}
    held_out_results = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([predicted for toxic, predicted in held_out_results if toxic])
        >= min_recall
    )
    assert (
        np.mean([predicted for toxic, predicted in held_out_results if not toxic])
        <= 0.01
    )
