"""Test quality rules against SQL and hand-written cases, and the classifier and language model on held-out texts."""

import random
import zlib
from collections import Counter
from copy import deepcopy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallytrace.llm import jobs
from tallytrace.llm.definitions import RULE_VERDICTS_SQL
from tallytrace.llm.kernels.signals import measure_texts
from tallytrace.llm.kernels.subwords import (
    class_probabilities,
    apply_sgd_step,
    hash_features,
)
from tallytrace.llm.kernels.window_network import (
    CLASS_SIZE,
    WindowNetwork,
    initialize_weights,
)
from tallytrace.llm.pseudo_likelihood import NetworkSettings, MaskedModel
from tallytrace.llm.quality_classifier import QualityClassifier, TrainingSettings
from tallytrace.llm.quality_rules import (
    fit_beta_prior,
    check_documents,
    drop_rejected,
    with_host_verdicts,
)
from tallytrace.session import session_settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
    run_duckdb_query,
    read_document_rows,
    words_of,
    write_documents,
)

deterministic = settings(deadline=None, derandomize=True, database=None)

FRAGMENTS = ["a ", "a ", "b ", "é#", "\n", " ", "\r", "a b a\n", "世\x0b", "\xa0"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=5,
)
FAST_TRAINING = TrainingSettings(epochs=1, buckets=1 << 10)


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@deterministic
@given(TEXTS)
def test_quality_signals_match_python_reference(texts):
    def compute_signals(text):
        words = words_of(text)
        lines = [line for line in text.split("\n") if words_of(line)]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        repeated_positions = {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngrams.count(ngram) > 1
            for k in range(5)
        }
        return (
            len(words),
            len("".join(words)),
            text.count("#"),
            len(lines),
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )

    assert [
        tuple(row.values()) for row in measure_texts(to_binary_array(texts)).to_pylist()
    ] == list(map(compute_signals, texts))


def test_verdicts_match_sql_definition(spark, small_data, tmp_path):
    unique_id_rows = [row for row in EDGE_CASE_ROWS if row[0] and 0 < row[0] < 2000]
    data_dir = write_documents(
        tmp_path, read_document_rows(small_data) + unique_id_rows
    )
    assert_same_rows(
        jobs.rule_verdicts(spark, data_dir),
        run_duckdb_query(RULE_VERDICTS_SQL, data_dir),
    )


def test_host_is_rejected_only_with_sufficient_evidence(spark, tiny_pieces):
    host_counts = {f"site{n}.example": (40, 1 + n % 9) for n in range(40)}
    host_counts |= {
        "spam.example": (4, 30),
        "https://WWW.Spam.example/a?b": (4, 30),
        "new.example": (1, 2),
        None: (1, 30),
    }
    rows = [
        row
        for host, (n_good, n_bad) in host_counts.items()
        for row in make_document_rows(
            [generate_text(1, 20)] * n_good + ["short"] * n_bad, host
        )
    ]
    verdicts_df = with_host_verdicts(check_documents(create_documents_df(spark, rows)))
    accepted_counts = Counter(row.source for row in verdicts_df.where("kept").collect())
    assert accepted_counts == {
        host: n_good
        for host, (n_good, _) in host_counts.items()
        if "pam" not in (host or "")
    }


def test_rules_reject_menus_and_menu_heavy_hosts_but_keep_prose(spark, tmp_path):
    # The menus and hosts are synthetic test data.
    menus = [
        " | ".join(generate_text(100 * seed + item, 1 + seed % 4) for item in range(15))
        for seed in range(30)
    ]
    clean_rows = make_document_rows(
        [
            *(generate_text(seed, 30) for seed in range(30)),
            f"{generate_text(30, 30)} R&D costs $5",
        ],
        "news.example",
    )
    rejected_rows = make_document_rows(
        menus[:4], "news.example", 100
    ) + make_document_rows([*menus, generate_text(31, 30)], "menus.example", 200)
    data_dir = write_documents(tmp_path, clean_rows + rejected_rows)
    verdicts_df = jobs.rule_verdicts(spark, data_dir)
    assert sorted(row.doc_id for row in verdicts_df.where("kept").collect()) == [
        row[0] for row in clean_rows
    ]
    assert (
        sorted(
            row[:3]
            for row in drop_rejected(
                create_documents_df(spark, clean_rows + rejected_rows)
            ).collect()
        )
        == clean_rows
    )
    assert_same_rows(verdicts_df, run_duckdb_query(RULE_VERDICTS_SQL, data_dir))


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    hosts = pa.table(
        {
            "documents": doc_counts,
            "failures": rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))),
        }
    )
    assert fit_beta_prior(spark.createDataFrame(hosts)) == pytest.approx(
        (0.2, 10), rel=0.08
    )


def test_drop_rejected_returns_only_accepted_documents_unchanged(spark):
    ngram = "a b c d e"
    borderline_texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        f"{ngram} {generate_text(2, 39)} {ngram}",
        f"{ngram} {generate_text(2, 40)} {ngram}",
    ]
    clean_rows = make_document_rows(
        (generate_text(seed, 30) for seed in range(30)), "odd", first_id=10
    )
    documents_df = create_documents_df(
        spark,
        make_document_rows(
            [*borderline_texts, generate_text(3, 30).replace(" ", "| ")], "odd"
        )
        + clean_rows
        + EDGE_CASE_ROWS,
    )
    expected_filter = "doc_id IN (1, 3, -5, 1013) OR doc_id BETWEEN 10 AND 39 OR (coalesce(doc_id > 2000, true) AND text > '')"
    assert_same_rows(drop_rejected(documents_df), documents_df.where(expected_filter))


@deterministic
@given(TEXTS)
def test_features_are_independent_of_other_texts_in_batch(texts):
    def extract_features(batch):
        feature_groups = list(hash_features(to_binary_array(batch), 1 << 20, (3, 4)))
        return [
            [
                buckets[offsets[n] : offsets[n + 1]].tolist()
                for buckets, offsets in feature_groups
            ]
            for n in range(len(batch))
        ]

    for text, features in zip(texts, extract_features(texts)):
        words = words_of(text)
        ngram_counts = [
            sum(max(len(word) + 3 - size, 0) for word in words) for size in (3, 4)
        ]
        assert list(map(len, features)) == [
            1,
            len(words),
            max(len(words) - 1, 0),
            *ngram_counts,
        ]
        assert [features] == extract_features([text])


def test_scores_and_sgd_step_match_mean_pooling_reference():
    rng = np.random.default_rng(0)
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS]
    weights = {"vectors": rng.normal(size=(50, 4)), "output": rng.normal(size=(4, 2))}

    def predict_proba(text, vectors):
        features = np.concatenate(
            [
                buckets
                for buckets, _ in hash_features(to_binary_array([text]), 50, (3, 4))
            ]
        )
        exp_logits = np.exp(vectors[features].mean(axis=0) @ weights["output"])
        return exp_logits[1] / exp_logits.sum()

    scores = class_probabilities(
        weights["vectors"] @ weights["output"], to_binary_array(texts), (3, 4)
    )[:, 1]
    assert scores == pytest.approx(
        [predict_proba(text, weights["vectors"]) for text in texts]
    )

    text = generate_text(1, 5)
    perturbations = 1e-6 * np.eye(200).reshape(-1, 50, 4)
    finite_diffs = np.array(
        [predict_proba(text, weights["vectors"] + delta) for delta in perturbations]
    ) - predict_proba(text, weights["vectors"])
    apply_sgd_step(
        updated_weights := deepcopy(weights),
        to_binary_array([text]),
        np.array([1]),
        (3, 4),
        rate=0.1,
    )
    step = (updated_weights["vectors"] - weights["vectors"]).ravel()
    assert step / np.linalg.norm(step) == pytest.approx(
        finite_diffs / np.linalg.norm(finite_diffs), abs=1e-5
    )


def test_classifier_is_accurate_on_held_out_labels(spark, medium_data, tmp_path):
    labels = pq.read_table(f"{medium_data}/labels.parquet")
    held_out = pa.array(
        [
            zlib.crc32(str(doc_id).encode()) % 3 == 1
            for doc_id in labels["doc_id"].to_pylist()
        ]
    )
    flipped_labels = pc.if_else(
        held_out, pc.subtract(1, labels["quality"]), labels["quality"]
    )
    data_dir = write_documents(tmp_path, read_document_rows(medium_data))
    pq.write_table(
        pa.table({"doc_id": labels["doc_id"], "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )

    scores = {row.doc_id: row for row in jobs.quality_scores(spark, data_dir).collect()}
    held_out_results = [
        (scores[label["doc_id"]], label["quality"])
        for label in labels.filter(held_out).to_pylist()
    ]
    assert all(row.held_out for row, _ in held_out_results)
    assert (
        np.mean([row.predicted == quality for row, quality in held_out_results]) > 0.95
    )


def test_classifier_handles_edge_case_rows_and_labels(spark):
    label_rows = [
        (1000, 0),
        (1001, None),
        (1004, 1),
        (1004, 0),
        (1012, 0),
        (1013, 1),
        (-5, 1),
        (None, 1),
        (7, 1),
        (1005, 3),
    ]
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    rows = (
        QualityClassifier.train(documents_df, labels_df, FAST_TRAINING)
        .score(documents_df)
        .collect()
    )
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if not words_of(row.text)}) == 1

    untrained_model = QualityClassifier.train(
        documents_df.limit(0), labels_df, FAST_TRAINING
    )
    assert {row.score for row in untrained_model.score(documents_df).collect()} == {0.5}
    assert untrained_model.score(documents_df.limit(0)).collect() == []


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    initial_weights = initialize_weights(
        np.ones(96), side=1, dimensions=3, hidden=5, seed=1
    )
    return WindowNetwork(
        {
            name: rng.normal(size=values.shape)
            for name, values in initial_weights.items()
        }
    )


def test_masked_token_probabilities_sum_to_one(network):
    assert np.exp(
        network.log_likelihoods(np.arange(96), np.arange(97))
    ).sum() == pytest.approx(1)


def test_gradients_match_finite_differences_of_pseudo_likelihood(network):
    tokens = np.array([3, 7, 50])
    contexts = np.array([[96, 7], [3, 50], [7, 96]])
    for name, gradient in network.gradients(contexts, tokens).items():
        original_weights = network.weights[name]
        direction = gradient / np.linalg.norm(gradient)
        log_likelihoods = []
        for step in (-0.001, 0.001, 0):
            network.weights[name] = original_weights + step * direction
            log_likelihoods.extend(network.log_likelihoods(tokens, np.array([0, 3])))
        assert (log_likelihoods[0] - log_likelihoods[1]) / 0.002 == pytest.approx(
            np.linalg.norm(gradient), rel=0.01
        )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    def sample_markov_chain(seed):
        rng = random.Random(seed)
        return [
            f"w{word % 60}"
            for word in np.cumsum([rng.randrange(60), *rng.choices([1, 7], k=500)])
        ]

    model = MaskedModel.train(
        create_documents_df(
            spark,
            make_document_rows(
                " ".join(sample_markov_chain(seed)) for seed in range(1200)
            ),
        )
    )
    held_out = [sample_markov_chain(seed) for seed in range(5000, 5020)]
    texts = [
        " ".join(words)
        for words in (
            *held_out,
            *(
                random.Random(0).sample(sequence, len(sequence))
                for sequence in held_out
            ),
        )
    ]
    perplexities = [
        row.perplexity
        for row in sorted(
            model.score(create_documents_df(spark, make_document_rows(texts))).collect()
        )
    ]
    assert max(perplexities[:20]) < 5 and min(perplexities[20:]) > 60


def test_language_model_is_independent_of_partitioning_and_batch_size(
    spark, small_data
):
    documents_df = create_documents_df(spark, read_document_rows(small_data))
    network_settings = NetworkSettings(words_per_shard=5000)

    def train_and_score(n_partitions, batch_rows):
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
        ):
            model = MaskedModel.train(
                documents_df.repartition(n_partitions), network_settings
            )
            return {
                row.doc_id: row.log_likelihood
                for row in model.score(documents_df, ["doc_id"]).collect()
            }

    assert train_and_score(2, 10_000) == pytest.approx(train_and_score(32, 3), rel=1e-5)


def test_batched_scores_match_reference_forward_pass(network):
    def log_probability(left, token, right):
        weights, (class_id, member_index) = network.weights, divmod(token, CLASS_SIZE)
        hidden = np.append(
            1,
            np.maximum(
                weights["embeddings"][[left, right]].ravel() @ weights["window"], 0
            )[1:],
        )
        class_scores = np.exp(hidden @ weights["classes"])
        member_scores = np.exp(hidden @ weights["members"][class_id])
        return np.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_index]
            / member_scores.sum()
        )

    network.weights["window"] /= 3
    sequences = [
        np.random.default_rng(size).integers(96, size=size)
        for size in (1, 0, 2, 9000, 5)
    ]
    expected = [
        sum(map(log_probability, [96, *tokens], tokens, [*tokens[1:], 96]))
        for tokens in sequences
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    assert network.log_likelihoods(np.concatenate(sequences), offsets) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_rare_words_of_same_shape_have_likelihood_proportional_to_count(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("tiny_pieces")
    counts = {"the": 90, "cat": 40, "cot": 5, "cut": 1}
    corpus_df = create_documents_df(
        spark, make_document_rows(Counter(counts).elements())
    )
    model = MaskedModel.train(
        corpus_df, NetworkSettings(frequent_words=1, averagings=1)
    )
    texts = [*counts, "coat", "cat the cot cat", "cut the cut cut"]
    rows = model.score(
        create_documents_df(spark, [(None, text, None) for text in texts] * 2)
    ).collect()
    likelihoods = {row.text: np.exp(row.log_likelihood) for row in rows}

    assert Counter(row.text for row in rows) == Counter(texts * 2)
    assert all(
        np.exp(row.log_likelihood) == pytest.approx(likelihoods[row.text], rel=1e-4)
        for row in rows
    )
    assert [
        likelihoods[word] / likelihoods["cut"] for word in ("cat", "cot", "coat")
    ] == pytest.approx([40, 5, 1], rel=1e-4)
    assert likelihoods["cat the cot cat"] / likelihoods[
        "cut the cut cut"
    ] == pytest.approx(40 * 5 * 40, rel=1e-4)
    assert 0.9 < sum(likelihoods[word] for word in (*counts, "coat")) <= 1


def test_language_model_scores_every_word_of_edge_case_rows(spark):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    rows = MaskedModel.train(documents_df).score(documents_df).collect()
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        assert row.n_words == len(words_of(row.text))
        assert (
            -40 * row.n_words < row.log_likelihood < 0
            if row.n_words
            else row.log_likelihood == 0
        )
        assert row.perplexity == (
            pytest.approx(np.exp(-row.log_likelihood / row.n_words))
            if row.n_words
            else None
        )


@pytest.mark.parametrize("job", [jobs.rule_verdicts, jobs.pseudo_likelihoods])
def test_empty_table_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_documents(tmp_path, [])).collect() == []
