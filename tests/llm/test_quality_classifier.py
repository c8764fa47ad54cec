import zlib

import numpy as np
import pytest

from benefold.llm.byte_network import (
    ECHO,
    ECHO_LENGTH,
    ECHO_REACH,
    EDGE,
    WIDTH,
    Network,
    train,
)
from benefold.llm.quality_classifier import (
    fit_quality_model,
    keep_good_documents,
    quality_score,
    training_sample,
)
from benefold.sources.parquet_files import literal_table
from tests.llm.corpus import (
    documents,
    generate_low_quality_text,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows, rows

LABEL_SCHEMA = "doc_id bigint, quality int"
TEXTS = [
    b"",
    b"a",
    *(generate_prose(size, 200).encode()[:size] for size in (199, 200, 201, 900)),
    b"loop " * 90,
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def reference_score(network, text):
    padded = bytes([EDGE]) * WIDTH + text + bytes([EDGE]) * 100

    def get_symbol(i):
        is_repeated = (
            padded[i : i + ECHO_LENGTH] in padded[i + 1 : i + ECHO_LENGTH + ECHO_REACH]
        )
        return ECHO if is_repeated and padded[i] != EDGE else padded[i]

    embeddings = network.embedding[[get_symbol(i) for i in range(len(padded))]]
    activations = [
        network.filters @ embeddings[i : i + WIDTH].ravel()
        for i in range(len(text) + 20)
    ]
    return 1 / (
        1 + np.exp(-(np.max(activations, axis=0) @ network.output + network.bias[0]))
    )


def test_chunked_scores_match_reference_and_are_batch_independent():
    network = Network.initial(np.random.default_rng(1))
    network = network._replace(filters=network.filters * 3)
    expected = [reference_score(network, text) for text in TEXTS]
    assert network.scores(TEXTS) == pytest.approx(expected, rel=1e-5)
    assert [network.scores([text])[0] for text in TEXTS] == network.scores(
        TEXTS
    ).tolist()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    labels = np.arange(len(TEXTS)) % 2
    network = Network(*(weights.astype(np.float64) for weights in Network.initial(rng)))

    def compute_loss(name, delta):
        scores = network._replace(**{name: getattr(network, name) + delta}).scores(
            TEXTS
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(TEXTS, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_held_out_accuracy_and_edge_cases(spark):
    corpus = [
        (n, generate_prose(n, 5 + n % 80) if n % 4 else generate_low_quality_text(n))
        for n in range(300)
    ]
    # Flip the held-out fold's labels to expose any leakage into training.
    label_rows = [(n, int((n % 4 > 0) != is_held_out(n))) for n in range(300)]
    labels_df = literal_table(
        spark, [*label_rows, (None, 0), (9001, None)], LABEL_SCHEMA
    )
    bad_suffix_row = (
        500,
        f"{generate_prose('good', 20_000)} {generate_low_quality_text(0)}",
    )
    df = with_clashing_columns(
        documents(spark, [*corpus, *edge_case_rows(), bad_suffix_row])
    )
    model = fit_quality_model(df, labels_df)

    scored_rows = rows(df.select("doc_id", quality_score(model)))
    scores = dict(scored_rows)
    assert len(scored_rows) == df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert all((scores[n] >= 0.3) == (n % 4 > 0) for n in range(300) if is_held_out(n))
    assert scores[9001] == scores[9002] and scores[500] < 0.3 <= scores[9006]
    filtered_df = keep_good_documents(df, model).select("doc_id", "score")
    assert_rows(
        filtered_df,
        [(doc_id, "extra") for doc_id, score in scored_rows if score >= 0.3],
    )


def test_training_sample_respects_limits_and_excludes_held_out_fold(spark):
    df = documents(spark, [(i, f"{i:010d}") for i in range(100)] * 2)
    labels_df = literal_table(spark, [(i, 1) for i in range(200)] * 2, LABEL_SCHEMA)
    train_ids = {i for i in range(100) if not is_held_out(i)}
    for max_documents, max_bytes, size in [
        (999, 9999, len(train_ids)),
        (7, 9999, 7),
        (7, 59, 5),
    ]:
        sample = training_sample(df, labels_df, max_documents, max_bytes).collect()
        assert len(sample) == size and {int(row.text) for row in sample} <= train_ids


def test_empty_training_set_gives_neutral_scores():
    assert train([], []).scores([b"", b"text"]).tolist() == [0.5, 0.5]
