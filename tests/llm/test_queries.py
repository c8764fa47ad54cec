"""Tests for the columns that full-table queries derive from operator output."""

import html
import re
import zlib

import pytest

from benefold.llm import queries
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_prose,
    replace_words,
    write_folder,
)
from tests.llm.test_simhash import voted_fingerprint
from tests.support import assert_rows, rows

pytestmark = pytest.mark.default_limits


def test_near_duplicates_are_hamming_neighbours(spark, tmp_path):
    texts = [
        generate_prose(1, 1000),
        replace_words(generate_prose(1, 1000), 4, 0),
        generate_prose(2, 1000),
    ]
    data_dir = write_folder(
        tmp_path, documents=documents(spark, list(enumerate(texts)))
    )
    expected = zip(range(3), map(voted_fingerprint, texts), [1, 1, 0])
    assert_rows(queries.document_fingerprints(spark, data_dir), list(expected))


def test_shard_manifest(spark, tmp_path):
    corpus = edge_case_rows() + [(i, "é") for i in range(300)]
    data_dir = write_folder(tmp_path, documents=documents(spark, corpus))
    actual = rows(queries.shard_manifest(spark, data_dir))
    payloads = [(row[0], (row[1] or "").encode()) for row in corpus]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "key") for doc_id, data in payloads
    ]
    assert_rows([row[:4] for row in actual], expected)
    assert {new_shard for *_, shard, _, new_shard in actual if new_shard != shard} == {
        24
    }


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in rows(queries.read_table(spark, sample_dir, "pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample_dir), expected)


def test_classifier_accuracy_on_held_out_sample_documents(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    predictions = rows(held_out_df.select("predicted", "quality"))
    assert {label for _, label in predictions} == {0, 1}
    assert sum(predicted == label for predicted, label in predictions) >= 0.95 * len(
        predictions
    )
