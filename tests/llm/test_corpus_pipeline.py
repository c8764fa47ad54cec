import zlib

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from benefold.llm.tokenizing import vocabulary_path
from benefold.sources.parquet_files import literal_table
from benefold.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    generate_low_quality_text,
    edge_case_rows,
    generate_prose,
    replace_words,
    with_clashing_columns,
    write_folder,
)
from tests.llm.test_packing import count_gapless_sequences
from tests.support import assert_rows, rows

pytestmark = pytest.mark.default_limits

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    corpus = [
        (
            n,
            generate_prose(n, 100) if n % 4 else generate_low_quality_text(n),
            "en",
            f"s{n % 3}",
        )
        for n in range(120)
    ]
    corpus += [
        (200, generate_prose(1, 100)),
        (201, f"{generate_prose(2, 100)}!\n{generate_prose('fresh', 50)}"),
        (202, replace_words(generate_prose(3, 100), 1, 0)),
        *edge_case_rows(),
    ]
    labels_df = literal_table(
        spark, [(n, int(n % 4 > 0)) for n in range(120)], LABEL_SCHEMA
    )
    data_dir = write_folder(tmp_path, labels=labels_df)
    docs = with_clashing_columns(documents(spark, corpus))
    docs = input_df = docs.withColumn("n_chars", length("text").cast("bigint"))

    outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_df.dtypes
        outputs.append(rows(docs.select("doc_id", "text", "n_chars")))
        assert all(
            text is None or len(text) == n_chars for _, text, n_chars in outputs[-1]
        )
    quality_ids, line_dedup_ids, near_dedup_ids, mixed_ids = (
        [row[0] for row in output] for output in outputs
    )
    assert {n for n in quality_ids if n in range(300)} == {
        n for n in range(120) if n % 4
    } | {200, 201, 202}
    assert set(quality_ids) - set(line_dedup_ids) == {200}
    assert [text for doc_id, text, _ in outputs[1] if doc_id == 201] == [
        generate_prose("fresh", 50)
    ]
    assert (
        set(line_dedup_ids) - set(near_dedup_ids) == {202, 9002, 9003}
        and near_dedup_ids.count(9005) == 1
    )
    assert (
        set(mixed_ids) < set(near_dedup_ids)
        and max(map(mixed_ids.count, set(mixed_ids) - {9004})) == 3
    )

    manifest = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).toArrow()
    count_gapless_sequences(
        rows(manifest.select(["sequence_id", "offset", "length"])), 4096
    )
    tokenizer = Tokenizer.from_file(str(vocabulary_path("word_bpe_49k.json")))
    expected = []
    for doc_id, text, _ in outputs[-1]:
        tokens = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        starts = range(0, len(tokens), 4096)
        expected += [
            (doc_id, start, zlib.crc32(tokens[start : start + 4096]))
            for start in starts
        ]
    assert_rows(manifest.select(["doc_id", "start", "ids_crc32"]), expected)


def test_empty_input_produces_empty_output(spark, tmp_path):
    labels_df = literal_table(spark, [], LABEL_SCHEMA)
    data_dir = write_folder(tmp_path, documents=documents(spark, []), labels=labels_df)
    assert corpus_pipeline.run(spark, data_dir).count() == 0
