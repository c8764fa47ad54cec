"""Tests for file readers, output publishing and stored tables."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from benefold.functions.text import MISSING_TOKENS
from benefold.sources import splitting
from benefold.sources.csv_files import read_csv, read_csv_inferred
from benefold.sources.filesystem import FileSystem
from benefold.sources.json_files import read_json_document, read_json_lookup
from benefold.sources.outputs import Outputs
from benefold.sources.parquet_files import literal_table, read_parquet
from benefold.sources.scratch import materialize, scratch_folder
from benefold.sources.stored import AppendTable, KeyedTable
from tests.support import assert_rows, csv_lines, rows, session_settings

PAIR_SCHEMA = "key string, value int"


@pytest.fixture(params=["whole", "in splits"])
def either_way(request, spark, monkeypatch):
    """Run a test twice: with one chunk per file, and with files split at nearly every line."""
    if request.param == "whole":
        yield
        return
    monkeypatch.setattr(splitting, "CHUNK_BYTES", 8)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        yield


def failing_pairs(spark):
    value = when(col("id") == 3, raise_error("planned failure")).otherwise(1)
    return spark.range(4, numPartitions=2).select(
        lit("x").alias("key"), value.alias("value")
    )


def test_csv_columns_are_resolved_by_trimmed_name(spark, tmp_path, either_way):
    path = tmp_path / "feed [1].csv"
    path.write_text(
        ' amount ,a.b,id\t,a.b\n1.5,"x, ""y""\nz",7,later\nNA,NA,,\n,"",8\n'
    )
    column_types = {"id": "bigint", "amount": "decimal(18,2)"}
    df = read_csv(spark, str(path), column_types)
    assert df.dtypes == [
        ("amount", "decimal(18,2)"),
        ("a.b", "string"),
        ("id", "bigint"),
    ]
    first_row = (Decimal("1.50"), 'x, "y"\nz', 7)
    assert_rows(df, [first_row, (None, "NA", None), (None, "", 8)])
    nullified_df = read_csv(
        spark, str(path), column_types, missing_tokens=MISSING_TOKENS
    )
    assert_rows(nullified_df, [first_row, (None, None, None), (None, None, 8)])


def test_csv_type_mismatch_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\nseven\n")
    with pytest.raises(Exception, match="column id is not bigint: seven"):
        read_csv(spark, str(tmp_path), {"id": "bigint"}).collect()


def test_csv_header_mismatch_raises(spark, tmp_path, either_way):
    (tmp_path / "a.csv").write_text('a,b\n1,"two\nlines"\n')
    (tmp_path / "b.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), {}).collect()


@pytest.mark.parametrize("note", ["plain", '"two\nlines"'])
def test_csv_positions_follow_file_order_across_splits(
    spark, tmp_path, monkeypatch, note
):
    monkeypatch.setattr(splitting, "CHUNK_BYTES", 300)
    for name, numbers in {
        "a": range(50),
        "b": range(50, 900),
        "c": range(900, 1000),
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            "n,note\n" + "".join(f"{n},{note}\n" for n in numbers)
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv(spark, str(tmp_path), {"n": "bigint"}, position="pos")
        assert_rows(df.select("pos", "n"), [(n, n) for n in range(1000)])


@pytest.mark.parametrize(("line_end", "delimiter"), [("\n", ","), ("\r\n", "|")])
def test_read_csv_matches_python_parser(
    spark, tmp_path, either_way, line_end, delimiter
):
    fields = [
        "a",
        " ",
        '5" pipe',
        '"x\r\ny"',
        '"\n\n"',
        '",\n"',
        '"""\n"""',
        "é",
        "x\ry",
        '"id,note\n"',
    ]
    rng = random.Random(delimiter)
    records = [",".join(rng.choices(fields, k=rng.randint(0, 2))) for _ in range(80)]
    text = line_end.join(["id,note", "", *records, "id,note"]).replace(",", delimiter)
    (tmp_path / "a.csv").write_bytes(text.encode("utf-8-sig"))
    # Python's parser treats a bare CR as a record terminator, so mask it with a placeholder.
    reader = csv.reader(
        io.StringIO(text.replace("x\ry", "lone"), newline=""), delimiter=delimiter
    )
    expected = [
        (position, *(field.replace("lone", "x\ry") for field in record), None)[:3]
        for position, record in enumerate(list(filter(None, reader))[1:])
    ]
    df = read_csv(spark, str(tmp_path), {}, delimiter=None, position="pos")
    assert df.columns == ["pos", "id", "note"]
    assert_rows(df, expected)


def test_csv_with_unescaped_quote_remains_splittable(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n0,5" pipe\n' + "1,plain\n" * 500)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        partitions = (
            read_csv(spark, str(tmp_path), {})
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert len(partitions) >= 4 and sum(count for _, count in partitions) == 501


@pytest.mark.parametrize(
    ("record", "complaint"),
    [("2,1,250.00", "too many fields: 2,1,250"), ('2,"1', "inside a quoted")],
)
def test_extra_fields_or_unterminated_quote_raises(spark, tmp_path, record, complaint):
    (tmp_path / "a.csv").write_text(f"id,amount\n{record}\n")
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), {}).select("amount").collect()


def test_unescaped_quotes_do_not_merge_records(spark, tmp_path, either_way):
    (tmp_path / "a.csv").write_text('id,note\n1,5" pipe\n2,plain\n3,7" pipe\n')
    notes_df = read_csv(spark, str(tmp_path), {}).select("note")
    assert rows(notes_df) == [('5" pipe',), ("plain",), ('7" pipe',)]


def test_csv_delimiter_and_types_can_be_inferred(spark, tmp_path, either_way):
    lines = [
        "id; day;cost;name;seen;ok;odd;none",
        "1;2023-01-02;2.5;x\ry;2023-01-02;true;2023-02-30;",
        '2;;3;"7;\n";2023-01-02 03:04:05;FALSE;2023-01-01;""',
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    df = read_csv_inferred(spark, str(tmp_path))
    assert df.columns[:3] == ["id", "day", "cost"]
    first_row = (
        1,
        date(2023, 1, 2),
        2.5,
        "x\ry",
        datetime(2023, 1, 2),
        True,
        "2023-02-30",
        None,
    )
    second_row = (
        2,
        None,
        3.0,
        "7;\n",
        datetime(2023, 1, 2, 3, 4, 5),
        False,
        "2023-01-01",
        None,
    )
    assert_rows(df, [first_row, second_row])


def test_doubles_are_written_without_scientific_notation(spark, tmp_path):
    doubles_df = literal_table(
        spark,
        [(12345678.9, -1e7, 0.0005, 2.5)],
        "a double, b double, c double, d double",
    )
    path = Outputs(spark, str(tmp_path)).csv("t", doubles_df)
    assert csv_lines(path)[1] == "12345678.9,-10000000.0,0.0005,2.5"


def test_csv_round_trip_preserves_values(spark, tmp_path, either_way):
    values = [
        None,
        "",
        " padded ",
        "a,b",
        '"',
        'back\\"slash',
        "l\nf",
        "cr\r\nlf",
        "#x",
        "NA",
        "é",
    ]
    data = [(value, "end") for value in values]
    path = Outputs(spark, str(tmp_path)).csv(
        "t", literal_table(spark, data, "a string, b string")
    )
    assert_rows(read_csv(spark, path, {}), data)


def test_json_side_inputs(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{\n"x.y": "1",\n"z": "2",\n"z": "3",\n"n": {"m": "4"}\n}'
    )
    assert_rows(read_json_lookup(spark, str(tmp_path)), [("x.y", "1"), ("z", "3")])
    assert rows(read_json_document(spark, str(tmp_path), "n struct<m: string>")) == [
        ({"m": "4"},)
    ]
    for malformed in ['{"cut": "of', '{"a":"1"},{"end":"2"}]', '{"a":"1"},null] junk']:
        (tmp_path / "b.json").write_text(malformed)
        with pytest.raises(Exception, match="not a JSON object.*b.json"):
            read_json_lookup(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("single_file", [False, True])
def test_output_is_replaced_only_after_successful_write(spark, tmp_path, single_file):
    outputs = Outputs(spark, str(tmp_path / "new"))
    path = outputs.csv(
        "t", literal_table(spark, [("a", 1)], PAIR_SCHEMA), single_file=single_file
    )
    with pytest.raises(Exception, match="planned failure"):
        outputs.csv("t", failing_pairs(spark), single_file=single_file)
    assert csv_lines(path) == ["key,value", "a,1"]

    outputs.csv("t", literal_table(spark, [], PAIR_SCHEMA), single_file=single_file)
    assert csv_lines(path) == ["key,value"]
    assert (tmp_path / "new/t.csv").is_file() == single_file
    (backup_path,) = tmp_path.glob("new/_replaced/*/t.csv")
    assert csv_lines(backup_path) == ["key,value", "a,1"]


def test_retried_batch_supersedes_previous_attempt(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "t"), PAIR_SCHEMA)
    assert rows(table.read()) == []
    for batch_id, value in [(0, 1), (1, 2), (1, 3)]:
        table.append(literal_table(spark, [("a", value)], PAIR_SCHEMA), batch_id)
    assert_rows(table.read(), [("a", 1), ("a", 3)])
    assert_rows(table.read(0), [("a", 1)])
    assert_rows(table.read(1), [("a", 3)])


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upsert_replaces_and_deletes_all_rows_per_key(spark, tmp_path, compact_after):
    def make_df(*records):
        return literal_table(spark, records, PAIR_SCHEMA)

    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"], compact_after)
    table.upsert(make_df(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.upsert(make_df(("a", 6), (None, 7)), clear=make_df(("a", 0), ("b", 0)))
    with pytest.raises(Exception, match="planned failure"):
        table.upsert(failing_pairs(spark))
    table.upsert(make_df(("b", 8), ("b", 8)), clear=make_df((None, 0)))
    assert_rows(table.read(), [("a", 6), ("b", 8), ("b", 8), ("c", 5)])
    assert_rows(table.read(before=2), [("a", 6), (None, 7), ("c", 5)])
    assert any(tmp_path.glob("*-snapshot-*")) == (compact_after == 2)


def test_single_key_upsert_reads_and_compacts_only_its_bucket(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), PAIR_SCHEMA, ["key"], compact_after=2, n_buckets=4
    )
    table.upsert(literal_table(spark, [(str(n), n) for n in range(40)], PAIR_SCHEMA))
    for value in (100, 200):
        table.upsert(update_df := literal_table(spark, [("7", value)], PAIR_SCHEMA))
    assert len(list(tmp_path.glob("0000000000-*/_bucket=*"))) == 4
    (compacted_bucket,) = tmp_path.glob("*-snapshot-*/_bucket=*")
    matched_df = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"]).read_keys_of(
        update_df
    )
    assert rows(matched_df) == [("7", 200)]
    assert {file.split("/")[-2] for file in matched_df.inputFiles()} == {
        compacted_bucket.name
    }
    assert_rows(table.read(), [(str(n), 200 if n == 7 else n) for n in range(40)])
    (obsolete_dir,) = table.obsolete_folders()
    assert "/0000000001-" in obsolete_dir and obsolete_dir.endswith("-rows-4")


def test_append_table_uses_tiered_compaction(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), PAIR_SCHEMA, compact_after=2)
    for batch_id in [0, 1, 2, 3, 4, 5, 5]:
        table.append(literal_table(spark, [("a", batch_id)], PAIR_SCHEMA), batch_id)
    assert_rows(table.read(), [("a", batch_id) for batch_id in range(6)])
    assert_rows(table.read(4), [("a", 4)])
    active = {file.split("/")[-2] for file in table.read().inputFiles()}
    obsolete = {folder.split("/")[-1] for folder in table.obsolete_folders()}
    assert (
        len(active) == 3
        and obsolete == {path.name for path in tmp_path.iterdir()} - active
    )


def test_upsert_with_missing_column_raises(spark, tmp_path):
    keys_only_df = literal_table(spark, [("a",)], "key string")
    with pytest.raises(AnalysisException, match="value"):
        KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"]).upsert(keys_only_df)


def test_publish_recovers_from_crash_between_renames(spark, tmp_path, monkeypatch):
    outputs = Outputs(spark, str(tmp_path / "a [b]"))
    original_move = FileSystem.move
    outputs.parquet("t", literal_table(spark, [("old", 1)], PAIR_SCHEMA))

    def fail_on_staging_move(fs, source, target):
        if "_staging" in source:
            raise OSError("planned failure")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="planned failure"
    ):
        patch.setattr(FileSystem, "move", fail_on_staging_move)
        outputs.parquet("t", literal_table(spark, [("new", 2)], PAIR_SCHEMA))
    assert not (tmp_path / "a [b]/t.parquet").exists()

    assert outputs.has_table("t") and not outputs.has_table("other")
    assert_rows(
        read_parquet(spark, [outputs.path("t.parquet")], PAIR_SCHEMA), [("new", 2)]
    )


def test_materialize_writes_under_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_sc = SimpleNamespace(
        master="yarn", applicationId="1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=stub_sc, conf={}), "test")
