"""Tests for micro-batch streams: late-arriving data and recovery after a restart."""

from datetime import datetime

import pytest

from benefold.duckdb_sql import load_statement
from benefold.operators import skew
from benefold.plans.companies.enrichment import template_fetcher
from benefold.sources.inputs import Inputs
from benefold.sources.parquet_files import literal_table
from benefold.sources.stored import SummedTable
from benefold.streaming.coverage import CoverageGapsStream
from benefold.streaming.employees import CleanEmployeesStream, RosterStream
from tests.support import assert_rows, day, run_sql, write_tables

TIMESTAMP = datetime(2024, 1, 1)


def land_and_process(spark, stream, landing_dir, table, records):
    """Write a file to the landing directory, restart the stream and return its updated output."""
    batch_dir = write_tables(
        landing_dir / str(len(list(landing_dir.glob("*")))), **{table: records}
    )
    schema = spark.read.parquet(batch_dir).schema
    stream.start(
        spark.readStream.schema(schema).parquet(f"{landing_dir}/*")
    ).awaitTermination()
    return stream.read()


def test_late_plans_split_shorten_and_close_gaps(spark, tmp_path):
    stream = CoverageGapsStream(spark)
    for intervals, gaps in [
        ([(0, 9), (100, 109)], [(10, 99)]),
        ([(40, 49)], [(10, 39), (50, 99)]),
        ([(5, 32), (50, 59)], [(60, 99)]),
        ([(0, 200)], []),
    ]:
        plans = [
            (None, "Dental", "A", str(day(a)), str(day(b)), TIMESTAMP)
            for a, b in intervals
        ]
        result_df = land_and_process(spark, stream, tmp_path, "plans_raw", plans)
        assert_rows(
            result_df.select("gap_start", "gap_end"),
            [(day(a), day(b)) for a, b in gaps],
        )


def test_title_is_forward_filled_across_batch_without_valid_rows(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    fetch = template_fetcher(inputs.enrichment_template())
    stream = CleanEmployeesStream(spark, None, inputs.company_lookup(), fetch)
    # The email addresses are synthetic.
    records = [("Clerk", "a@a.example"), ("Chief", "no address"), (None, "b@a.example")]
    for n, (title, email) in enumerate(records):
        record = (n, n, None, title, email, None, None, None, TIMESTAMP)
        result_df = land_and_process(spark, stream, tmp_path, "employees_raw", [record])
    assert_rows(result_df.select("row_pos", "title"), [(0, "Clerk"), (2, "Clerk")])


def replay_with_restart(stream, history_df, **options):
    """Fail after writing the second batch but before Spark commits it, so a restart retries it."""
    original_apply = stream.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("planned stop")

    stream.apply = apply_then_fail
    with pytest.raises(Exception, match="planned stop"):
        stream.replay(history_df, deliveries=2, **options)
    stream.apply = original_apply
    return stream.replay(history_df, deliveries=2, **options)


@pytest.mark.parametrize(
    ("make_stream", "feed", "sql"),
    [
        (CoverageGapsStream, Inputs.plans, "coverage_lapses"),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, make_stream, feed, sql
):
    result_df = replay_with_restart(
        make_stream(spark), feed(Inputs(spark, awkward_dir))
    )
    assert_rows(result_df, run_sql(awkward_dir, load_statement(sql)))


def test_roster_stream_recovers_after_restart(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    stream = RosterStream(spark, None, inputs.expected_headcounts())
    assert (
        stream.read().filter("observed = 0").count()
        == inputs.expected_headcounts().count()
    )
    result_df = replay_with_restart(stream, inputs.employees())
    assert_rows(result_df, run_sql(awkward_dir, load_statement("roster_grades")))


def test_cleaning_stream_recovers_rows_errors_and_cache_after_restart(
    spark, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    fetch = template_fetcher(inputs.enrichment_template())
    stream = CleanEmployeesStream(
        spark, None, inputs.company_lookup(), fetch, inputs.enrichment_cache()
    )
    result_df = replay_with_restart(stream, inputs.employees(), ordered_by="row_pos")
    assert_rows(
        result_df.drop("notes_parsed"),
        run_sql(awkward_dir, load_statement("repaired_employees")),
    )
    errors_df = stream.errors.read().drop("row_pos")
    assert_rows(errors_df, run_sql(awkward_dir, load_statement("validation_errors")))
    expected = run_sql(awkward_dir, load_statement("enrichment_cache_refresh")).select(
        ["domain"]
    )
    assert_rows(stream.cache.read().select("domain"), expected)


def test_totals_are_correct_after_compaction_and_batch_retries(
    spark, tmp_path, monkeypatch
):
    table = SummedTable(
        spark, str(tmp_path), "key string, n bigint", ["key"], 2, n_buckets=1
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.add(
            literal_table(spark, [("a", 1), (None, 2)], "key string, n bigint"),
            batch_id,
        )
    assert_rows(table.read(), [("a", 4), (None, 8)])
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert_rows(
        table.read_groups(literal_table(spark, [(None,)], "key string")), [(None, 8)]
    )
