"""Tests for loading sender feeds with CSV dialect detection."""

from datetime import date
from threading import Barrier

from pyspark.sql.functions import col

from benefold.feeds import FEEDS
from benefold.functions.dates import parse_day_with_format
from benefold.plans.uploads.senders import load_sender_feeds
from benefold.sources.inputs import Inputs
from benefold.sources.parquet_files import literal_table
from benefold.sources.scratch import materialize
from tests.support import assert_rows


def test_fixed_width_dates_are_parsed_by_position(spark, capsys):
    expected = {"29/02/2024": date(2024, 2, 29), "31/12/0001": date(1, 12, 31)}
    expected |= dict.fromkeys(
        ["29/02/2023", "01/13/2023", "00/01/2023", "1/01/2023", "", None]
    )
    raw_df = materialize(literal_table(spark, zip(expected), "text string"), "texts")
    parsed_df = raw_df.select(
        "text", parse_day_with_format(col("text"), "dd/MM/yyyy").alias("day")
    )
    parsed_df.explain()
    assert "regexp_replace" not in capsys.readouterr().out
    assert_rows(parsed_df, list(expected.items()))


def test_feeds_load_concurrently(spark, tmp_path, monkeypatch):
    for feed in FEEDS:
        (delivery_dir := tmp_path / f"{feed.table}.csv" / "march").mkdir(parents=True)
        (delivery_dir / "a.csv").write_text(
            f"company_ein;{feed.date_columns[0]}\nA;13/03/2023\n"
        )
    barrier = Barrier(len(FEEDS), timeout=20)
    original_deliveries = Inputs.deliveries

    def read_after_barrier(*args, **kwargs):
        barrier.wait()
        return original_deliveries(*args, **kwargs)

    monkeypatch.setattr(Inputs, "deliveries", read_after_barrier)
    summary = ("march", date(2023, 3, 1), "semicolon", "dd/MM/yyyy", 1, 1)
    assert_rows(
        load_sender_feeds(spark, str(tmp_path)),
        [(feed.name, *summary) for feed in FEEDS],
    )
