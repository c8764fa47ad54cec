"""End-to-end tests on small CSV and JSON files with hand-computed expected results.

All people, email addresses and employers are synthetic.
"""

import re
from datetime import date

import pytest

from benefold.cli import find_jobs, main
from benefold.feeds import CLAIMS
from benefold.jobs.cleaning import CleaningJob, run_cleaning
from benefold.jobs.everything import run_all
from benefold.jobs.reports import ReportsFailed, run_reports
from benefold.plans.companies.enrichment import ResponseCache
from benefold.plans.employees.marks import HighWaterMarkStore
from benefold.sources.inputs import InputOptions, Inputs
from benefold.sources.outputs import Outputs
from tests.support import assert_rows, csv_lines, rows, stopping_at

INPUT_FILES = {
    "plans_raw.csv": """company_ein,plan_type,carrier_name,start_date,end_date
six,Dental,A,2023-01-01,2023-01-31
six,Dental,B,2023-02-07,2023-02-28
seven,Dental,B,2023-02-08,2023-02-28
seven,Dental,A,2023-01-01,2023-01-31
nested,Dental,A,2023-01-01,2023-12-31
nested,Dental,B,2023-02-01,2023-02-28
nested,Dental,C,2023-06-01,2023-06-30
open,Dental,A,2023-01-01,
open,Dental,B,2023-06-01,2023-06-30
""",
    "claims_raw.csv": """claim_id,company_ein,service_date,amount,claim_type
1,,2023-04-01,0,Dental
2,,2023-04-02,50,Dental
3,exact,2023-04-01,100,Dental
4,exact,2023-04-02,200,Dental
5,above,2023-04-01,100,Dental
6,above,2023-06-30,325,Dental
7,negative,2023-04-01,-10,Dental
8,negative,2023-04-02,500,Dental
""",
    "employees_raw.csv": """person_id, full_name ,title,email,company_ein,start_date,notes
1,Ana,,ana@a.example,,2022-03-01,"team: x; team:y"
2,Bo,Clerk,bo@B.example,two,soon,
2,Bo,Clerk,bo@B.example,two,,
3,Cy,Chief,no address,two,2030-01-01,
4,Di,NA,di@a.example,two,2022-05-06,"two
lines"
5,Ed,Cook,,two,,
""",
    "expected_headcounts.csv": "company_name,expected\none,3\ntwo,5\n",
    "company_lookup.json": '{\n  "a.example": "one"\n}',
    "enrichment_template.json": """{"endpoint": "/firms",
"sample_response": {"industry": "Retail", "revenue": "1M", "headcount": "5"}}""",
}
EXPECTED_CSV = {
    "sql_gaps.csv": [
        "company_name,gap_start,gap_end,gap_length_days,previous_carrier,next_carrier",
        "nested,2023-03-01,2023-05-31,-91,B,C",
        "seven,2023-02-01,2023-02-07,-6,A,B",
    ],
    "sql_spikes.csv": [
        "company_name,window_start,window_end,prev_90d_cost,current_90d_cost,pct_change",
        "above,2023-01-02,2023-04-01,0.0,100.0,",
        "above,2023-04-02,2023-06-30,100.0,325.0,225.0",
        "exact,2023-01-02,2023-04-01,0.0,100.0,",
        ",2023-01-03,2023-04-02,0.0,50.0,999.0",
    ],
    "sql_roster.csv": [
        "company_name,expected,observed,pct_diff,severity",
        "one,3,0,100.0,High",
        "two,5,4,20.0,Medium",
        ",0,1,,Unknown",
    ],
    "validation_errors.csv": [
        "row_id,field,error_reason",
        "3,email,bad_email:no address",
        "5,email,bad_email:nan",
        "2,start_date,missing",
    ],
}
ENRICHMENT_VALUES = ("Retail", "1M", "5")
CLEAN_ROWS = [
    (
        1,
        "Ana",
        None,
        "ana@a.example",
        "one",
        date(2022, 3, 1),
        "team: x; team:y",
        [("team", "y")],
    ),
    (2, "Bo", "Clerk", "bo@B.example", "two", None, None, []),
    (4, "Di", "Clerk", "di@a.example", "two", date(2022, 5, 6), "two\nlines", []),
]


@pytest.fixture
def folders(tmp_path):
    """Write the input files and return the input, output and state directory paths."""
    (tmp_path / "in").mkdir()
    for name, text in INPUT_FILES.items():
        (tmp_path / "in" / name).write_text(text)
    return tuple(str(tmp_path / name) for name in ("in", "out", "state"))


def change_input(tmp_path, name, old, new):
    (tmp_path / "in" / name).write_text(INPUT_FILES[name].replace(old, new))


def test_run_all_writes_expected_outputs_and_is_idempotent(spark, folders, tmp_path):
    input_dir, output_dir, state_dir = folders
    assert (
        main(
            ["run_all", input_dir, "--output-dir", output_dir, "--state-dir", state_dir]
        )
        == 0
    )
    assert {
        name: csv_lines(f"{output_dir}/{name}") for name in EXPECTED_CSV
    } == EXPECTED_CSV

    row_counts = dict(rows(run_all(spark, *folders, single_file=True)))
    assert {
        name: csv_lines(f"{output_dir}/{name}") for name in EXPECTED_CSV
    } == EXPECTED_CSV
    assert list(row_counts.values()) == [2, 4, 3, 3, 3, 2, 1]
    clean_df = spark.read.parquet(f"{output_dir}/clean_data.parquet")
    assert clean_df.columns[:2] == ["employee_id", "full_name"]
    assert_rows(clean_df, [(*row, *ENRICHMENT_VALUES) for row in CLEAN_ROWS])
    assert rows(HighWaterMarkStore(spark, state_dir).read()) == [
        ("employees", "2022-05-06 00:00:00")
    ]
    logs = [path.read_text() for path in tmp_path.glob("out/logs/run-*.log")]
    assert len(logs) == 2 and all("clean_data: 3 rows" in log for log in logs)


def test_strict_failure_preserves_previous_output_and_runs_other_reports(
    spark, folders, tmp_path
):
    input_dir, output_dir, _ = folders
    (tmp_path / "out").mkdir()
    (tmp_path / "out/sql_gaps.csv").write_text("earlier report\n")
    change_input(tmp_path, "plans_raw.csv", "2023-12-31", "31.12.2023")
    with pytest.raises(ReportsFailed, match="reports failed: sql_gaps$") as exc_info:
        run_reports(spark, input_dir, output_dir, strict=True, expected={"two": 4})
    assert "column end_date: 31.12.2023" in str(exc_info.value.failures["sql_gaps"])
    assert csv_lines(f"{output_dir}/sql_gaps.csv") == ["earlier report"]
    assert csv_lines(f"{output_dir}/sql_spikes.csv") == EXPECTED_CSV["sql_spikes.csv"]
    assert csv_lines(f"{output_dir}/sql_roster.csv")[1:] == [
        "two,4,4,0.0,Low",
        ",0,1,,Unknown",
    ]


@pytest.mark.parametrize(
    ("job", "file", "day"),
    [
        ("coverage_gaps_report", "plans_raw.csv", "2023-02-07"),
        ("cost_spikes_report", "claims_raw.csv", "2023-06-30"),
    ],
)
def test_cli_fails_on_malformed_date_in_strict_mode(
    spark, folders, tmp_path, job, file, day
):
    change_input(tmp_path, file, day, "TBD")
    assert main([job, folders[0], "--strict"]) == 1


def test_cleaning_failure_fails_run_and_is_logged(spark, folders, tmp_path):
    input_dir, output_dir, state_dir = folders
    change_input(tmp_path, "company_lookup.json", "}", "")
    assert (
        main(
            ["run_all", input_dir, "--output-dir", output_dir, "--state-dir", state_dir]
        )
        == 1
    )
    (log_path,) = tmp_path.glob("out/logs/run-*.log")
    assert "status: failed" in log_path.read_text()
    assert rows(HighWaterMarkStore(spark, state_dir).read()) == []


@pytest.mark.parametrize(
    "claims",
    [None, "claim_id,company_ein,service_date,amount\n2,B,2023-01-01,1,250.00\n"],
)
def test_feed_load_failure_aborts_run_before_cleaning(spark, folders, tmp_path, claims):
    input_dir, output_dir, state_dir = folders
    feed_path = tmp_path / "in/claims_raw.csv"
    feed_path.unlink() if claims is None else feed_path.write_text(claims)
    assert (
        main(
            ["run_all", input_dir, "--output-dir", output_dir, "--state-dir", state_dir]
        )
        == 1
    )
    (log_path,) = tmp_path.glob("out/logs/run-*.log")
    assert "status: failed: cannot load claims_raw" in log_path.read_text()
    assert (
        not (tmp_path / "state").exists()
        and not (tmp_path / "out/clean_data.parquet").exists()
    )


def rewrite_feeds(tmp_path, delimiter, format_date):
    for name in ("plans_raw.csv", "claims_raw.csv", "employees_raw.csv"):
        text = re.sub(
            r"\d{4}-\d\d-\d\d",
            lambda m: format_date(date.fromisoformat(m[0])),
            INPUT_FILES[name],
        )
        (tmp_path / "in" / name).write_text(
            text.replace("x; team:", "").replace(",", delimiter)
        )


def test_run_all_with_custom_delimiter_date_format_lookup_and_provider(
    spark, folders, tmp_path
):
    rewrite_feeds(tmp_path, ";", lambda dt: f"{dt.month}/{dt.day}/{dt.year}")
    (tmp_path / "owners.json").write_text('{"a.example": "elsewhere"}')
    options = InputOptions(";", ["M/d/yyyy"], lookup_path=str(tmp_path / "owners.json"))

    def flaky_provider(request, attempt):
        return (200, '{"industry": "Mining"}') if attempt == 2 else (500, None)

    run_all(spark, *folders, provider=flaky_provider, base_delay=0, options=options)
    assert {
        name: csv_lines(f"{folders[1]}/{name}") for name in EXPECTED_CSV
    } == EXPECTED_CSV
    row = (
        spark.read.parquet(f"{folders[1]}/clean_data.parquet")
        .filter("employee_id = 1")
        .first()
    )
    assert (row.company_ein, row.start_date, row.industry) == (
        "elsewhere",
        date(2022, 3, 1),
        "Mining",
    )


def test_cli_report_detects_csv_dialect(spark, folders, tmp_path):
    input_dir, output_dir, _ = folders
    rewrite_feeds(tmp_path, "\t", lambda dt: f"{dt:%d/%m/%Y}")
    assert (
        main(
            [
                "coverage_gaps_report",
                input_dir,
                "--output-dir",
                output_dir,
                "--detect-dialect",
            ]
        )
        == 0
    )
    assert csv_lines(f"{output_dir}/sql_gaps.csv") == EXPECTED_CSV["sql_gaps.csv"]


def test_detects_dialect_per_delivery(spark, tmp_path):
    deliveries = {
        "tie.csv": 'claim_type;service_date\n"a;\n,b";01/02/2023\n',
        "north/1.csv": "claim_type|service_date\nc|01/02/2023\nd|2023-05-06\n",
        "north/2.csv": "claim_type|service_date\ne|13/02/2023\n",
    }
    for name, text in deliveries.items():
        (tmp_path / "claims_raw.csv" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "claims_raw.csv" / name).write_text(text)
    north_meta = ("north", "|", "dd/MM/yyyy")
    expected = [
        ("a;\n,b", date(2023, 1, 2), "tie.csv", ";", "MM/dd/yyyy"),
        ("d", None, *north_meta),
    ]
    expected += [
        ("c", date(2023, 2, 1), *north_meta),
        ("e", date(2023, 2, 13), *north_meta),
    ]
    assert_rows(Inputs(spark, str(tmp_path)).deliveries(CLAIMS), expected)


def test_cleaning_recovers_from_crash_between_error_and_clean_data_writes(
    spark, folders, tmp_path
):
    _, output_dir, state_dir = folders
    with stopping_at(Outputs, "parquet"):
        CleaningJob(spark, *folders).run()
    assert (
        csv_lines(f"{output_dir}/validation_errors.csv")
        == EXPECTED_CSV["validation_errors.csv"]
    )
    assert rows(HighWaterMarkStore(spark, state_dir).read()) == []

    change_input(tmp_path, "enrichment_template.json", "Retail", "Fetched again")
    assert rows(run_cleaning(spark, *folders)) == [(3, 2, 3, 2, "2022-05-06 00:00:00")]
    assert (
        rows(ResponseCache(spark, state_dir).read().select("response.industry"))
        == [("Retail",)] * 2
    )


def test_cleaning_handles_missing_and_extra_columns(spark, folders, tmp_path):
    csv_text = "title,email,notes,desk.no\nA,bad,,1\nA,bad,,1\n,x@a.example,,2\n"
    (tmp_path / "in/employees_raw.csv").write_text(csv_text)
    assert rows(run_cleaning(spark, *folders)) == [(1, 1, 2, 1, None)]
    errors = csv_lines(tmp_path / "out/validation_errors.csv")
    assert errors[1:] == ["0,email,bad_email:bad", "2,start_date,missing"]
    clean_df = spark.read.parquet(f"{tmp_path}/out/clean_data.parquet")
    assert rows(clean_df.select("title", "company_ein", "`desk.no`")) == [
        (None, "one", "2")
    ]


def test_cli_runs_custom_sql(spark, folders):
    input_dir, output_dir, _ = folders
    sql = "SELECT max(service_date) AS latest, (SELECT count(*) FROM plans) AS n FROM claims"
    assert main(["sql_over_feeds", input_dir, "--sql", sql, "--save", output_dir]) == 0
    assert rows(spark.read.parquet(f"{output_dir}/sql_over_feeds.parquet")) == [
        (date(2023, 6, 30), 9)
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())
