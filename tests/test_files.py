"""Tests for feed, staging and delivery file I/O. The malformed records are synthetic."""

import gzip
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from casemart.errors import SourceError
from casemart.operators.cleaning import CleaningRules, clean_feed
from casemart.plans.loading import intake
from casemart.plans.loading.end_to_end import feed_to_reports
from casemart.plans.quality.feed import feed_rejects
from casemart.plans.quality.reconciliation import reconcile_totals
from casemart.sources.csv_files import read_csv, write_csv
from casemart.sources.deliveries import read_lines
from casemart.sources.feeds import read_feed
from casemart.sources.warehouse import open_star
from tests.comparison import assert_same_rows, rows_of
from tests.datasets import HEADER, make_feed_with_unclosed_quotes, make_df


def test_csv_round_trip_preserves_special_characters(spark, folder):
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        " x ",
        '"',
        '""',
        "a\\",
        '\\"',
        "#x",
        "a\0b",
        "\t",
        "é,北",
    ]
    rows = [(text, text) for text in texts]
    written_df = write_csv(make_df(spark, "first string, last string", rows), folder)
    assert_same_rows(written_df, rows)
    assert_same_rows(read_csv(spark, folder, multi_line=True), rows)


def test_csv_is_splittable_unless_it_has_multiline_fields(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    (tmp_path / "plain.csv").write_text("a,b\n" + '1,"x, y"\n' * 1000)
    (tmp_path / "spanning.csv").write_text("a,b\n" + '1,"x\ny"\n' * 1000)
    single_line_df, multiline_df = (
        read_csv(spark, f"{tmp_path}/{name}.csv", multi_line=True)
        for name in ("plain", "spanning")
    )
    assert single_line_df.rdd.getNumPartitions() > 1
    assert (
        write_csv(
            single_line_df.coalesce(1), f"{tmp_path}/written"
        ).rdd.getNumPartitions()
        > 1
    )
    assert rows_of(multiline_df) == [("1", "x\ny")] * 1000


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("broken_rows", [[10], [10, 500]])
def test_unclosed_quote_fails_load_and_reports_filename(
    spark, tmp_path, multi_line, broken_rows
):
    (tmp_path / "feed.csv").write_text(make_feed_with_unclosed_quotes(broken_rows))
    with pytest.raises(
        (SourceError, PySparkException, Py4JJavaError), match="feed.csv"
    ):
        feed_df = read_csv(spark, f"{tmp_path}/feed.csv", multi_line=multi_line)
        feed_to_reports(spark, feed_df, str(tmp_path))
    assert not (tmp_path / "warehouse").exists()


def test_read_csv_raises_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_missing_fields_are_null_and_extra_fields_raise(
    spark, tmp_path, multi_line, line_end
):
    (tmp_path / "short.csv").write_text('a,b\n"1,2,3"\n', newline=line_end)
    (tmp_path / "long.csv").write_text('a,b\n1,2\n1,204,"2"\n', newline=line_end)
    padded_df = read_csv(spark, f"{tmp_path}/short.csv", multi_line=multi_line)
    assert rows_of(padded_df) == [("1,2,3", None)] and padded_df.count() == 1
    with pytest.raises(PySparkException, match="too many fields: 1,204"):
        read_csv(spark, f"{tmp_path}/long.csv", multi_line=multi_line).select(
            "a"
        ).collect()


def test_header_only_feed_loads_empty_warehouse(spark, tmp_path, folder):
    (tmp_path / "feed.csv").write_text(HEADER)
    assert feed_to_reports(spark, f"{tmp_path}/feed.csv", folder).isEmpty()
    reconciliation_df = reconcile_totals(
        spark, f"{folder}/warehouse", f"{folder}/staging"
    )
    assert rows_of(reconciliation_df) == [(0, 0, 0, True)]


@pytest.mark.parametrize("name", ["absent.csv", "empty.csv", "folder"])
def test_missing_or_empty_feed_raises_source_error(spark, tmp_path, name):
    (tmp_path / "empty.csv").touch()
    (tmp_path / "folder").mkdir()
    with pytest.raises(SourceError, match=name):
        read_feed(spark, f"{tmp_path}/{name}")


def test_read_feed_supports_partitioned_parquet(spark, odd_dataset, folder):
    df = read_feed(spark, odd_dataset)
    df.selectExpr("*", "month(received_at) AS month").write.partitionBy(
        "month"
    ).parquet(folder)
    assert read_feed(spark, folder).count() == df.count()


def test_cleaning_rules_are_configurable(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(f"{HEADER}\n1.6.2020,-,NA,-,1,1\n")
    rules = CleaningRules(
        ("-",), unknown_province="All", extra_date_formats=("d.M.yyyy",)
    )
    cleaned_df = clean_feed(read_feed(spark, f"{tmp_path}/feed.csv"), rules)
    assert rows_of(cleaned_df) == [(date(2020, 6, 1), "All", "NA", 0, 1, 1, 0)]


def test_required_columns_are_cast_or_reported_missing(spark, tmp_path):
    (tmp_path / "full.csv").write_text(
        f"RowId,received_at,{HEADER}\n10,2020-06-02 08:00:00\n"
    )
    (tmp_path / "bare.csv").write_text(HEADER.replace("Deaths", "Dead") + "\n")
    feed_df = read_feed(spark, f"{tmp_path}/full.csv", "row_id", "received_at")
    assert rows_of(feed_df, "row_id", "received_at") == [(10, datetime(2020, 6, 2, 8))]
    with pytest.raises(SourceError, match="lacks the columns deaths, row_id"):
        read_feed(spark, f"{tmp_path}/bare.csv", "row_id")


def test_dataset_missing_feed_table_is_not_read_as_csv(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/other.parquet")
    with pytest.raises(SourceError, match="Cannot read case_feed"):
        read_feed(spark, str(tmp_path))


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "2k")
    large_file_lines = [str(number) * (number % 5) for number in range(2999)]
    contents = {"a.csv": ["only"], "b c.csv": large_file_lines, "d.csv": ["", "x"]}
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    expected = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(contents.values(), start=1)
        for line_no, text in enumerate(lines, start=1)
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)).drop("file_path"), expected)


def test_deliveries_support_custom_delimiter(spark, tmp_path):
    (tmp_path / "one.csv").write_text('a;"b;c"\n1,5; NA \n')
    fields_df = intake.csv_read_text(spark, str(tmp_path), delimiter=";")
    assert_same_rows(fields_df, [(1, 2, 1, "a", "1,5"), (1, 2, 2, "b;c", " NA ")])


@pytest.fixture
def deliveries(tmp_path) -> str:
    folder = tmp_path / "deliveries"
    folder.mkdir()
    (folder / "1.csv").write_text(
        f"{HEADER},Suspected\n6/1/2020,North,Alpha,5,1,1,99\n"
    )
    (folder / "2.csv").write_text(
        f'{HEADER}\n6/2/2020,North,Beta,5,1,1\n6/2/2020,"North\n'
    )
    (folder / "3.csv").write_text(f"{HEADER}\n6/3/2020,North,Gamma,12 cases,1,1\n")
    return str(folder)


def test_unparseable_records_are_quarantined_as_raw_text(spark, deliveries, tmp_path):
    intake.csv_read_typed(spark, deliveries, f"{tmp_path}/quarantine")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("file_path"),
        [
            (2, 3, '6/2/2020,"North', "malformed"),
            (3, 2, "6/3/2020,North,Gamma,12 cases,1,1", "bad_count"),
        ],
    )


def test_rejected_file_is_not_partially_loaded(spark, deliveries, tmp_path):
    intake.csv_load_or_reject(
        spark, deliveries, f"{tmp_path}/warehouse", f"{tmp_path}/rejected"
    )
    star = open_star(spark, f"{tmp_path}/warehouse")
    assert rows_of(star.locations) == [(1, "North", "Alpha")]
    assert rows_of(star.dates, "full_date") == [(date(2020, 6, 1),)]
    assert rows_of(star.facts) == [(1, 1, 5, 1, 1, 0)]
    rejected_rows = rows_of(
        spark.read.parquet(f"{tmp_path}/rejected"), "file_path", "reason"
    )
    reasons = {path.split("/")[-1]: reason for path, reason in rejected_rows}
    assert reasons == {"2.csv": "malformed", "3.csv": "bad_count"}


def test_load_status_includes_hidden_and_empty_files(spark, tmp_path):
    for name in ("a.csv", "_b.csv", ".d e.csv"):
        (tmp_path / name).write_text(f"{HEADER}\n6/1/2020,North,Alpha,5,1,1\n")
    for name in ("c.csv", "_SUCCESS"):
        (tmp_path / name).touch()
    statuses = rows_of(
        intake.csv_load_or_reject(spark, str(tmp_path)), "file_path", "status"
    )
    assert {path.split("/")[-1]: status for path, status in statuses} == {
        "a.csv": "loaded",
        "_b.csv": "loaded",
        "c.csv": "bad_header",
        ".d%20e.csv": "loaded",
    }


def test_empty_delivery_directory_loads_nothing(spark, tmp_path):
    assert intake.csv_load_or_reject(spark, str(tmp_path)).isEmpty()
