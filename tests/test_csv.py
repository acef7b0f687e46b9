import csv

import pytest
from pyspark.sql.functions import desc, expr, regexp_extract

from castmart.runtime.scratch import pin
from castmart.sources.csv_files import read_csv, read_export, write_csv
from castmart.sources.csv_lines import read_lines
from castmart.sources.deliveries import Delivery, infer_column_types, validate_records
from castmart.sources.releases import Release
from castmart.sources.tables import CSV_LINES
from tests import awkward
from tests.support import assert_same_rows, fetch_sql_rows


def test_lines_are_accepted_unchanged_or_rejected_with_reason(frame):
    expected_rejects = [
        (reason, line) for reason, lines in awkward.BAD_LINES.items() for line in lines
    ]
    texts = [
        awkward.HEADER,
        *awkward.GOOD_LINES,
        ',"",,,',
        *(line for _, line in expected_rejects),
    ]
    lines = frame(
        CSV_LINES.schema,
        [(line_no, 1, line_no, text) for line_no, text in enumerate(texts, start=1)],
    )
    delivery = Delivery.from_lines(lines)
    assert_same_rows(
        delivery.records.drop("line_id"), [*awkward.GOOD_LINES.values(), [None] * 5]
    )
    assert_same_rows(delivery.rejects.select("reason", "line_text"), expected_rejects)


def test_export_round_trip_is_lossless(spark, frame, tmp_path):
    edge_cases = [
        "\r",
        "\n",
        "\r\n",
        '""',
        "a\0b",
        "\N{BYTE ORDER MARK}a",
        "first",
        ",",
    ]
    rows = [(text, text) for text in [*awkward.NAMES, *edge_cases]] * 2
    df = frame("first string, second string", rows)
    for _ in range(2):
        assert write_csv(df, str(tmp_path / "out")) == len(rows)
    assert_same_rows(read_export(spark, str(tmp_path / "out"), df.schema), rows)


@pytest.mark.parametrize("size", [0, len(awkward.NAMES)])
def test_single_file_export_is_sorted_standard_csv(frame, tmp_path, size):
    rows = [(text, number) for number, text in enumerate(awkward.NAMES[:size])]
    df = pin(frame("name string, n int", reversed(rows)))
    assert write_csv(df, str(tmp_path / "out"), single_file=True, order=["n"]) == len(
        rows
    )
    (file,) = (tmp_path / "out").glob("*.csv")
    with file.open(newline="", encoding="utf-8") as text:
        header, *records = csv.reader(text, strict=True)
    assert header == ["name", "n"]
    assert records == [[text or "", str(number)] for text, number in rows]


def test_types_are_inferred_when_no_schema_is_given(spark, tmp_path):
    (tmp_path / "in.csv").write_text('name;gender;popularity\n"A;""B""";1;2.5\n')
    df = read_csv(spark, str(tmp_path / "in.csv"), sep=";")
    assert df.dtypes == [
        ("name", "string"),
        ("gender", "int"),
        ("popularity", "double"),
    ]
    assert_same_rows(df, [('A;"B"', 1, 2.5)])


def test_files_are_split_into_records_and_rejects(spark, tmp_path):
    # The last three lines are intentionally malformed.
    lines = [
        awkward.HEADER,
        '"two\nlines",1,,x,2.5',
        "Bo,male,Art,Bo,1",
        "Cy,1",
        "Di,1,,Di,NaN",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    delivery = Delivery.from_files(spark, str(tmp_path))
    assert_same_rows(delivery.records, [("two\nlines", 1, None, "x", 2.5)])
    reasons = ["bad_gender", "field_count", "bad_popularity"]
    assert_same_rows(delivery.rejects.drop("file"), zip([4, 5, 6], reasons, lines[2:]))


def test_columns_are_mapped_by_header_name(spark, tmp_path):
    reordered_header = "Original_Name,gender,known_for_department,name,popularity"
    for name, header in {
        "a": "\N{BYTE ORDER MARK}" + awkward.HEADER,
        "b": reordered_header,
    }.items():
        (tmp_path / name).write_text(f"{header}\nAda,1,Art,Adah,2\n", encoding="utf-8")
    names = Delivery.from_files(spark, str(tmp_path)).records.select(
        "name", "original_name"
    )
    assert_same_rows(names, [("Ada", "Adah"), ("Adah", "Ada")])


def test_from_files_matches_from_lines(spark, sample_dir, tmp_path):
    ordered_lines_expr = "list(coalesce(line_text, '') ORDER BY line_no)"
    sql = f"SELECT file_id, {ordered_lines_expr} FROM people_csv GROUP BY 1"
    for file_id, lines in fetch_sql_rows(sql, sample_dir):
        (tmp_path / f"{file_id}.csv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    file_delivery = Delivery.from_files(spark, str(tmp_path))
    table_delivery = Delivery.from_lines(CSV_LINES.read(spark, sample_dir))
    assert_same_rows(file_delivery.records, table_delivery.records.drop("line_id"))
    assert_same_rows(
        *(
            delivery.rejects.select("line_no", "reason")
            for delivery in (file_delivery, table_delivery)
        )
    )


def test_file_load_matches_uploads_regardless_of_input_splits(
    spark, awkward_dir, tmp_path
):
    for upload_id, _, content in awkward.csv_uploads():
        (tmp_path / f"{upload_id}.csv").write_bytes((content or "").encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    validated_df = validate_records(read_lines(session, str(tmp_path))[0]).drop(
        "line_text"
    )
    result = validated_df.withColumn(
        "file", regexp_extract("file", r"(\d+)\.csv", 1).cast("long")
    )
    assert_same_rows(result, fetch_sql_rows("SELECT * FROM csv_file_load", awkward_dir))


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="holds other files"):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_missing_sources_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="CSV source is missing"):
        read_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(FileNotFoundError, match="people_csv is missing"):
        CSV_LINES.read(spark, str(tmp_path))


@pytest.mark.parametrize("size", [0, 100_000])
def test_large_single_file_export_uses_multiple_tasks(spark, folder, tmp_path, size):
    df = spark.range(size, numPartitions=4).withColumn(
        "text", expr("sha2(string(id), 512)")
    )
    release, sc = Release(folder), spark.sparkContext
    tracker = sc.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert (
        release.add_parts("large.csv", df, single_file=True, order=[desc("id")]) == size
    )
    release.publish()
    (file,) = (tmp_path / "job" / "large.csv").glob("*.csv")
    ids = [line.split(",")[0] for line in file.read_text().splitlines()]
    assert ids == ["id", *map(str, reversed(range(size)))]
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    post_shuffle_stages = [max(job.stageIds) for job in jobs if len(job.stageIds) > 1]
    assert not size or any(
        tracker.getStageInfo(stage).numTasks > 1 for stage in post_shuffle_stages
    )


def test_empty_column_has_null_inferred_type_and_can_be_materialised(frame):
    lines = [
        (1, 1, 1, awkward.HEADER),
        (2, 1, 2, 'Ada,,Art,"",2.5'),
        (3, 2, 2, ",x,,,"),
    ]
    result = infer_column_types(pin(frame(CSV_LINES.schema, lines)))
    expected = [
        (1, "name", 1, "string", False),
        (1, "gender", 0, None, False),
        (1, "known_for_department", 1, "string", False),
        (1, "original_name", 0, None, False),
        (1, "popularity", 1, "double", False),
        (2, "name", 0, None, False),
        (2, "gender", 1, "string", True),
        (2, "known_for_department", 0, None, False),
        (2, "original_name", 0, None, False),
        (2, "popularity", 0, None, False),
    ]
    assert_same_rows(pin(result), expected)
    assert result.toArrow()["inferred_type"].null_count == 6
    assert result.filter("inferred_type IS NULL").count() == 6
