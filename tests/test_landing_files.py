"""Landing files written here (made-up trips) through reading, validation and classification."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random
import tempfile
import threading
from decimal import Decimal

import pytest

from tripgrid.operators import ingest
from tripgrid.plans import landing as jobs
from tripgrid.schemas import RAW_SCHEMA
from tripgrid.sources.landing import list_landing, read_lines

GOOD_HEADER = "region,origin_coord,destination_coord,datetime,datasource"

# Made-up file contents for the tests.
FILES = {
    "a/clean.csv": "\n".join(
        [
            GOOD_HEADER,
            "Prague,POINT (14.42 50.08),POINT (14.5 50.1),2018-05-07 08:30:00,cheap_mobile",
            '"Port ""Alder""","POINT (1 2)","POINT (3 4)",2018-05-07 09:00:00,"a,b"',
            "",
            '"two\nlines",POINT(1 2),POINT (1 2) z,2018-05-07T10:00:00+02:00,x,extra',
            "short",
            "Turin,POINT (.5 5.),POINT (1.2.3 4),2018-05-07 11:00:00,y",
            "  ,POINT (1 2),POINT (1 2),2018-05-07 11:00:00,y",
            "Turin,POINT (1 99.999999995),POINT (1 2),2018-05-07 11:00:00,y",
            "Turin,POINT (1 2),POINT (1 2),2018-02-30 00:00:00,y",
            "Turin,POINT (1.000000005 -1.000000005),POINT (200 95),2018-05-07 12:00:00,y",
        ]
    )
    + "\n",
    "a/reordered.csv": "vehicle_class,datasource,destination_coord,region,datetime,origin_coord\n"
    "car,src,POINT (3 4),Hamburg,2018-05-08 00:00:00,POINT (1 2)\n",
    "a/bom.csv": "\ufeff" + GOOD_HEADER + "\nHamburg,POINT (1 2),POINT (3 4),2018-05-08 00:00:00,src\n",
    "a/header_only.csv": GOOD_HEADER + "\n",
    "a/empty.csv": "",
    "a/capital.csv": "Region,origin_coord,destination_coord,datetime,datasource\nX,POINT (1 2),POINT (1 2),2018-05-08 00:00:00,s\n",
    "a/bad_sample.csv": GOOD_HEADER + "\nX,POINT (1 2),POINT (1 2),2018-05-08 00:00:00,s\nX,point (1 2),POINT (1 2),2018-05-08 00:00:00,s\n",
}


@pytest.fixture(scope="module")
def landing(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    for rel, text in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    files = spark.createDataFrame([(i, p) for i, p in enumerate(sorted(FILES))], "file_id long, file_path string")
    return root, files


def test_headers(spark, landing):
    got = {r.file_path: list(r.missing_columns) for r in jobs.validate_headers(spark, *landing).collect()}
    assert got["a/clean.csv"] == [] and got["a/reordered.csv"] == [] and got["a/bom.csv"] == []
    assert got["a/header_only.csv"] == []
    assert got["a/empty.csv"] == ["region", "origin_coord", "destination_coord", "datetime", "datasource"]
    assert got["a/capital.csv"] == ["region"]


def test_records_bound_by_name(spark, landing):
    rows = {(r.file_path, r.record_no): r for r in jobs.read_trips_csv(spark, *landing).collect()}
    assert rows[("a/clean.csv", 2)].region == 'Port "Alder"' and rows[("a/clean.csv", 2)].datasource == "a,b"
    assert rows[("a/clean.csv", 3)].region == "two\nlines"
    assert rows[("a/clean.csv", 4)].region == "short" and rows[("a/clean.csv", 4)].origin_coord is None
    assert rows[("a/reordered.csv", 1)].region == "Hamburg" and rows[("a/reordered.csv", 1)].origin_coord == "POINT (1 2)"
    assert rows[("a/bom.csv", 1)].region == "Hamburg"
    assert max(n for p, n in rows if p == "a/clean.csv") == 9
    assert not any(p == "a/header_only.csv" for p, _ in rows)


def test_point_sample(spark, landing):
    got = {r.file_path: (r.valid, r.first_bad_record, r.bad_column)
           for r in jobs.validate_point_sample(spark, *landing).collect()}
    assert got["a/clean.csv"] == (True, None, None)
    assert got["a/bad_sample.csv"] == (False, 3, "origin_coord")
    assert got["a/header_only.csv"] == (True, None, None)
    assert "a/capital.csv" not in got


def test_reasons_types_and_counts(spark, landing):
    scan = jobs.scan_landing(spark, *landing)
    classified = {(r.file_path, r.record_no): r for r in scan.classified().collect()}
    reason = {k[1]: v.reject_reason for k, v in classified.items() if k[0] == "a/clean.csv"}
    assert reason == {1: None, 2: None, 3: None, 4: "bad_point", 5: "bad_point", 6: "missing_field",
                      7: "overflow", 8: "bad_datetime", 9: None}
    offset = classified[("a/clean.csv", 3)]
    assert offset.trip_datetime == dt.datetime(2018, 5, 7, 8, 0)
    rounded = classified[("a/clean.csv", 9)]
    assert (rounded.origin_lon, rounded.origin_lat) == (Decimal("1.00000001"), Decimal("-1.00000001"))
    assert (rounded.destination_lon, rounded.destination_lat) == (Decimal("200.00000000"), Decimal("95.00000000"))
    metrics = {r.file_path: (r.rows_received, r.rows_loaded, r.rows_rejected)
               for r in jobs.load_metrics(spark, *landing).collect()}
    assert metrics["a/clean.csv"] == (9, 4, 5)
    assert metrics["a/header_only.csv"] == (0, 0, 0)
    assert "a/bad_sample.csv" not in metrics


def test_missing_file_is_an_error(spark, landing):
    root, _ = landing
    missing = spark.createDataFrame([(0, "a/nowhere.csv")], "file_id long, file_path string")
    with pytest.raises(FileNotFoundError):
        jobs.read_trips_csv(spark, root, missing).collect()


def test_file_names_are_taken_literally(spark):
    root = tempfile.mkdtemp(prefix="names-")
    names = ["50%.csv", "a b+c.csv", "a%20b.csv", "c1.csv", "c[1].csv", "{d,e}.csv"]
    for name in names:
        with open(os.path.join(root, name), "w", encoding="utf-8") as handle:
            handle.write(f"{GOOD_HEADER}\n{name},POINT (1 2),POINT (3 4),2018-05-07 11:00:00,y\n".replace("{d,e}", '"{d,e}"'))
    assert sorted(r.file_path for r in list_landing(spark, root).collect()) == names
    files = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "file_id long, file_path string")
    assert {r.file_path for r in jobs.validate_headers(spark, root, files).collect() if r.valid} == set(names)
    assert sorted(r.file_path for r in jobs.read_trips_csv(spark, root, files).collect()) == names


def test_classify_precedence_on_made_up_rows(spark):
    rows = [("f", 1, None, "POINT (1 2)", "POINT (1 2)", "2018-01-01 00:00:00", "s"),
            ("f", 2, "R", "POINT (1 2)", "POINT (1 2)", "bad", "s")]
    df = spark.createDataFrame(rows, "file_path string, record_no long, region string, origin_coord string, "
                                     "destination_coord string, datetime string, datasource string")
    got = [r.reject_reason for r in ingest.classify(df).orderBy("record_no").collect()]
    assert got == ["missing_field", "bad_datetime"]


@pytest.mark.parametrize("block", ["128m", "1000"])
def test_records_of_split_files_equal_a_csv_reader(spark, block):
    """Made-up cells with all kinds of quotes and line breaks, read whole and in many blocks."""
    draw = random.Random(1)
    cells = ["a", "", '"q"', '"a,b"', '"x""y"', '"l1\nl2"', '"\n\n"', '5" pipe', 'x"', "é", '"""\n"""', " ", '""', '"', '" "']
    texts = {
        f"f{n}.csv": "\n".join([GOOD_HEADER] + [",".join(draw.choices(cells, [50] * 12 + [1] * 3, k=5)) if draw.random() < 0.9 else "" for _ in range(300)])
        for n in range(5)
    }
    texts |= {"blank_first.csv": f"\n{GOOD_HEADER}\na,b,c,d,e\n", "open.csv": f'{GOOD_HEADER}\na,b,c,d,"never closed\nx,y\n\nz', "quoted_header.csv": f'"two\nlines",{GOOD_HEADER}\nx\n'}
    root = tempfile.mkdtemp(prefix="split-")
    for name, text in texts.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    files = spark.createDataFrame([(i, name) for i, name in enumerate(texts)], "file_id long, file_path string")
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        scan = jobs.scan_landing(spark, root, files)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    # Where text follows a closing quote, Spark keeps the quotes and the csv module drops them.
    found = {(r.file_path, r.record_no): [(c or "").replace('"', "") for c in r.cells] for r in scan.records.collect()}
    expected = {}
    for name, text in texts.items():
        header, *rows = csv.reader(io.StringIO(text, newline=""))
        expected |= {(name, i): [c.replace('"', "") for c in (row + [""] * 16)[:16]] for i, row in enumerate([header, *[r for r in rows if r]])}
    assert found == expected
    assert {r.file_path for r in scan.audit.where("NOT valid").collect()} == {"blank_first.csv"}


def test_only_files_changed_in_time_are_opened(spark):
    root = tempfile.mkdtemp(prefix="times-")
    for i in range(6):
        with open(os.path.join(root, f"{i}.csv"), "w", encoding="utf-8") as handle:
            handle.write(GOOD_HEADER)
        os.utime(os.path.join(root, f"{i}.csv"), (1000 * i, 1000 * i))
    files = spark.createDataFrame([("2.csv",)], "file_path string")
    when = dt.datetime.fromtimestamp(2000, tz=dt.timezone.utc)
    lines = read_lines(spark, root, files, (when, when))
    assert lines.count() == 1
    scan = lines._jdf.queryExecution().executedPlan().toString()
    assert "file_modification_time" in scan and lines.rdd.getNumPartitions() == 1


def test_duplicate_landed_files_on_made_up_lines(spark):
    from tripgrid.sources.landing import duplicate_landed_files

    t = dt.datetime(2024, 12, 1)
    files = spark.createDataFrame(
        [(1, "a.csv", t), (2, "b.csv", t + dt.timedelta(hours=1)), (3, "c.csv", t), (4, "d.csv", t),
         (5, "e.csv", t + dt.timedelta(hours=2)), (6, "f.csv", t - dt.timedelta(hours=1))],
        "file_id long, file_path string, landed_at timestamp",
    )
    lines = spark.createDataFrame(
        [(1, 1, "h"), (1, 2, "x"), (2, 1, "h"), (2, 2, "x"), (3, 1, "h"), (3, 2, "y"), (6, 1, "x"), (6, 2, "h")],
        "file_id long, line_no long, line string",
    )
    got = {(r.file_id, r.first_file_id) for r in duplicate_landed_files(files, lines).collect()}
    assert got == {(2, 1), (5, 4)}


def test_ids_are_stamped_on_stored_records(spark, landing):
    root, files = landing
    raw = spark.createDataFrame([], RAW_SCHEMA)
    stamped = jobs.stamp_lineage(spark, root, files, raw, "i", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    assert not stamped.isEmpty()
    assert all("/accepted-" in file for file in stamped.inputFiles())  # so nothing is parsed twice


def test_records_are_bound_and_stamped_without_a_shuffle(spark, landing):
    scan = jobs.scan_landing(spark, *landing)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many files
    try:
        plan = ingest.stamp_lineage(ingest.classify(scan.bound), "i", dt.datetime(2025, 1, 6), 0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
