"""Reading landed raw files; the file contents are made up for the test."""

from __future__ import annotations

import os
import tempfile

from contrail.sources.raw_files import FLIGHT_CSV_FIELDS, scan_airports_dat, scan_flight_csv


def _write(path, header, rows):
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_flight_csv_binds_by_header_and_numbers_rows(spark):
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    fields = FLIGHT_CSV_FIELDS
    reordered = fields[::-1]
    _write(
        os.path.join(folder, "ontime_a.csv"),
        fields,
        [[f'"{i}-{n}"' if n != "OriginCityName" else '"Chicago, IL ""O\'Hare"""' for n in fields] for i in range(3)],
    )
    _write(os.path.join(folder, "ontime_b.csv"), reordered, [[f"b{i}-{n}" for n in reordered] for i in range(2)])
    _write(os.path.join(folder, "AIRPORT_list.csv"), ["Origin"], [["ORD"]])
    rows = scan_flight_csv(spark, folder).collect()
    got = {(r.file_name, r.row_number): r for r in rows}
    assert set(got) == {("ontime_a.csv", 0), ("ontime_a.csv", 1), ("ontime_a.csv", 2), ("ontime_b.csv", 0), ("ontime_b.csv", 1)}
    assert got[("ontime_a.csv", 1)].FlightDate == "1-FlightDate"
    assert got[("ontime_a.csv", 2)].OriginCityName == 'Chicago, IL "O\'Hare"'
    assert got[("ontime_b.csv", 1)].Dest == "b1-Dest"
    assert got[("ontime_b.csv", 0)].LateAircraftDelay == "b0-LateAircraftDelay"


def test_flight_csv_row_numbers_hold_across_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    n = 20000
    _write(os.path.join(folder, "big.csv"), FLIGHT_CSV_FIELDS, [[str(i)] + ["x"] * (len(FLIGHT_CSV_FIELDS) - 1) for i in range(n)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        df = scan_flight_csv(spark, folder)
        assert df.rdd.getNumPartitions() >= 1
        rows = df.select("row_number", "FlightDate").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == n
    assert all(int(r.FlightDate) == r.row_number for r in rows)


def test_blank_lines_and_wide_headers_do_not_shift_rows(spark):
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    header = [f'"Other{i}"' for i in range(90)] + ['"Dest"', '"FlightDate"']
    for name, n in {"one.csv": 3000, "two.csv": 700}.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(",".join(header) + "\r\n\r\n")
            for i in range(n):
                f.write(",".join(["x"] * 90 + [name, str(i)]) + "\r\n" + "  \r\n" * (i % 7 == 0))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        rows = scan_flight_csv(spark, folder, ["FlightDate", "Dest", "Origin"]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 3700
    assert all(int(r.FlightDate) == r.row_number and r.Dest == r.file_name and r.Origin is None for r in rows)


def test_airports_dat_reads_missing_markers_as_null(spark):
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    path = os.path.join(folder, "airports.dat")
    with open(path, "w") as f:
        f.write('1,"Alpha ""Intl""","Town, X","Land","ABC","KABC","1.5","\\N","10","-5","A","","airport","User"\n')
        f.write('2,"Beta","\\N","Land","\\N","","2.5","3.5","812.5","1","E","Etc/UTC","airport","User"\n')
    rows = {r.id: r for r in scan_airports_dat(spark, path).collect()}
    assert rows["1"].airport_name == 'Alpha "Intl"'
    assert rows["1"].city == "Town, X"
    assert rows["1"].longitude is None and rows["1"].timezone is None
    assert rows["2"].city is None and rows["2"].airport_code is None and rows["2"].icao is None
    assert rows["2"].altitude == "812.5"
