import os

import pytest
from pyspark.sql import functions as F

from climarc.plans import charts
from climarc.plans.files import results_from_station_files
from climarc.sources import text
from tests.conftest import lines_df, record

STATION = f"{'XQM00000001':<12}{'45.0000':>8}{'7.0000':>10}{'10.0':>7}    {'SAINT-RÉMY':<30}\n"


@pytest.mark.parametrize("split", ["128m", "40"])
def test_lines_keep_their_numbers_and_carriage_returns(spark, tmp_path, split):
    """Also where a file is read in many splits."""
    folder = tmp_path / "batch_id=3"
    folder.mkdir()
    lines = ["first\r", "", "é" * 60, "\r", *[f"line {i}" for i in range(200)], "last"]
    (folder / "a.dly").write_bytes("\n".join(lines).encode())
    (folder / "b.dly").write_bytes(b"only\n\n")
    (folder / "empty.dly").write_bytes(b"")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = text.scan_daily_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r.file, r.line_no, r.line, r.batch_id) for r in got} == {("a.dly", i + 1, x, 3) for i, x in enumerate(lines)} | {("b.dly", 1, "only", 3), ("b.dly", 2, "", 3)}


def test_files_are_written_line_by_line(spark, tmp_path):
    rows = [(f"batch_id={b}/{f}.dly", i, x) for b in (1, 2) for f in "ab" for i, x in enumerate(["x\r", "", f"{b}{f}"])] + [("c.dly", 0, "z"), ("c.dly", 1, "")]
    table = spark.createDataFrame(rows, "path string, n int, line string")
    assert text.write_text_files(table, str(tmp_path / "out"), ["n"], end_last_line=False) == 5
    assert (tmp_path / "out/batch_id=2/a.dly").read_bytes() == b"x\r\n\n2a"
    assert (tmp_path / "out/c.dly").read_bytes() == b"z\n\n"


def test_jobs_start_from_text_files(spark, tmp_path, store):
    (tmp_path / "daily/batch_id=1").mkdir(parents=True)
    (tmp_path / "lists").mkdir()
    lines = [record("XQM00000001", 2018, m, "TMAX", {1: 100 + m}) for m in (1, 2)]
    (tmp_path / "daily/batch_id=1/XQM00000001.dly").write_text("\r\n".join(lines))
    (tmp_path / "lists/stations.txt").write_text(STATION, encoding="utf-8")
    rows = results_from_station_files(spark, f"{tmp_path}/daily", f"{tmp_path}/lists", store).collect()
    assert [(r.station_id, r.name, r.year, r.tmax, r.tmin) for r in rows] == [("XQM00000001", "SAINT-RÉMY", 2018, 10.2, None)]
    assert store.read("national_year").first().tmax == 10.2


def test_maps_follow_a_changed_station_list(spark, tmp_path, store):
    lines = lines_df(spark, [record("XQM00000001", 2018, 1, "PRCP", {1: 20}), record("XQM00000001", 2017, 1, "PRCP", {1: 9})])
    for number, rows in enumerate(([STATION], [STATION, STATION.replace("00001", "00002")])):
        folder = str(tmp_path / f"in{number}")
        lines.write.parquet(os.path.join(folder, "dly_lines.parquet"))
        spark.createDataFrame([("s", i, x.rstrip("\n")) for i, x in enumerate(rows)], "file string, line_no int, line string").write.parquet(os.path.join(folder, "station_lines.parquet"))
        assert charts.precipitation_map(spark, folder, store=store).count() == 1
        assert charts.precipitation_map(spark, folder, year=2017, store=store).count() == 1
    assert not store.exists("stations")
