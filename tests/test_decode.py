"""Decoding, quarantine and the station-year / national statistics on
hand-built lines."""

from pyspark.sql import functions as F

from climarc.functions import records as rec
from climarc.operators import decode
from climarc.plans import archive, climate
from tests.conftest import lines_df, record

A, B = "XQM00054511", "XQM00058362"


def golden_lines():
    """Fourteen records of 2018 worked by hand (values in tenths)."""
    return [
        record(A, 2018, 1, "TMAX", {1: 12, 2: 55, 4: 31}),
        record(A, 2018, 7, "TMAX", {1: 351, 2: 389}),
        record(A, 2018, 1, "TMIN", {1: -152, 2: -98}),
        record(A, 2018, 7, "TMIN", {1: 221, 2: 240}),
        record(A, 2018, 1, "TAVG", {1: -40, 2: -30, 3: -21}),
        record(A, 2018, 7, "TAVG", {1: 280}),
        record(A, 2018, 1, "PRCP", {1: 0, 2: 0, 3: 10}),
        record(A, 2018, 2, "PRCP", {}),
        record(A, 2018, 7, "PRCP", {1: 0, 2: 50}),
        record(A, 2018, 1, "SNWD", {1: 20, 2: 40}),
        record(B, 2018, 7, "TMAX", {1: 372}),
        record(B, 2018, 1, "TMIN", {1: -61}),
        record(B, 2018, 7, "TAVG", {1: 170, 2: 172}),
        record(B, 2018, 7, "PRCP", {1: 30, 2: 34}),
    ]


def test_golden_station_year(spark):
    rows = archive.station_year_all_lines(lines_df(spark, golden_lines())).orderBy("station_id").collect()
    assert [tuple(r) for r in rows] == [
        (A, 2018, 38.9, -15.2, 12.5, 1.4, 3.0),
        (B, 2018, 37.2, -6.1, 17.1, 3.2, None),
    ]


def test_golden_national_year(spark):
    from climarc.operators.aggregate import national_from_station_year

    sy = archive.station_year_all_lines(lines_df(spark, golden_lines()))
    (row,) = national_from_station_year(sy).collect()
    assert tuple(row) == (2018, 38.9, -15.2, 14.8, 2.3, 3.0)


def test_rounding_is_half_even_at_each_level(spark):
    # Station means 0.3 and 0.4 → national 0.4 (0.35 rounds to even);
    # 0.2 and 0.3 → 0.2.
    from climarc.operators.aggregate import national_from_station_year

    for (a, b), expected in [((3, 4), 0.4), ((2, 3), 0.2)]:
        lines = [record("XQM00000001", 2000, 1, "PRCP", {1: a}), record("XQM00000002", 2000, 1, "PRCP", {1: b})]
        sy = archive.station_year_all_lines(lines_df(spark, lines))
        assert national_from_station_year(sy).first()["prcp"] == expected


def test_repeated_record_counts_in_flagship_but_not_latest(spark):
    lines = [
        record(A, 2000, 1, "TAVG", {1: 100}),
        record(A, 2000, 1, "TAVG", {1: 100}),
        record(A, 2000, 2, "TAVG", {1: 400}),
    ]
    df = lines_df(spark, lines)
    assert archive.station_year_all_lines(df).first()["tavg"] == 20.0
    assert archive.station_year_latest(df).first()["tavg"] == 25.0


def test_odd_lines_and_flags(spark):
    good = record(A, 2001, 2, "PRCP", {1: 100, 2: 200, 30: 5}, {1: "  0", 2: " X0"})
    lines = [
        good + "\r",  # carriage return is not part of the record
        "",
        "    ",
        "<html>junk</html>",
        "XQM0005451120011399PRCP    1",  # month 13
        "XQM 0054511200101TMAX   12",  # space in the id
        record(A, 2001, 3, "TMAX", {1: 5})[:40],  # cut short mid-slot
        record(A, 2001, 4, "WT01", {1: 1}),  # an extra element
    ]
    df = lines_df(spark, lines)
    recs = {(r["month"], r["element"]): r for r in decode.decode_records(df).collect()}
    assert set(recs) == {(2, "PRCP"), (3, "TMAX"), (4, "WT01")}
    feb = recs[(2, "PRCP")]
    assert feb["readings"][:3] == [100, 200, None] and feb["readings"][29] == 5
    assert feb["sflags"][0] == "0" and feb["qflags"][1] == "X" and feb["mflags"][0] is None
    mar = recs[(3, "TMAX")]
    assert mar["readings"][0] == 5 and mar["readings"][1] is None and len(mar["readings"]) == 31
    bad = decode.quarantine_bad_lines(df).collect()
    assert sorted(r["line_no"] for r in bad) == [4, 5, 6]
    assert all(r["reason"] for r in bad)
    # records + quarantined + blank = all lines
    assert len(recs) + len(bad) + 2 == len(lines)
    (row,) = archive.station_year_all_lines(df).collect()
    # Digit source flags are flags, not digits of the value: the month's mean
    # is (100 + 200 + 5) / 3 = 101.7 tenths, i.e. 10.2 mm/day once rounded.
    assert row["prcp"] == 10.2 and row["tmax"] == 0.5


def test_station_year_without_readings_keeps_its_row(spark):
    df = lines_df(spark, [record(A, 1999, 1, "TMAX", {}), record(A, 1999, 1, "SNOW", {1: 3})])
    rows = archive.station_year_all_lines(df).collect()
    assert [tuple(r) for r in rows] == [(A, 1999, None, None, None, None, None)]


def test_latest_delivery_wins(spark):
    old = lines_df(spark, [record(A, 2000, 1, "TMAX", {1: 100})], batch_id=1, modified_at="2020-01-01 00:00:00")
    new = lines_df(spark, [record(A, 2000, 1, "TMAX", {1: 120})], batch_id=2, modified_at="2021-01-01 00:00:00")
    # A late batch with an older modification time does not win.
    late = lines_df(spark, [record(A, 2000, 1, "TMAX", {1: 90})], batch_id=3, modified_at="2019-01-01 00:00:00")
    df = old.unionByName(new).unionByName(late)
    assert archive.station_year_latest(df).first()["tmax"] == 12.0
    assert archive.station_year_all_lines(df).first()["tmax"] == 12.0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/dly_lines.parquet")
    a = archive.station_year_all_lines(lines).collect()
    b = archive.station_year_all_lines(lines.repartition(7, F.rand(3))).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_only_whole_numbers_are_readings(spark):
    line = record(A, 2001, 5, "TMAX", {1: 12, 2: 34, 3: 56, 4: 78})
    # Made-up damage: a control character and a decimal in two values, and a control character as a flag.
    line = line.replace("   12   ", "  12\r   ").replace("   34   ", "  3.4   ").replace("   56   ", "   56\t  ")
    (row,) = decode.decode_records(lines_df(spark, [line])).collect()
    assert row["readings"][:5] == [None, None, 56, 78, None] and row["mflags"][:3] == [None, None, "\t"]


def test_readings_of_odd_lines_equal_those_of_single_slots(spark):
    # Made-up damage: decimals, control characters, blanks, signs, wide letters and lines that end early.
    header = f"{A}201801TMAX"
    slots = ["   12   ", "-9999 G7", " 1.5 6  ", "\t  12   ", "     ABC", "  +7   S", " 9 9    ", "12345-99", "  é12   ", "  -99   "]
    bodies = [header + "".join(slots)[:n] for n in range(0, 81)] + [header + "".join(slots * 4), header + "\n" * 248]
    lines = spark.createDataFrame([(b,) for b in bodies], "body string")
    single = F.transform(rec.day_slots(F.col("body")), rec.reading)
    rows = lines.select("body", rec.readings_array(F.col("body")).alias("all"), single.alias("single")).collect()
    assert all(r["all"] == r["single"] and len(r["all"]) == 31 for r in rows)
    whole = next(r["all"] for r in rows if r.body == bodies[80])
    assert whole[:10] == [12, None, None, None, None, 7, None, 12345, None, -99]


def test_compaction_moves_values_not_readings(spark):
    plan = archive.latest_values(lines_df(spark, golden_lines()))._jdf.queryExecution().optimizedPlan().toString()
    (compaction,) = [line for line in plan.splitlines() if "Aggregate" in line]
    assert "m10" in compaction and "readings" not in compaction


def test_calendar_is_worked_out_once_a_record(spark):
    plan = climate.current_daily(lines_df(spark, golden_lines()))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("make_date")


def test_lines_summarised_in_batches_agree_with_their_readings(spark):
    usual = record("XQM00000001", 2000, 1, "TMAX", {1: 100, 2: -250, 3: 0, 31: 99999}, {2: "a 6"})
    slots = ["   - ", "  -5 ", "  +12", "1 2  ", "  1.5", "     ", "-9999", "--123", "12-34", "\u0661\u0662345", " 7\t  ", "-1234"]
    odd = [usual[:21] + slot + usual[26:] for slot in slots]  # made-up values of the first day
    lines = [usual, usual + "  ", usual[:100], usual[:21], usual[:28] + "\u00e9" + usual[29:], record("XQM00000001", 2000, 1, "TMIN", {}), *odd]
    body = F.col("body")
    df = spark.createDataFrame([(n, line) for n, line in enumerate(lines)], "id int, body string").repartition(1)
    slowly = rec.reading_summary(rec.readings_array(body))
    rows = df.select("id", rec.line_summary(body).alias("s"), F.struct(*[v.alias(k) for k, v in slowly.items()]).alias("slowly"), rec._plain_summary(body.cast("binary")).isNotNull().alias("batch"))
    found = {r.id: r for r in rows.collect()}
    assert all(r.s == r.slowly for r in found.values())
    assert tuple(found[0].s) == (4, 99849, 99999, -250)
    # Most lines must not take the slower way.
    assert [n for n, r in found.items() if r.batch] == [0, 1, 5, 12, 17]
