"""Station list parsing, name lookups, trend repair and map bands."""

from pyspark.sql import functions as F

from climarc.operators import maps, series
from climarc.operators import stations as st


def station_line(sid, lat, lon, name, elev="  41.0", gsn="   ", wmo="58300"):
    return f"{sid:<11} {lat:>8} {lon:>9} {elev:>6}    {name:<30} {gsn}     {wmo}"


def station_lines(spark, lines, file="stations.txt"):
    rows = [(file, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no int, line string")


def test_station_list_load(spark):
    # Station names are made up for the test.
    lines = [
        station_line("XQW00000001", "31.4170", "117.2830", "QARVEN CENTRAL OBSERVATORY", gsn="GSN") + "\r",
        station_line("XQM00000002", "35.4770", "109.0550", "SALFENAN'S HILL"),
        station_line("XQM00000002", "35.4770", "109.0550", "SALFENAN'S HILL"),  # identical repeat
        station_line("XQM00000003", "28.8840", "89.1560", "DUNQIN/TOWN ÁÉÖÜ"),
        station_line("XQM00000004", "30.0000", "90.0000", "FIRST NAME"),
        station_line("XQM00000004", "30.5000", "90.0000", "FIRST NAME"),  # conflict
        station_line("XQM00000005", "95.0000", "90.0000", "TOO FAR NORTH"),  # bad latitude
        "",
        "XQM00000006  36.1240   76.8210  114.4    XANLORCOR",  # short last line
    ]
    stations, quarantine = st.load_stations(station_lines(spark, lines))
    got = {r["station_id"]: (r["latitude"], r["longitude"], r["name"]) for r in stations.collect()}
    assert got == {
        "XQW00000001": (31.417, 117.283, "QARVEN CENTRAL OBSERVATORY"),
        "XQM00000002": (35.477, 109.055, "SALFENAN'S HILL"),
        "XQM00000003": (28.884, 89.156, "DUNQIN/TOWN ÁÉÖÜ"),
        "XQM00000006": (36.124, 76.821, "XANLORCOR"),
    }
    q = quarantine.collect()
    assert sorted(r["line_no"] for r in q) == [5, 6, 7]
    conflicts = st.station_list_conflicts(station_lines(spark, lines)).collect()
    assert [tuple(r) for r in conflicts] == [("XQM00000004", 2, 2)]


def test_name_lookup_and_duplicate_names(spark):
    s = spark.createDataFrame(
        [("A1", 1.0, 2.0, "JINGHE"), ("A2", 3.0, 4.0, "JINGHE"), ("A3", 5.0, 6.0, "Jinghe"), ("A4", 7.0, 8.0, "SOLO")],
        "station_id string, latitude double, longitude double, name string",
    )
    lookup = {r["name"]: (r["station_id"], r["longitude"], r["latitude"]) for r in st.station_name_lookup(s).collect()}
    assert lookup == {"JINGHE": ("A2", 4.0, 3.0), "Jinghe": ("A3", 6.0, 5.0), "SOLO": ("A4", 8.0, 7.0)}
    dup = [tuple(r) for r in st.duplicate_station_names(s).collect()]
    assert dup == [("JINGHE", 2, ["A1", "A2"])]


def _gap_fill(spark, values):
    df = spark.createDataFrame([(2000 + i, float(v) if v is not None else None) for i, v in enumerate(values)], "year int, tmax double")
    masked = df.select("year", series.mask_out_of_range(F.col("tmax")).alias("tmax"))
    return [r["tmax"] for r in series.interpolate_gaps(masked, "tmax").orderBy("year").collect()]


def test_trend_repair(spark):
    assert _gap_fill(spark, [40, 99, 42, 99, 44]) == [40, 41, 42, 43, 44]
    assert _gap_fill(spark, [99, 40, 99, 99, 60, -60, 99]) == [None, 40, None, None, 60, -60, None]


def test_precipitation_and_temperature_bands(spark):
    sy = spark.createDataFrame(
        [("S1", 2018, 0.8, 0.0, -4.1, 1.4), ("S2", 2018, 0.9, 0.0, -4.0, 3.2), ("S3", 2018, 8.7, 0.0, 0.0, 8.8), ("S4", 2018, None, None, 31.9, None), ("S5", 2018, None, None, 32.0, None)],
        "station_id string, year int, prcp double, tmax double, tavg double, tmin double",
    )
    stations = spark.createDataFrame(
        [(s, 1.0, 2.0, "N" + s) for s in ("S1", "S2", "S3", "S4", "S5")], "station_id string, latitude double, longitude double, name string"
    )
    pm = {r["station_id"]: (r["annual_mm"], r["band"], r["band_label"]) for r in maps.precipitation_map(sy, stations, 2018).collect()}
    # 0.8 * 365 = 292, 0.9 * 365 = 328.5 → 328, 8.7 * 365 = 3175.5 → 3175
    assert pm == {"S1": (292, 1, "0-300"), "S2": (328, 2, "300-600"), "S3": (3175, 6, "2400-3200")}
    tm = {r["station_id"]: r["band"] for r in maps.temperature_maps(sy, stations, 2018).where("metric = 'tavg'").collect()}
    assert tm == {"S1": 0, "S2": 1, "S3": 2, "S4": 9, "S5": 10}
    counts = [tuple(r) for r in maps.band_counts(maps.precipitation_map(sy, stations, 2018)).orderBy("band").collect()]
    assert [c[2] for c in counts] == [1, 1, 0, 0, 0, 1, 0] and len(counts) == 7


def test_annualized_precipitation_is_exact(spark):
    df = spark.createDataFrame([(1.4,), (1.5,), (2.3,)], "prcp double")
    out = df.select(series.annualize_precipitation(F.col("prcp"), True).alias("t"), series.annualize_precipitation(F.col("prcp"), False).alias("f")).collect()
    assert [(r["t"], r["f"]) for r in out] == [(511, 511.0), (547, 547.5), (839, 839.5)]
