"""Feed parsing, checks, snapshots and loads on lines built here.

All names, values and paths below are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F
from marea.operators.feeds import classify_lines, parse_lines
from marea.sources.snapshots import read_snapshot
from marea.plans.feeds import export_snapshots

LINE_SCHEMA = ("file_path string, line_no int, received_at timestamp_ntz, header string, "
               "anno string, regione string, valore string")
T0 = datetime.datetime(2024, 1, 1, 8, 0)
LABOUR_HEADERS = [
    "Variazione percentuale unità di lavoro della pesca",
    "Variazione percentuale unitŕ di lavoro della pesca",
    "Variazione percentuale unit� di lavoro della pesca",
]
PROD = "Produttività in migliaia di euro"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _territory(spark):
    rows = [(1, "Porto Xa", "Levante", "T1"), (2, "Capo d'Erba", "Ponente", "T2"), (3, "Porto Xa", "Ponente", "T3")]
    return spark.createDataFrame(rows, "id long, nome string, area_geografica string, codice string")


def test_three_spellings_of_a_header_map_to_one_measure(spark):
    rows = [(f"landing/occupazione/f{i}.csv", 2, T0, h, "2001", "Porto Xa", "1.5") for i, h in enumerate(LABOUR_HEADERS)]
    parsed = parse_lines(_lines(spark, rows)).select("indicator", "snapshot_column").distinct().collect()
    assert [(r.indicator, r.snapshot_column) for r in parsed] == [("occupazione", "Valore_lavoro")]


@pytest.mark.parametrize("text,value,missing,bad", [
    (None, None, True, False), ("", None, True, False), ("NA", None, True, False), ("n.d.", None, True, False),
    ("NaN", None, True, False), ("nan", None, False, True), ("12,5", None, False, True), ("0", 0.0, False, False),
    ("-3.25", -3.25, False, False), ("5.", 5.0, False, False), ("1.2.3", None, False, True), (" 4", None, False, True),
])
def test_value_tokens(spark, text, value, missing, bad):
    row = parse_lines(_lines(spark, [("f", 2, T0, PROD, "2001", "Porto Xa", text)])).first()
    assert (row.value, row.missing, row.bad_value) == (value, missing, bad)


@pytest.mark.parametrize("text,year", [(" 2015 ", 2015), ("2015", 2015), ("", None), (None, None), ("15", None), ("2O15", None)])
def test_year_text(spark, text, year):
    assert parse_lines(_lines(spark, [("f", 2, T0, PROD, text, "x", "1")])).first().year == year


def test_first_failing_check_is_the_reason(spark):
    rows = [
        ("f", 2, T0, "Unknown header", "", "nobody", "x"),
        ("f", 3, T0, PROD, "", "nobody", "x"),
        ("f", 4, T0, PROD, "2001", "PORTO XA", "x"),
        ("f", 5, T0, PROD, "2001", "Porto Xa", "12,5"),
        ("f", 6, T0, PROD, "2001", "Porto Xa", "12.5"),
        ("f", 7, T0, PROD, "2001", None, "1"),
    ]
    out = classify_lines(_lines(spark, rows), _territory(spark)).orderBy("line_no").collect()
    assert [r.reason for r in out] == ["bad_header", "bad_year", "unknown_region", "bad_value", None, "unknown_region"]
    assert out[4].regione_id == 1  # a name held by two ids resolves to the lower one


def test_snapshot_round_trip_keeps_text(spark, scratch):
    awkward = ["Capo d'Erba", 'Porto "Xa"', "Riva, Alta", "  Spazi  ", "Città", None]
    rows = [(f"landing/produttivita/b{i}.csv", 2, T0 + datetime.timedelta(minutes=i), PROD, " 2001 ", name, v)
            for i, (name, v) in enumerate(zip(awkward, ["1.5", "NA", "", "2", "n.d.", "3"]))]
    paths = export_snapshots(parse_lines(_lines(spark, rows)), scratch)
    back = read_snapshot(spark, paths["produttivita"], ["Anno", "Regione", "Valore_produttivita"]).orderBy("seq").collect()
    assert [r.Regione for r in back] == awkward
    assert [r.Valore_produttivita for r in back] == ["1.5", None, None, "2", None, "3"]
    assert [r.Anno for r in back] == [" 2001 "] * 6
    assert [r.seq for r in back] == list(range(1, 7))


def _load_rows(spark, n=6):
    return [(f"landing/produttivita/b{i // 3}.csv", 2 + i % 3, T0 + datetime.timedelta(days=i // 3), PROD,
             str(2000 + i), "Porto Xa", str(i)) for i in range(n)]
