"""Delivered files, from text on storage to stored facts. Names and values are made up for the tests."""

import datetime
from marea.sources.feed_files import read_feed_files

HEADER = "Variazione percentuale unit{} di lavoro della pesca"


def _deliver(folder):
    for number, letter in enumerate("àŕ�"):
        path = folder / "landing" / "occupazione" / f"a+b {number}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f'Anno;Regione;{HEADER.format(letter)}\n200{number};Porto Xa;1.5\n 2001 ;"Capo; ""d\'Erba""\nNord";NA\n;;\n',
                        encoding="utf-8")


def test_files_become_lines(spark, tmp_path):
    _deliver(tmp_path)
    landed = datetime.datetime(2024, 3, 31, 2, 30)
    arrivals = spark.createDataFrame([("landing/occupazione/a+b 1.csv", landed)], "file_path string, received_at timestamp_ntz")
    rows = read_feed_files(spark, str(tmp_path), arrivals).orderBy("file_path", "line_no").collect()
    assert [(r.file_path[-5], r.line_no) for r in rows] == [(n, i) for n in "012" for i in (2, 3, 4)]
    assert {r.file_path for r in rows} == {f"landing/occupazione/a+b {n}.csv" for n in range(3)}
    assert [tuple(r)[4:] for r in rows[:3]] == [
        ("2000", "Porto Xa", "1.5"), (" 2001 ", 'Capo; "d\'Erba"\nNord', "NA"), (None, None, None)]
    assert [r.header for r in rows[::3]] == [HEADER.format(c) for c in "àŕ�"]
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    assert rows[3].received_at == landed and abs(rows[0].received_at - now) < datetime.timedelta(hours=1)
