import zipfile
from datetime import datetime

import pytest

from serprank.sources import logs, tables


def lines(rows):
    """Comma-separated text of a labelled log; fields not given are empty."""
    names = logs.LABELLED_SCHEMA.names
    return "\n".join([",".join(names), *(",".join(str(r.get(c, "")) for c in names) for r in rows)])


def test_csv_import_reads_all_forms_of_missing_values(spark, tmp_path):
    rows = [
        {"srch_id": 1, "date_time": "2026-03-29T02:30:00", "comp1_rate": "NULL", "comp1_rate_percent_diff": "NULL", "price_usd": "1.0E-5", "prop_starrating": 0},
        {"srch_id": 2, "date_time": "2026-03-29 02:30:00", "comp1_rate": -1, "orig_destination_distance": "NaN", "price_usd": "0.1", "prop_id": 2**40},
        {"srch_id": 2, "date_time": "2026-03-29 02:30:00", "comp1_rate": -1, "orig_destination_distance": "NaN", "price_usd": "0.1", "prop_id": 2**40},
    ]
    (tmp_path / "log.csv").write_text(lines(rows))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # At 02:30 that night, clocks in Berlin go from 2 to 3.
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = sorted(logs.import_csv(spark, str(tmp_path / "log.csv"), str(tmp_path / "table")).collect(), key=lambda r: r.srch_id)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.date_time for r in got] == [datetime(2026, 3, 29, 2, 30)] * 3
    assert (got[0].comp1_rate, got[0].comp1_rate_percent_diff, got[0].price_usd, got[0].prop_starrating, got[0].site_id) == (None, None, 1e-5, 0, None)
    assert got[1] == got[2] and (got[1].comp1_rate, got[1].orig_destination_distance, got[1].price_usd, got[1].prop_id) == (-1, None, 0.1, 2**40)


def test_csv_import_stops_at_a_field_of_another_type(spark, tmp_path):
    (tmp_path / "log.csv").write_text(lines([{"srch_id": "one"}]))
    with pytest.raises(Exception, match="(?i)malformed|parse|NumberFormat"):
        logs.import_csv(spark, str(tmp_path / "log.csv"), str(tmp_path / "table")).count()


def test_zipped_tables_come_back_typed(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, lines in (("a", ["0,9007199254740993,1.5,True,x", "1,,NaN,False,"]), ("b", ["0,3.0,0,,\"y, z\""])):
        with zipfile.ZipFile(tmp_path / "in" / f"{name}.zip", "w") as out:
            out.writestr("table.csv", "\n".join([",id,v,flag,word", *lines]))
    schema = logs.T.StructType.fromDDL("id long, v double, flag boolean, word string")
    got = tables.import_zipped_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"), schema)
    assert sorted(map(tuple, got.collect()), key=str) == [(3, 0.0, None, "y, z"), (9007199254740993, 1.5, True, "x"), (None, None, False, None)]
