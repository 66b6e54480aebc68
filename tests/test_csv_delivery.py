"""Raw tables delivered as CSV files give the same rows as Parquet tables."""

from __future__ import annotations

import pytest

from meterwise.__main__ import main
from meterwise.schemas import RAW_BUILDINGS
from meterwise.sources.tables import csv_rows, load_buildings, read_csv_typed

FIRST = 'building_id,site_id,primary_use,square_feet,year_built,floor_count\n9007199254740993,0," a, ""b""\r\nc ",10,2008.0,\n'
SECOND = 'primary_use,floor_count,year_built,square_feet,site_id,building_id\nsite_id,3,,7,1,5\n"",,x,,,6\n'
WANT = {
    (9007199254740993, 0, ' a, "b"\r\nc ', 10, 2008, None),
    (5, 1, "site_id", 7, None, 3),
    (6, None, None, None, None, None),
}


def deliver(folder, **files: str) -> str:
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def test_each_file_has_its_own_column_order(spark, tmp_path):
    rows = read_csv_typed(spark, deliver(tmp_path / "buildings", a=FIRST, b=SECOND), RAW_BUILDINGS).collect()
    assert len(rows) == 3 and set(map(tuple, rows)) == WANT


def test_files_are_split_unless_a_field_holds_a_line_break(spark, tmp_path):
    long = "building_id,site_id,primary_use,square_feet,year_built,floor_count\n" + "".join(f'{i},1,"a, ""b""",{i},,\n' for i in range(5000))
    folder = deliver(tmp_path / "buildings", long=long)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert csv_rows(spark, folder).rdd.getNumPartitions() > 4
        (tmp_path / "buildings" / "broken.csv").write_bytes(FIRST.encode())
        rows = csv_rows(spark, folder)
        assert rows.rdd.getNumPartitions() > 4 and rows.count() == 5003
        got = read_csv_typed(spark, folder, RAW_BUILDINGS)
        assert sorted(got.where("primary_use = 'a, \"b\"'").select("square_feet").toPandas()["square_feet"]) == list(range(5000))
        assert [tuple(r) for r in got.where("building_id > 5000").collect()] == [r for r in WANT if r[0] > 5000]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_file_without_header_is_an_error(spark, tmp_path):
    folder = deliver(tmp_path / "buildings", a=FIRST, b="1,2,x,4,5,6\n")
    with pytest.raises(Exception, match="no header in"):
        read_csv_typed(spark, folder, RAW_BUILDINGS).collect()


def test_imported_tables_are_read_by_the_loaders(spark, tmp_path):
    deliver(tmp_path / "csv" / "buildings", a=FIRST, b=SECOND)
    main(["import-csv", str(tmp_path / "csv"), str(tmp_path / "tables"), "--tables", "buildings"])
    assert set(map(tuple, load_buildings(spark, str(tmp_path / "tables")).collect())) == WANT
