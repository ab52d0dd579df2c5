"""Upload quarantine against Python's csv module, on made-up lines."""

import csv
import io
import os
import re

import pytest

from tabreg.sources import uploads
from tabreg.sources.tables import LISTING_CSV_SCHEMA

HEADER = "model,year,price,transmission,mileage,fuelType,engineSize"
# Made-up lines, good and damaged.
LINES = [
    "Keshix,2019,12450,Manual,30100,Petrol,1.6\r",
    "Keshix,2019.0,12450,Manual,30100,Petrol,1.6",
    '"Keshix, ""GT"", Sport",2020,£12450,Automatic,n/a,Diesel,2',
    ",,,,,,",
    "",
    "\r",
    "Yalomi,2021,15000,Semi-Auto,12000,Hybrid",
    "Yalomi,2021,15000,Semi-Auto,12000,Hybrid,1.5,",
    "Yalomi,99999999999,-15000,Semi-Auto,+12000,Hybrid,2f",
    "Yalomi,2021, 15000,Semi-Auto,12000,Hybrid,1e1",
    "Yalomi,2021,15000,Semi-Auto,12000,Hybrid,NaN",
    '"Quorix",2018,"8000",Manual,60000,Diesel,.5',
    "Yalomi,2021,15000,Semi-Auto,12000,Hybrid",
    f'"{"long, text " * 5000}",2018,8000,Manual,60000,Diesel,1',
    "é ü,2018,8000,Manual,60000,Diesel,0",
]


def faults(line):
    fields = next(csv.reader(io.StringIO(line)))
    bad = []
    for value, f in zip(fields, LISTING_CSV_SCHEMA):
        kind = f.dataType.simpleString()
        whole = re.fullmatch("-?[0-9]+", value) and abs(int(value)) < 2**31
        real = re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", value)
        if value and not {"string": True, "int": whole, "float": real}[kind]:
            bad.append(f.name)
    return len(fields), bad


@pytest.fixture
def loaded(spark, tmp_path):
    os.mkdir(tmp_path / "in")
    for name, lines in {"a.csv": LINES, "b.csv": LINES[:3], "only_header.csv": []}.items():
        (tmp_path / "in" / name).write_bytes("\n".join([HEADER, *lines]).encode() + b"\n")
    uploads.load_uploads(spark, str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "quarantine"))
    return spark.read.parquet(str(tmp_path / "table")), spark.read.parquet(str(tmp_path / "quarantine"))


def test_every_line_is_loaded_or_quarantined_with_its_faults(loaded):
    table, quarantine = loaded
    want = {i: (line.rstrip("\r"), *faults(line.rstrip("\r"))) for i, line in enumerate(LINES, 2) if line.rstrip("\r")}
    faulty = {i: w for i, w in want.items() if w[1] != 7 or w[2]}
    found = {r["line_no"]: (r["line"], r["n_fields"], r["bad_columns"]) for r in quarantine.where("source_path like '%/a.csv'").collect()}
    assert found == faulty and len(faulty) == 8
    rows = {r["line_no"]: r for r in table.where("source_path like '%/a.csv'").collect()}
    assert set(rows) == set(want) - set(faulty)
    for i, r in rows.items():  # nothing but empty fields became NULL
        fields = next(csv.reader(io.StringIO(want[i][0])))
        assert [r[f.name] is None for f in LISTING_CSV_SCHEMA] == [v == "" for v in fields]
    assert (rows[13]["price"], rows[13]["engineSize"]) == (8000, 0.5)


def test_counts_per_file(loaded):
    counts = {os.path.basename(r["source_path"]): (r["loaded"], r["quarantined"]) for r in uploads.upload_counts(*loaded).collect()}
    assert counts == {"a.csv": (5, 8), "b.csv": (1, 2)}
