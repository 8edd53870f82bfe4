"""Loads from landed lines, checked against a plain Python reading of the same lines.

The reading by hand below splits each line character by character, so it
shares no code or regular expression with the Spark parser it checks.
"""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from conftest import sample_folder
from starlens.sources.warehouse import Warehouse

RANGES = {"bigint": (-2 ** 63, 2 ** 63 - 1), "int": (-2 ** 31, 2 ** 31 - 1), "smallint": (-2 ** 15, 2 ** 15 - 1)}


def split_fields(text: str):
    """Fields of a comma-separated line as (quoted, text) pairs, or None when the line does not split."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append((True, "".join(buf)))
            i = j
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append((False, text[i:j]))
            i = j
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1


def convert(value, dtype: str, bounds=None):
    if value is None or dtype == "string":
        return True, value
    if dtype in RANGES:
        if not re.fullmatch(r"-?[0-9]+", value):
            return False, None
        number = int(value)
        low, high = bounds or RANGES[dtype]
        return (low <= number <= high and RANGES[dtype][0] <= number <= RANGES[dtype][1]), number
    if dtype == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False, None
        try:
            return True, date.fromisoformat(value)
        except ValueError:
            return False, None
    raise TypeError(dtype)


def read_line(line: str, schema, bounds=None):
    """(reason, typed values) of one data line, by hand."""
    bounds = bounds or {}
    text = line[:-1] if line.endswith("\r") else line
    fields = split_fields(text)
    if fields is None or len(fields) != len(schema.fields):
        return "field_count", None
    values = []
    for (quoted, raw), f in zip(fields, schema.fields):
        value = raw if quoted or raw != "" else None
        ok, typed = convert(value, f.dataType.simpleString(), bounds.get(f.name))
        if not ok:
            return "bad_value", None
        values.append(typed)
    return None, tuple(values)


def expected_load(landed_rows, feed, schema, bounds=None, all_deliveries=False):
    rows = [r for r in landed_rows if r["feed"] == feed]
    first = {}
    for r in rows:
        first[r["file_name"]] = min(first.get(r["file_name"], r["landed_at"]), r["landed_at"])
    good, bad = Counter(), Counter()
    for r in rows:
        if not all_deliveries and r["landed_at"] != first[r["file_name"]]:
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or text == "":
            continue
        reason, values = read_line(r["line"], schema, bounds)
        if reason is None:
            good[values] += 1
        else:
            bad[(r["file_name"], r["landed_at"], r["line_no"], reason)] += 1
    return good, bad


@pytest.fixture(scope="module")
def landed_rows():
    return pq.read_table(f"{sample_folder('sf0.01')}/landed_lines.parquet").to_pylist()


# Lines made up for the test: quoting, empty fields, bad numbers and dates, cut-short lines.
ODD_LINES = [
    'SO1,1,2,2024-01-31,,2024-02-12,10,1,10',
    'SO2,1,2,2024-01-31,,2024-02-12,10,1,10\r',
    '"SO,3",1,2,2024-02-29,,,"5",2,3',
    '"SO ""4""",-1,2,,,,,0,',
    'SO5,1,2,2024/01/31,,,10,1,10',
    'SO6,N/A,2,2024-01-31,,,10,1,10',
    'SO7,1,2,2023-02-29,,,10,1,10',
    'SO8,1,2,2024-01-31,,,10,256,10',
    'SO9,1,2,2024-01-31,,,10,1',
    'SO10,1,2,2024-01-31,,,10,1,10,',
    '"SO11,1,2,2024-01-31,,,10,1,10',
    'SO12,99999999999999999999,2,2024-01-31,,,10,1,10',
    'SO13,1,2,2024-01-31,,,2147483648,1,10',
    'SO14,+1,2,2024-01-31,,,10,1,10',
    'S"O15,1,2,2024-01-31,,,10,1,10',
    ',,,,,,,,',
]


def test_failed_publication_keeps_previous_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = wh.begin()
    first.write("a", spark.range(3))
    first.write("b", spark.range(5))
    first.commit()
    broken = wh.begin()
    broken.write("a", spark.range(100))
    # The run stops here, before its commit: readers still see the first publication.
    assert wh.table("a").count() == 3 and wh.table("b").count() == 5
    again = wh.begin()
    again.write("a", spark.range(7))
    again.commit()
    snap = wh.snapshot()
    assert snap["a"].count() == 7 and snap["b"].count() == 5


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_overlapping_publications_both_count(spark, scratch, order):
    wh = Warehouse(spark, scratch)
    runs = [wh.begin(), wh.begin()]
    for i, run in enumerate(runs):
        run.write(f"table_{i}", spark.range(i + 1))
    for i in order:
        runs[i].commit()
    assert {name: df.count() for name, df in wh.snapshot().items()} == {"table_0": 1, "table_1": 2}


def test_overlapping_publications_lose_no_table(spark, scratch, monkeypatch):
    """Two runs that see the same newest commit both keep their tables, whichever record lands first."""
    wh = Warehouse(spark, scratch)
    runs = [wh.begin() for _ in range(3)]
    for i, run in enumerate(runs):
        run.write(f"own_{i}", spark.range(i + 1))
        run.write("common", spark.range(10 * i))
    monkeypatch.setattr(Warehouse, "latest_version", lambda self: None)
    for run in sorted(runs, key=lambda r: r.run, reverse=True):
        run.commit()
    tables = wh.snapshot()
    assert [tables[f"own_{i}"].count() for i in range(3)] == [1, 2, 3]
    winner = max(range(3), key=lambda i: runs[i].run)
    assert tables["common"].count() == 10 * winner
