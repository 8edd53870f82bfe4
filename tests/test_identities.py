"""Customers under several keys, against comparing every pair of rows; components against a plain search."""

from __future__ import annotations

import datetime
import random

import pytest

from conftest import sample_folder
from starlens.functions.components import connected_components
from starlens.model import CUSTOMERS_SCHEMA, read_table
from starlens.operators.identities import same_person


def components(nodes, links):
    """The least node that each node is connected to."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


@pytest.mark.parametrize("links", [
    [], [(5, 5)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 50)], [(99, i) for i in range(50)],
    *([(random.Random(s).randrange(60), random.Random(s * 7 + i).randrange(60)) for i in range(45)] for s in range(2))])
def test_components(spark, links):
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    linked = [(a, b) for a, b in links if a != b]
    assert got == components({n for link in linked for n in link}, linked)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def brute_force(rows, most):
    keyed = {}
    for r in rows:
        first, last = (r["first_name"] or "").strip().lower(), (r["last_name"] or "").strip().lower()
        born = r["birthdate"]
        unknown = born is None or born == datetime.date(1900, 1, 1) or r["create_date"] is not None and born > r["create_date"]
        if r["customer_key"] is not None and first and last and not unknown:
            keyed.setdefault(born, set()).add((r["customer_key"], f"{first} {last}"))
    links = [(a, b) for own in keyed.values() for a, x in own for b, y in own if a < b and edits(x, y) <= most]
    label = components({r["customer_key"] for r in rows} - {None}, links)
    persons = list(label.values())
    return sorted((key, person, persons.count(person)) for key, person in label.items())


@pytest.mark.parametrize("most", [0, 1, 2])
def test_planted_variants(spark, most):
    """Made-up people, each under several keys with typing errors."""
    draw = random.Random(most)
    rows = []
    for person in range(40):
        name = "".join(draw.choices("abcdéß𝄞", k=draw.randrange(1, 7)))
        born = draw.choice([None, datetime.date(1900, 1, 1), *(datetime.date(1980, 1, d) for d in range(1, 5))])
        for _ in range(3):
            typed = list(name)
            typed[draw.randrange(len(typed))] = draw.choice(["", "x", "ab", typed[0].upper()])
            rows.append((draw.choice([None, *range(90)]), 1, None, "".join(typed) + draw.choice(["", " ", " \t"]),
                         draw.choice(["Li", "li ", "Lu"]), None, None, None, born,
                         draw.choice([None, datetime.date(1980, 1, 3), datetime.date(2020, 1, 1)])))
    table = spark.createDataFrame(rows + rows[:5], CUSTOMERS_SCHEMA)
    assert sorted(map(tuple, same_person(table, most).collect())) == brute_force(table.collect(), most)


def test_sample_customers(spark):
    table = read_table(spark, sample_folder("odd"), "dim_customers")
    assert sorted(map(tuple, same_person(table).collect())) == brute_force(table.collect(), 1)
