"""Customer versions against a plain replay of the changes, one after another."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter, defaultdict

from starlens.model import CUSTOMERS_SCHEMA, SALES_SCHEMA
from starlens.operators.history import customer_versions, with_versions

DAY = datetime.datetime(2025, 3, 1)


def row(key, country):
    return (key, 1, "CU1", "A", None, country, None, "n/a", None, None)


def made_up(seed):
    """A dimension with repeated keys, and changes of which many land together or alter nothing."""
    draw = random.Random(seed)
    customers = [row(draw.choice([None, *range(12)]), draw.choice(["DE", "FR", None])) for _ in range(30)]
    numbers = itertools.count(2)
    changes = [(*row(draw.randrange(15), draw.choice(["DE", "FR", None])), DAY + datetime.timedelta(
        hours=12 * draw.randrange(12)), draw.choice([next(numbers), 1]), draw.choice("ab") + str(next(numbers)))
        for _ in range(80)]
    return customers, changes


def replay(customers, changes):
    versions = [[c, None, None] for c in dict.fromkeys(customers)]
    last = {}
    for change in sorted(changes, key=lambda c: (c[10], c[11], c[12])):
        last[change[0], change[10]] = change
    for change in sorted(last.values(), key=lambda c: c[10]):
        still = [v for v in versions if v[0][0] == change[0] and v[2] is None]
        if not still or any(v[0] != change[:10] for v in still):
            for version in still:
                version[2] = change[10]
            versions.append([change[:10], change[10], None])
    return [(*values, start, end) for values, start, end in versions]


def test_versions_and_sales_equal_a_replay(spark):
    for seed in range(3):
        customers, changes = made_up(seed)
        table = customer_versions(
            spark.createDataFrame(customers, CUSTOMERS_SCHEMA), spark.createDataFrame(
                changes, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMERS_SCHEMA)
                + ", landed_at timestamp_ntz, line_no int, file_name string").repartition(3))
        versions = replay(customers, changes)
        assert Counter(map(tuple, table.collect())) == Counter(versions)

        by_key = defaultdict(list)
        for version in versions:
            by_key[version[0]].append(version)
        draw = random.Random(seed)
        sales = [(f"SO{i}", 1, draw.choice([None, 3, *range(17)]), draw.choice(
            [None, *(DAY.date() + datetime.timedelta(days=n) for n in range(-1, 8))]), None, None, 5, 1, 5)
            for i in range(200)]
        sales += sales[:5]
        want = Counter()
        for sale in sales:
            valid = [v for v in by_key[sale[2]] if sale[2] is not None and sale[3] is not None
                     and (v[10] is None or v[10] <= datetime.datetime.combine(sale[3], datetime.time()))
                     and (v[11] is None or v[11] > datetime.datetime.combine(sale[3], datetime.time()))]
            want.update([(*sale, *v[1:11]) for v in valid] or [(*sale, *[None] * 10)])
        got = with_versions(spark.createDataFrame(sales, SALES_SCHEMA), table)
        assert Counter(map(tuple, got.collect())) == want
