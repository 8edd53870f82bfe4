"""Customers registered under several keys, found by birthdate and nearly equal names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.components import connected_components
from starlens.session import written

PLACEHOLDER_BIRTHDATE = "1900-01-01"


def clean_name(name: str) -> Column:
    """A name in lower case, without white space of any kind at its ends."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+\z", ""))


def shortened(names: Column) -> Column:
    """All given texts, and each with any one of its characters left out."""
    def without_one(name: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.concat(
            F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(names, F.flatten(F.transform(names, without_one))))


def same_person(customers: DataFrame, max_edits: int = 1) -> DataFrame:
    """One row per customer key, with the least key of the same person and the number of that person's keys.

    Keys are linked if a row of each has the same birthdate, and their names differ by at most ``max_edits``
    characters inserted, deleted or replaced. Two such names become equal once the right ``max_edits``
    characters or fewer are left out of each. So each name is joined by its birthdate and its shortened forms,
    and only names that share one are compared, not all people born on a day. Equal names are compared once.
    Birthdates that are a placeholder or lie after the row's creation count as unknown; rows without key, name
    or birthdate link nothing.
    """
    first, last = clean_name("first_name"), clean_name("last_name")
    known = ((F.col("birthdate") != F.lit(PLACEHOLDER_BIRTHDATE).cast("date"))
             & ~F.coalesce(F.col("birthdate") > F.col("create_date"), F.lit(False)))
    rows = (customers.where(known & F.col("customer_key").isNotNull() & (first != "") & (last != ""))
            .select("customer_key", "birthdate", F.concat_ws(" ", first, last).alias("name")).distinct())
    equal = rows.join(rows.groupBy("birthdate", "name").agg(F.min("customer_key").alias("least")), ["birthdate", "name"])
    equal = written(equal, "names")
    forms = F.array("name")
    for _ in range(max_edits):
        forms = shortened(forms)
    short = equal.where("customer_key = least").select("birthdate", "least", "name", F.explode(forms).alias("form"))
    left, right = short.alias("l"), short.alias("r")
    near = (left.join(right, (F.col("l.birthdate") == F.col("r.birthdate")) & (F.col("l.form") == F.col("r.form"))
                      & (F.col("l.name") < F.col("r.name")))
            .where(F.levenshtein("l.name", "r.name") <= max_edits)
            .select(F.col("l.least").alias("a"), F.col("r.least").alias("b")))
    links = equal.select(F.col("customer_key").alias("a"), F.col("least").alias("b")).unionByName(near)
    persons = connected_components(links).withColumnsRenamed({"node": "customer_key", "component": "person_key"})
    keys = customers.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
    found = keys.join(persons, "customer_key", "left").select(
        "customer_key", F.coalesce("person_key", "customer_key").alias("person_key"))
    sizes = found.groupBy("person_key").agg(F.count(F.lit(1)).alias("total_keys"))
    return found.join(sizes, "person_key").select("customer_key", "person_key", "total_keys")
