"""What customers buy next: products taken up in succession, and suggestions from similar purchases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import as_of_date
from starlens.operators.baskets import count_pairs, places_of
from starlens.operators.segments import buyer_activity
from starlens.session import written

LINKS = 50  # strongest links kept for each product


def purchase_sequences(sales: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Products that at least ``min_support`` of all customers first bought one after another.

    Returns sequence (sets of products first bought on one day, in order of time), total_customers, support and
    confidence: the share of those who follow the sequence without its last set. A product counts on the
    first day a customer bought it, so a customer's sequence is never longer than the catalogue.
    """
    bought = buyer_activity(sales).where(F.col("product_key").isNotNull())
    first = bought.groupBy("customer_key", "product_key").agg(F.min("order_date").alias("day"))
    baskets = first.groupBy("customer_key", "day").agg(F.sort_array(F.collect_list("product_key")).alias("products"))
    sequences = written(baskets.groupBy("customer_key").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("day", "products"))), lambda b: b["products"]).alias("sequence")), "sequences")
    customers = sequences.count()
    schema = "sequence array<array<bigint>>, total_customers bigint, support double, confidence double"
    if not customers:
        return sales.sparkSession.createDataFrame([], schema)
    search = PrefixSpan(minSupport=min_support, maxPatternLength=2**31 - 1)
    found = written(search.findFrequentSequentialPatterns(sequences).select(
        F.transform("sequence", lambda products: F.sort_array(products)).alias("sequence"), F.col("freq").alias("total_customers")), "patterns")
    shorter = found.select(F.col("sequence").alias("start"), F.col("total_customers").alias("started"))
    start = F.slice("sequence", 1, F.size("sequence") - 1)
    return found.join(shorter, start == F.col("start"), "left").select(
        "sequence", "total_customers", (F.col("total_customers") / customers).alias("support"),
        (F.col("total_customers") / F.col("started")).alias("confidence"))


def product_links(baskets: DataFrame, keys: np.ndarray, buyers: np.ndarray, links: int = LINKS) -> DataFrame:
    """The ``links`` products most alike in buyers to each product, with strength (cosine, in millionths).

    Products are given by their places in ``keys``; ``buyers`` are their numbers of customers.
    """
    rank = np.argsort(np.argsort(keys))

    def strongest(product: int, common: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        common[product] = 0
        others = np.flatnonzero(common)
        cosine = common[others] / np.sqrt(buyers[product].astype(float) * buyers[others])
        strength = np.floor(cosine * 1_000_000 + 0.5).astype(np.int64)
        order = rank[others] - strength * len(keys)
        if len(order) > links:
            best = np.argpartition(order, links)[:links]
            others, strength, order = others[best], strength[best], order[best]
        order = np.argsort(order)
        return product, others[order], strength[order]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(*row) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([row[0]], pa.int32()), *(pa.array([c], pa.list_(pa.int32())) for c in row[1:])],
                                              ["product", "others", "strength"])

        current, total = None, np.zeros(len(keys), np.int64)
        for batch in batches:
            others, common = (batch.column(c).flatten().to_numpy() for c in ("others", "common"))
            starts = batch.column("others").offsets.to_numpy()
            starts = starts - starts[0]
            for product, a, b in zip(batch.column("product").to_pylist(), starts[:-1], starts[1:], strict=True):
                if product != current:
                    if current is not None:
                        yield batch_of(*strongest(current, total))
                    current, total[:] = product, 0
                total[others[a:b]] += common[a:b]
        if current is not None:
            yield batch_of(*strongest(current, total))

    return (count_pairs(baskets, keys).repartition("product").sortWithinPartitions("product")
            .mapInArrow(link, "product int, others array<int>, strength array<int>"))


def suggest_products(sales: DataFrame, products: DataFrame, as_of=None, n: int = 5, links: int = LINKS) -> DataFrame:
    """The ``n`` products each customer is likeliest to buy next, of those not bought up to ``as_of``.

    A product scores by its links to everything the customer bought. Equal scores, none included, go by the
    number of buyers, so that customers without links get what most others have. Only links between
    products and their numbers of buyers reach the driver and the tasks, and both grow with the catalogue alone.
    A customer's scores cover the linked and the most popular products, not the whole catalogue.
    """
    known = products.select("product_key").where(F.col("product_key").isNotNull()).distinct()
    baskets = written(buyer_activity(sales).where(F.col("order_date") <= as_of_date(as_of))
                      .join(known, "product_key", "left_semi").groupBy("customer_key")
                      .agg(F.collect_set("product_key").alias("products")), "baskets")
    popular = (baskets.select(F.explode("products").alias("product_key")).groupBy("product_key").count()
               .orderBy(F.desc("count"), "product_key").toArrow())
    keys, buyers = (popular[c].to_numpy() for c in ("product_key", "count"))
    near = np.zeros((len(keys), links), np.int32)
    strength = np.zeros((len(keys), links), np.int32)
    for batch in product_links(baskets, keys, buyers, links).toArrow().to_batches():
        sizes = np.diff(batch.column("others").offsets.to_numpy())
        own = np.repeat(batch.column("product").to_numpy(), sizes)
        at = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        near[own, at], strength[own, at] = (batch.column(c).flatten().to_numpy() for c in ("others", "strength"))
    shared = sales.sparkSession.sparkContext.broadcast((keys, near, strength))

    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, near, strength = shared.value
        scores, seen = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for batch in batches:
            places, starts = places_of(batch, keys)
            found = []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                own = places[a:b]
                linked = near[own].ravel().astype(np.int64)
                np.add.at(scores, linked, strength[own].ravel().astype(np.int64))
                scores[own] = -1
                # Of the most popular products, at least n are not the customer's own.
                offered = np.concatenate([linked, np.arange(min(n + len(own), len(keys)))])
                seen[offered] = np.arange(len(offered))
                offered = offered[(seen[offered] == np.arange(len(offered))) & (scores[offered] >= 0)]
                order = offered - scores[offered] * len(keys)  # the more popular of equals leads
                best = np.argpartition(order, n)[:n] if n < len(order) else np.arange(len(order))
                found.append(keys[offered[best[np.argsort(order[best])]]])
                scores[linked] = 0
                scores[own] = 0
            sizes = np.array([len(f) for f in found], dtype=np.int64)
            ranks = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("customer_key").to_numpy(), sizes)), pa.array(ranks, pa.int32()),
                 pa.array(np.concatenate([*found, np.zeros(0, np.int64)]), pa.int64())],
                ["customer_key", "product_rank", "product_key"])

    return baskets.mapInArrow(suggest, "customer_key long, product_rank int, product_key long")
