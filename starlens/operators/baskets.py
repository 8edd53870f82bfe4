"""Market-basket analysis: products bought together in one order.

A basket is the set of distinct products of one order. Pair counting follows
the a-priori rule: a pair can only reach ``min_orders`` baskets if both of its
products do, so baskets are first cut down to frequent products (a bounded set,
since products come from the catalogue) before pairs are formed inside each
basket. Larger sets use Spark's parallel FP-growth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.parts import in_parts
from starlens.session import written

PAIRS = 1 << 23  # pairs of products that a task counts at once


def places_of(batch: pa.RecordBatch, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The products of each basket as places in ``keys``, all in one array, and where each basket begins."""
    products = batch.column("products")
    starts = products.offsets.to_numpy().astype(np.int64)
    order = np.argsort(keys)
    return order[np.searchsorted(keys, products.flatten().to_numpy(), sorter=order)], starts - starts[0]


def count_pairs(baskets: DataFrame, keys: np.ndarray) -> DataFrame:
    """How many baskets (column products) hold each product, given by its place in ``keys``, together with others.

    A row covers one product in thousands of baskets, so even one that everybody buys has few rows.
    """
    bits = len(keys).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, starts = places_of(batch, keys)
            sizes = np.repeat(np.diff(starts), np.diff(starts))
            first = np.repeat(starts[:-1], np.diff(starts))
            ends = np.cumsum(sizes)
            at = 0
            while at < len(places):
                to = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + PAIRS, side="right")))
                size = sizes[at:to]
                steps = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                pairs = np.repeat(places[at:to] << bits, size) | places[np.repeat(first[at:to], size) + steps]
                pairs.sort()
                fresh = np.flatnonzero(np.diff(pairs, prepend=-1))
                common = np.diff(fresh, append=len(pairs))
                product, other = pairs[fresh] >> bits, pairs[fresh] & (1 << bits) - 1
                cuts = np.flatnonzero(np.diff(product, prepend=-1))
                offsets = pa.array(np.append(cuts, len(product)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(product[cuts], pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(other, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(common, pa.int32()))], ["product", "others", "common"])
                at = to

    return baskets.mapInArrow(count, "product int, others array<int>, common array<int>")


def basket_items(sales: DataFrame) -> DataFrame:
    """Distinct (order_number, product_key) pairs with both present."""
    return (sales.where(F.col("order_number").isNotNull() & F.col("product_key").isNotNull())
            .select("order_number", "product_key").distinct())


def order_count(sales: DataFrame):
    """Number of orders (distinct non-NULL order numbers) as a scalar subquery column."""
    return sales.agg(F.count_distinct("order_number")).scalar()


def lift(together: str, a: str, b: str, orders: Column) -> Column:
    """How many times more often two products meet than by chance; in doubles, since products of counts overflow."""
    return F.col(together).cast("double") / F.col(a) * (orders / F.col(b))


def product_pairs(sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of products in at least ``min_orders`` baskets, with support, confidence and lift."""
    items = basket_items(sales)
    counts = items.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    frequent = counts.where(F.col("orders") >= min_orders)
    kept = items.join(frequent.select("product_key"), "product_key", "left_semi")
    baskets = kept.groupBy("order_number").agg(F.collect_set("product_key").alias("items"))
    pairs = F.flatten(F.transform("items", lambda a: F.transform(
        F.filter("items", lambda b: b > a), lambda b: F.struct(a.alias("product_key_a"), b.alias("product_key_b")))))
    together = (baskets.select(F.inline(pairs))
                .groupBy("product_key_a", "product_key_b").agg(F.count(F.lit(1)).alias("orders_together"))
                .where(F.col("orders_together") >= min_orders))
    n = order_count(sales)
    fa = frequent.select(F.col("product_key").alias("product_key_a"), F.col("orders").alias("orders_a"))
    fb = frequent.select(F.col("product_key").alias("product_key_b"), F.col("orders").alias("orders_b"))
    return (together.join(fa, "product_key_a").join(fb, "product_key_b")
            .select("product_key_a", "product_key_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") / n).alias("support"),
                    (F.col("orders_together") / F.col("orders_a")).alias("confidence_a_b"),
                    lift("orders_together", "orders_a", "orders_b", n).alias("lift")))


def held(baskets: DataFrame, products: list[int], least: int) -> DataFrame:
    """What baskets hold of some products, where that is ``least`` products or more."""
    return baskets.select(F.filter("items", lambda item: item.isin(products)).alias("items")).where(F.size("items") >= least)


def frequent_sets(sales: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every product set found in at least ``min_support`` of all baskets, of any size.

    Baskets are grouped once per order (a basket holds at most the catalogue's distinct
    products); orders whose lines carry no product count as empty baskets. Single products
    and pairs are counted first. In a larger set, each product is in two frequent pairs
    at least, so FP-growth mines only what baskets hold of such products.
    """
    baskets = written(in_parts(sales.where(F.col("order_number").isNotNull()).select("order_number", "product_key"), "order_number")
                      .groupBy("order_number").agg(F.collect_set("product_key").alias("items")).select("items"), "baskets")
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame(
            [], "products array<bigint>, set_size int, orders bigint, support double")
    least = F.lit(min_support) * n
    single = written(baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
                     .where(F.col("freq") >= least), "frequent-products")
    frequent = [row.item for row in single.collect()]  # at most the mean basket's size / min_support
    sets = single.select(F.array("item").alias("items"), "freq")
    if frequent:
        keys = np.array(frequent, np.int64)
        shared = written(held(baskets, frequent, 2), "shared-baskets")
        pairs = written(count_pairs(shared.select(F.col("items").alias("products")), keys)
                        .select("product", F.inline(F.arrays_zip("others", "common"))).where("product < others")
                        .groupBy("product", "others").agg(F.sum("common").alias("freq")).where(F.col("freq") >= least)
                        .select(F.array(*[F.get(F.lit(keys), F.col(c)) for c in ("product", "others")]).alias("items"), "freq"),
                        "frequent-pairs")
        linked = [row.item for row in pairs.select(F.explode("items").alias("item")).groupBy("item").count().where("count > 1").collect()]
        larger = written(held(shared, linked, 3), "larger-baskets")
        # Mine slightly below the threshold, then apply it exactly to the counts.
        support = min_support * (1 - 1e-9) * n / max(larger.count(), 1)
        sets = sets.unionByName(pairs)
        if support <= 1:
            model = FPGrowth(itemsCol="items", minSupport=max(support, 0.0), minConfidence=1.0).fit(larger)
            sets = sets.unionByName(model.freqItemsets.where(F.size("items") > 2))
    return (sets.where(F.col("freq") >= least)
            .select(F.array_sort("items").cast("array<bigint>").alias("products"),
                    F.size("items").alias("set_size"),
                    F.col("freq").cast("long").alias("orders"),
                    (F.col("freq") / F.lit(n)).alias("support")))


def association_rules(sales: DataFrame, min_support: float = 0.001, min_confidence: float = 0.1) -> DataFrame:
    """Rules "who buys these products also buys those", of any size, from the frequent sets.

    Each frequent set is split in every way into antecedent and consequent. Both parts are frequent
    themselves, so their own counts are looked up among the sets. Work grows with the number of frequent
    sets, not with the orders.
    """
    sets = written(frequent_sets(sales, min_support), "frequent-sets")
    both = sets.where("set_size > 1").select("products", "orders", "support", F.explode(F.sequence(
        F.lit(1).cast("long"), (F.pow(F.lit(2), "set_size") - 2).cast("long"))).alias("part"))

    def members(bit: int) -> Column:
        return F.filter("products", lambda product, i: F.getbit("part", i) == bit)

    split = both.select(members(1).alias("antecedent"), members(0).alias("consequent"), "orders", "support")
    before = sets.select(F.col("products").alias("antecedent"), F.col("orders").alias("antecedent_orders"))
    after = sets.select(F.col("products").alias("consequent"), F.col("support").alias("consequent_support"))
    confidence = F.col("orders") / F.col("antecedent_orders")
    return (split.join(before, "antecedent").join(after, "consequent").where(confidence >= min_confidence)
            .select("antecedent", "consequent", "orders", "support", confidence.alias("confidence"),
                    (confidence / F.col("consequent_support")).alias("lift")))
