"""Product recommendations from a Markov chain over each customer's sequence of first purchases.

Two products are linked when a customer first bought them consecutively, so the model needs one link
per purchase rather than every pair of a customer's products. A product's score for a customer is its
share of all first purchases plus the highest transition probability from any product they have bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, scalar_aggregate
from tillhouse.operators.ordered import Ordering, previous, running_count
from tillhouse.operators.partitions import repartition_by_row_count
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folder, materialize

# Pseudocount added to each origin's transition total. It shrinks the probabilities for products with little history.
PRIOR_TRANSITIONS = 10
# Links are grouped into pages of this size, so the join handles far fewer rows than the exploded result.
LINKS_PER_PAGE = 16


def recommend(sales: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` highest-scoring products that each customer has not bought, with `slot` and `score`.

    `sales` has `customer_id`, `product_id`, `sale_date` and `sale_id`. The ranking is exact for the full
    model. For a customer with n products, the first n + `top_k` entries of any ranked list include `top_k`
    unpurchased products, so every list is truncated to that depth, including a best-seller's links.
    """
    first_sale = F.min(F.struct("sale_date", "sale_id")).alias("first")
    purchase_keys = ["customer_id", "product_id"]
    with Folder.temporary(sales.sparkSession) as temp_dir:
        purchases = materialize(
            sales.groupBy(*purchase_keys)
            .agg(first_sale)
            .select(*purchase_keys, "first.*"),
            temp_dir,
        )
        purchase_sequences, popularity = run_concurrently(
            sales.sparkSession,
            lambda: materialize(_sequence_purchases(purchases), temp_dir),
            lambda: materialize(_compute_popularity(purchases), temp_dir),
        )
        links = materialize(
            _rank_product_links(purchase_sequences, popularity, temp_dir), temp_dir
        )
        depths = purchase_sequences.groupBy("customer_id").agg(
            (F.count("*") + top_k).alias("depth")
        )
        link_counts = links.groupBy("origin").agg(F.count("*").alias("length"))

        origins = skew_join(
            purchase_sequences.selectExpr("customer_id", "product_id AS origin"),
            depths,
            ["customer_id"],
        )
        lookups = skew_join(origins, link_counts, ["origin"], "inner").withColumn(
            "depth", F.least("depth", "length")
        )
        lookups = materialize(lookups.drop("length"), temp_dir)
        candidate_count = (
            lookups.select("depth")
            .union(depths.selectExpr("2 * depth"))
            .agg(F.sum("depth"))
            .first()[0]
        )

        best_sellers = depths.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), "depth"))
        ).join(popularity, "rank")
        raw_candidates = (
            _get_top_linked_products(lookups, links)
            .union(best_sellers.select(*purchase_keys, "share"))
            .withColumn("is_owned", F.lit(False))
            .unionByName(
                purchase_sequences.selectExpr(*purchase_keys, "true AS is_owned"),
                allowMissingColumns=True,
            )
        )
        candidates = (
            repartition_by_row_count(
                raw_candidates, candidate_count or 0, *purchase_keys
            )
            .groupBy(*purchase_keys)
            .agg(
                F.round(F.max("score"), 12).alias("score"),
                F.bool_or("is_owned").alias("is_owned"),
            )
            .filter("NOT is_owned")
        )
        slot = F.row_number().over(
            Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
        )
        ranked = candidates.select(
            "customer_id", slot.alias("slot"), "product_id", "score"
        )
        return materialize(ranked.filter(F.col("slot") <= top_k))


def _get_top_linked_products(lookups: DataFrame, links: DataFrame) -> DataFrame:
    """Return the `product_id` and `score` of the top `depth` links for each `customer_id` and `origin`."""
    page = F.expr(f"(rank - 1) div {LINKS_PER_PAGE} AS page")
    pages = links.groupBy("origin", page).agg(
        F.collect_list(F.struct("rank", "product_id", "score")).alias("links")
    )
    return (
        lookups.selectExpr(
            "*", f"explode(sequence(0, (depth - 1) div {LINKS_PER_PAGE})) AS page"
        )
        .join(pages.hint("merge"), ["origin", "page"])
        .select("customer_id", "depth", F.inline("links"))
        .filter("rank <= depth")
        .select("customer_id", "product_id", "score")
    )


def _sequence_purchases(purchases: DataFrame) -> DataFrame:
    """Add the sequence `number` and the previous product (`before`) to each customer's first purchases."""
    ordering = Ordering(purchases, ["customer_id"], ["sale_date", "sale_id"])
    return ordering.scan(number=running_count(), before=previous("product_id")).drop(
        "sale_date", "sale_id"
    )


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's `share` of all purchases and its 1-based popularity `rank`."""
    buyer_counts = purchases.groupBy("product_id").agg(
        (-F.count("*")).alias("minus_buyers")
    )
    ranked = Ordering(buyer_counts, [], ["minus_buyers", "product_id"]).scan(
        rank=running_count()
    )
    share = -F.col("minus_buyers") / scalar_aggregate(purchases, F.count("*"))
    return ranked.select("product_id", "rank", share.alias("share"))


def _rank_product_links(
    purchase_sequences: DataFrame, popularity: DataFrame, temp_dir: str
) -> DataFrame:
    """Compute the `score` of each link from `origin` to `product_id`, and its `rank` within that origin.

    Transitions count in both directions. The first between two products is discounted as insufficient evidence.
    """
    transitions = purchase_sequences.select(
        F.col("before").alias("origin"), "product_id"
    ).filter("origin != product_id")
    counts = (
        transitions.union(transitions.select("product_id", "origin"))
        .groupBy("origin", "product_id")
        .count()
    )
    totals = counts.groupBy("origin").agg(F.sum("count").alias("steps"))
    probability = ((F.col("count") - 1) / (F.col("steps") + PRIOR_TRANSITIONS)).alias(
        "chance"
    )
    links = skew_join(counts, totals, ["origin"]).select(
        "origin", "product_id", probability
    )
    scored = links.filter("chance > 0").join(popularity, "product_id")
    scored = materialize(
        scored.selectExpr("origin", "product_id", "-(chance + share) AS minus_score"),
        temp_dir,
    )
    ranked = Ordering(scored, ["origin"], ["minus_score", "product_id"]).scan(
        rank=running_count()
    )
    return ranked.selectExpr("origin", "product_id", "rank", "-minus_score AS score")
