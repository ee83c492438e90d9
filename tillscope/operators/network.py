"""The co-purchase graph, in which products are linked by the baskets that they share."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.operators.baskets import build_baskets
from tillscope.plans.communities import find_communities
from tillscope.plans.cooccurrence import TILE_ITEMS, count_pairs
from tillscope.plans.graphs import symmetrize_edges, relabel_nodes
from tillscope.plans.lineage import materialize, staged
from tillscope.plans.linear import solve_symmetric


def _build_basket_graph(checks: DataFrame, large: int) -> tuple[DataFrame, DataFrame]:
    """Return edges from baskets of up to ``large`` products, and all multi-product baskets' items.

    An edge's weight is the number of baskets within that limit that contain both of its products.
    """
    size = F.col("size")
    baskets = materialize(
        build_baskets(checks).withColumn("size", F.size("items")).filter(size > 1)
    )
    pairs = count_pairs(baskets.filter(size <= large)).toDF(
        "source", "target", "weight"
    )
    basket_items = baskets.select(
        "transaction_id", size, F.explode("items").alias("sku_id")
    )
    return materialize(symmetrize_edges(pairs)), basket_items


def _partner_counts(edges: DataFrame, large_basket_items: DataFrame) -> DataFrame:
    """Count each product's distinct neighbors across explicit edges and large baskets.

    Neighbors are encoded as bitmaps of 64-bit words, so a large basket's items are joined to those
    words rather than to individual products.
    """

    def build_bitmaps(df: DataFrame, key_col: str, product_col: str) -> DataFrame:
        bit_mask = F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(product_col, F.lit(64)).cast("int"),
        )
        word_index = F.shiftright(product_col, 6).alias("word")
        return df.groupBy(key_col, word_index).agg(F.bit_or(bit_mask).alias("bits"))

    edge_bitmaps = build_bitmaps(edges, "source", "target").withColumnRenamed(
        "source", "sku_id"
    )
    basket_bitmaps = large_basket_items.join(
        build_bitmaps(large_basket_items, "transaction_id", "sku_id"), "transaction_id"
    )
    includes_self = F.max(F.col("transaction_id").isNotNull().cast("int"))
    return (
        edge_bitmaps.unionByName(basket_bitmaps, allowMissingColumns=True)
        .groupBy("sku_id", "word")
        .agg(
            F.bit_count(F.bit_or("bits")).alias("partners"),
            includes_self.alias("own_bit"),
        )
        .groupBy("sku_id")
        .agg((F.sum("partners") - F.max("own_bit")).alias("partners"))
    )


def copurchase_rank(
    checks: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    large: int = TILE_ITEMS,
) -> DataFrame:
    """Compute each product's weighted PageRank, to a relative ``tolerance``, and neighbor count.

    The receipts are read once; the solver runs on the product graph, bounded by the catalogue size.
    The graph is undirected, so the linear system is symmetric in ``score / strength``, and a few
    conjugate gradient steps replace a hundred power iterations. A basket with more than ``large``
    products is never expanded into pairs: its items' values are summed and joined back to each.
    """
    size = F.col("size")
    edges, basket_items = _build_basket_graph(checks, large)
    large_basket_items = basket_items.filter(size > large).drop("size")
    has_large_baskets = not large_basket_items.isEmpty()

    def compute_contributions(values: DataFrame) -> DataFrame:
        contribs = edges.join(
            values.withColumnRenamed("sku_id", "source"), "source"
        ).select(
            F.col("target").alias("sku_id"),
            (F.col("weight") * F.col("value")).alias("value"),
        )
        if has_large_baskets:
            sums = (
                large_basket_items.join(values, "sku_id")
                .groupBy("transaction_id")
                .sum("value")
            )
            basket_contribs = large_basket_items.join(
                sums.toDF("transaction_id", "value"), "transaction_id"
            )
            contribs = contribs.unionByName(basket_contribs.drop("transaction_id"))
        return contribs.withColumn("value", damping * F.col("value"))

    # A large basket's sum includes each item's own contribution, which the diagonal term cancels.
    equations = materialize(
        basket_items.groupBy("sku_id").agg(
            F.sum(size - 1).alias("strength"),
            (F.sum(size - 1) + damping * F.count_if(size > large)).alias("diagonal"),
        )
    )
    reset_prob = (1 - damping) / max(equations.count(), 1)
    return (
        solve_symmetric(equations, "sku_id", compute_contributions, tolerance)
        .join(_partner_counts(edges, large_basket_items), "sku_id")
        .select(
            "sku_id",
            "partners",
            (reset_prob * F.col("strength") * F.col("x")).alias("score"),
        )
    )


def sku_communities(
    checks: DataFrame, resolution: float = 1.0, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Detect communities of products that co-occur more often than their popularity would predict.

    Returns one row per product that was ever bought with another. ``community_id`` is the lowest
    product id in the community. ``attachment`` is the share of the product's edge weight within its
    community, and ``lift`` is that share divided by the share expected by chance. Every basket
    counts once for each of its product pairs; ``tile_items`` only sets the size above which a
    basket is split across tasks.
    """
    with staged(build_baskets(checks)) as baskets:
        pairs = count_pairs(baskets, tile_items).toDF("source", "target", "weight")
        graph = materialize(symmetrize_edges(pairs))
    labels = find_communities(graph, resolution)

    internal_weight = F.sum(
        F.when(F.col("target") == F.col("label"), F.col("weight")).otherwise(0)
    )
    community_window = Window.partitionBy("label")
    expected_share = (
        F.sum("strength").over(community_window) / graph.agg(F.sum("weight")).head()[0]
    )
    return (
        relabel_nodes(graph, "target", labels)
        .join(labels.withColumnRenamed("node", "source"), "source")
        .groupBy("source", "label")
        .agg(
            F.sum("weight").alias("strength"),
            (internal_weight / F.sum("weight")).alias("attachment"),
        )
        .select(
            F.col("source").alias("sku_id"),
            F.min("source").over(community_window).alias("community_id"),
            F.count("*").over(community_window).alias("community_size"),
            "attachment",
            (F.col("attachment") / expected_share).alias("lift"),
        )
    )
