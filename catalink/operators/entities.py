"""One record per real-world product, from links between the two sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.missing import clean
from catalink.operators.conflicts import clusters_without_conflicts
from catalink.operators.graph import connected_components
from catalink.operators.labels import PAIR, truth
from catalink.session import cut_lineage

FIELDS = ("name", "description", "url")


def reviewed_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``product_id, listing_id`` links without those that reviewers rejected,
    and with those that they confirmed."""
    decided = truth(labels)
    kept = links.select(*PAIR).join(decided.where(~F.col("label")), PAIR, "left_anti")
    return kept.unionByName(decided.where("label").select(*PAIR)).dropna().distinct()


def entity_catalogue(tech: DataFrame, seller: DataFrame, links: DataFrame) -> DataFrame:
    """Connected components of products and listings, each as one catalogue record.

    Links to ids that the sources lack are ignored, and records without a link
    are entities of their own.  Each field takes the first value that is not
    missing, from listings by id and then from products by id.  Ids are below
    2**62: a product is node ``2 * id`` and a listing ``2 * id + 1``.
    """
    sides = [(tech, "product_id", ("name", "description", "url")),
             (seller, "listing_id", ("product_name", "description", "seller_website"))]
    records = None
    for odd, (rows, record_id, columns) in enumerate(sides):
        # One row per id; of several values the smallest.
        part = (
            rows.dropna(subset=[record_id]).groupBy((F.col(record_id) * 2 + odd).alias("node"))
            .agg(*[F.min(clean(c)).alias(f) for f, c in zip(FIELDS, columns)])
        )
        records = part if records is None else records.unionByName(part)
    edges = links.select((F.col("product_id") * 2).alias("src"), (F.col("listing_id") * 2 + 1).alias("dst"))
    for end in ("src", "dst"):
        edges = edges.join(records.select(F.col("node").alias(end)), end, "left_semi")
    labels = connected_components(edges)
    product = F.pmod("node", F.lit(2)) == 0
    record_id = F.shiftright("node", 1)
    order = F.struct(product.alias("product"), record_id.alias("id"))
    entities = (
        records.join(labels, "node", "left").groupBy(F.coalesce("label", "node").alias("_entity"))
        .agg(
            F.min(F.when(product, record_id)).alias("_a"), F.min(F.when(~product, record_id)).alias("_b"),
            F.count_if(product).alias("n_products"), F.count_if(~product).alias("n_listings"),
            *[F.min_by(f, F.when(F.col(f).isNotNull(), order)).alias(f) for f in FIELDS],
        )
    )
    entity_id = F.coalesce(F.concat(F.lit("a"), F.col("_a")), F.concat(F.lit("b"), F.col("_b")))
    return entities.select(entity_id.alias("entity_id"), "n_products", "n_listings", *FIELDS)


def conflict_free_entities(tech: DataFrame, seller: DataFrame, links: DataFrame, labels: DataFrame) -> DataFrame:
    """``source, record_id, entity_id, entity_size``: every record's entity.

    Entities follow the links that :func:`reviewed_links` leaves, and are split
    where they would hold a pair that reviewers rejected.  Ids are formed as in
    :func:`entity_catalogue`.
    """
    nodes = cut_lineage(
        tech.select((F.col("product_id") * 2).alias("node")).unionByName(seller.select((F.col("listing_id") * 2 + 1).alias("node")))
        .dropna().distinct()
    )

    def pairs(rows: DataFrame, *more: str) -> DataFrame:
        found = rows.select((F.col("product_id") * 2).alias("src"), (F.col("listing_id") * 2 + 1).alias("dst"), *more)
        for end in ("src", "dst"):
            found = found.join(nodes.withColumnRenamed("node", end), end, "left_semi")
        return found

    decided = cut_lineage(truth(labels))
    confirmed = decided.where("label").select(*PAIR, F.lit(True).alias("confirmed"))
    followed = reviewed_links(links, labels).join(confirmed, PAIR, "left").withColumn("confirmed", F.coalesce("confirmed", F.lit(False)))
    clusters = clusters_without_conflicts(pairs(followed, "confirmed"), pairs(decided.where(~F.col("label"))))
    found = cut_lineage(nodes.join(clusters, "node", "left").withColumn("label", F.coalesce("label", "node")))
    product, record_id = F.pmod("node", F.lit(2)) == 0, F.shiftright("node", 1)
    entities = found.groupBy("label").agg(
        F.coalesce(
            F.concat(F.lit("a"), F.min(F.when(product, record_id))), F.concat(F.lit("b"), F.min(F.when(~product, record_id)))
        ).alias("entity_id"),
        F.count(F.lit(1)).alias("entity_size"),
    )
    return found.join(entities, "label").select(F.when(product, "a").otherwise("b").alias("source"), record_id.alias("record_id"), "entity_id", "entity_size")
