"""Co-purchase graph analytics and delivery-region clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.graph import bipartite_rank, connected_components
from emporium.operators.ranking import value_positions
from emporium.plans import orders as op
from emporium.sources.tables import RawTables


def _copurchase_edges(items: DataFrame) -> DataFrame:
    return items.select("order_id", "product_id")


def copurchase_product_components(items: DataFrame) -> DataFrame:
    """Products grouped into connected components of the co-purchase graph.

    ``component_id`` is the smallest product id of the component; a product
    never bought with another is its own component.
    """
    labels = connected_components(_copurchase_edges(items), "order_id", "product_id")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("product_id", "component_id", "component_size")


def copurchase_product_rank(items: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Link-analysis score of products over the co-purchase graph.

    A random shopper moves from a product to one of the orders containing it
    and on to one of that order's products, restarting anywhere with
    probability 1 - ``damping``; ``score`` is the long-run share of visits and
    ``rank`` the product's position by score (1 = highest, ties share).
    """
    ranks = bipartite_rank(_copurchase_edges(items), "order_id", "product_id", damping, tolerance)
    scores = ranks.select("product_id", F.col("rank").alias("score"))
    # Position 1 is the highest score; equal scores share a position. Positions
    # come from range-partitioned running counts, not a sort into one task.
    pos = value_positions(scores, [], "score").select("score", "_n", "_before")
    total = scores.count()
    ranked = scores.join(pos, "score")
    return ranked.select(
        "product_id", "score",
        (F.lit(total) - F.col("_before") - F.col("_n") + 1).cast("bigint").alias("rank"))


def zip_region_clusters(geo: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Cluster zip-prefix centroids into ``k`` delivery regions with k-means.

    Each zip prefix contributes its chosen centroid (most points, then
    smallest state). Longitude is scaled by the cosine of the latitude so
    distances are roughly proportional to kilometres. MLlib's k-means runs
    distributed, with k-means|| initialisation and a fixed seed.
    """
    zips = op.location_per_zip(op.zip_geolocation(geo)).select(
        "geolocation_zip_code_prefix", "geo_lat", "geo_lng")
    feats = zips.withColumn("x", F.col("geo_lng") * F.cos(F.radians("geo_lat"))).withColumn("y", F.col("geo_lat"))
    data = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features",
                   predictionCol="region").fit(data)
    assigned = model.transform(data)
    spark = geo.sparkSession
    # One row per cluster: k is a parameter, so this table is bounded by it.
    centers = spark.createDataFrame(
        [(i, float(c[1]), float(c[0])) for i, c in enumerate(model.clusterCenters())],
        "region int, region_lat double, region_x double")
    out = assigned.join(F.broadcast(centers), "region").select(
        "geolocation_zip_code_prefix", F.col("region").cast("int").alias("region"), "geo_lat", "geo_lng",
        F.round("region_lat", 6).alias("region_lat"),
        F.round(F.col("region_x") / F.cos(F.radians("region_lat")), 6).alias("region_lng"),
    )
    return out


def copurchase_product_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return copurchase_product_components(RawTables(spark, folder).order_items)


def copurchase_product_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return copurchase_product_rank(RawTables(spark, folder).order_items)


def zip_region_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return zip_region_clusters(RawTables(spark, folder).geolocation)
