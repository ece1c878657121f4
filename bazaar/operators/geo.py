"""Zip-code geography: centroids, outlier points and seller-to-buyer distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.geo import EARTH_RADIUS_KM, haversine_km
from bazaar.plans.rules import REALIZED_STATUS
from bazaar.plans.star_sql import with_star
from bazaar.session import cut_lineage

# Bounding box of the country, in degrees, bounds included.
COUNTRY_BOX = {"lat_min": -33.75, "lat_max": 5.27, "lng_min": -73.99, "lng_max": -34.79}


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One mean point per zip prefix, so a map join on zip cannot fan out."""
    return geolocation.groupBy("zip_prefix").agg(
        F.count(F.lit(1)).cast("bigint").alias("points"),
        F.avg(F.col("lat").cast("double")).alias("lat"),
        F.avg(F.col("lng").cast("double")).alias("lng"),
    )


def geolocation_outliers(geolocation: DataFrame) -> DataFrame:
    """Points outside the country's bounding box or with a missing coordinate."""
    lat, lng = F.col("lat").cast("double"), F.col("lng").cast("double")
    inside = lat.between(COUNTRY_BOX["lat_min"], COUNTRY_BOX["lat_max"]) & lng.between(
        COUNTRY_BOX["lng_min"], COUNTRY_BOX["lng_max"]
    )
    return geolocation.where(F.coalesce(~inside, F.lit(True))).select(
        "zip_prefix", lat.alias("lat"), lng.alias("lng"), "state"
    )


def seller_distance(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    order_customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Mean great-circle distance between seller and buyer zip centroids of delivered items.

    Items are reduced to counts per (customer state, customer zip, seller)
    before the seller lookup and per zip pair before the centroid lookups, so
    a hot seller or zip is absorbed by partial aggregation; every distance is
    computed once per zip pair and weighted by its item count.
    """
    orders = stg_orders.where(F.col("order_status") == F.lit(REALIZED_STATUS)).select("order_id", "customer_id")
    buyers = order_customers.select(
        "customer_id", F.col("customer_zip_code_prefix").alias("czip"), "customer_state"
    )
    items = stg_order_items.select("order_id", "seller_id")
    per_seller = (
        items.join(orders, on="order_id")
        .join(buyers, on="customer_id")
        .groupBy("customer_state", "czip", "seller_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    seller_zip = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("szip"))
    pairs = (
        per_seller.join(seller_zip, on="seller_id")
        .groupBy("customer_state", "czip", "szip")
        .agg(F.sum("n").alias("n"))
    )
    cent = zip_centroids(geolocation)
    c1 = cent.select(F.col("zip_prefix").alias("czip"), F.col("lat").alias("clat"), F.col("lng").alias("clng"))
    c2 = cent.select(F.col("zip_prefix").alias("szip"), F.col("lat").alias("slat"), F.col("lng").alias("slng"))
    located = pairs.join(c1, on="czip").join(c2, on="szip").select(
        "customer_state", "n", haversine_km(F.col("clat"), F.col("clng"), F.col("slat"), F.col("slng")).alias("km")
    )
    return located.groupBy("customer_state").agg(
        F.sum("n").cast("bigint").alias("items"),
        F.round(F.sum(F.col("km") * F.col("n")) / F.sum("n"), 2).alias("avg_distance_km"),
    )


def _cells(point: DataFrame, side: float, around: bool) -> DataFrame:
    """The cube of the given side that holds each point of the unit sphere; with `around`, also the 26 next to it."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    own = point.select("*", *[F.floor(a / F.lit(side)).alias(n) for a, n in zip(axes, "xyz")])
    for n in "xyz" if around else "":
        own = own.withColumn(n, F.explode(F.sequence(F.col(n) - 1, F.col(n) + 1)))
    return own


def nearest_sellers(order_customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, count: int = 5, first_km: float = 20.0) -> DataFrame:
    """The `count` sellers nearest to each buyer zip, by the distance of the zips' centroids.

    The search looks into the cubes around each buyer zip's own, whose side is a
    distance that no missed seller can be within. Zips that don't find enough
    sellers within it are searched again with cubes of four times the side, until
    the cubes hold the whole Earth. Sellers of one zip are equally far, so only
    its first `count` by id can be among the nearest.
    """
    points = cut_lineage(zip_centroids(geolocation).where("lat is not null and lng is not null").select("zip_prefix", "lat", "lng"))
    buyers = order_customers.select(F.col("customer_zip_code_prefix").alias("zip_prefix")).distinct().join(points, on="zip_prefix")
    in_zip = F.row_number().over(Window.partitionBy("seller_zip_code_prefix").orderBy("seller_id"))
    listed = sellers.select("seller_id", "seller_zip_code_prefix", in_zip.alias("n")).where(F.col("n") <= count)
    offered = cut_lineage(listed.join(points.withColumnRenamed("zip_prefix", "seller_zip_code_prefix"), on="seller_zip_code_prefix").drop("n"))

    open_zips, found, km = cut_lineage(buyers), [], first_km
    while not open_zips.isEmpty():
        everywhere = km >= 2 * EARTH_RADIUS_KM
        near = _cells(offered, km / EARTH_RADIUS_KM, around=False).select("x", "y", "z", "seller_id", F.col("lat").alias("slat"), F.col("lng").alias("slng"))
        met = _cells(open_zips, km / EARTH_RADIUS_KM, around=True).join(near, on=["x", "y", "z"])
        distance = haversine_km(F.col("lat"), F.col("lng"), F.col("slat"), F.col("slng"))
        by_distance = Window.partitionBy("zip_prefix").orderBy("distance_km", "seller_id")
        ranked = met.select("zip_prefix", "seller_id", distance.alias("distance_km")).where(F.lit(everywhere) | (F.col("distance_km") <= km))
        ranked = ranked.withColumn("rank", F.row_number().over(by_distance).cast("bigint")).where(F.col("rank") <= count)
        nearest = cut_lineage(ranked)
        settled = nearest.where(F.col("rank") == (1 if everywhere else count)).select("zip_prefix")
        found.append(nearest.join(settled, on="zip_prefix", how="left_semi"))
        open_zips = open_zips.limit(0) if everywhere else cut_lineage(open_zips.join(settled, on="zip_prefix", how="left_anti"))
        km *= 4
    if not found:
        return offered.select(F.col("seller_zip_code_prefix").alias("zip_prefix"), F.lit(1).cast("bigint").alias("rank"), "seller_id", F.lit(0.0).alias("distance_km")).limit(0)
    return reduce(DataFrame.unionByName, found).select("zip_prefix", "rank", "seller_id", "distance_km")


# DuckDB statements of the same results, for tests.

ZIP_CENTROIDS_SQL = """
SELECT zip_prefix, CAST(count(*) AS BIGINT) AS points, avg(CAST(lat AS DOUBLE)) AS lat, avg(CAST(lng AS DOUBLE)) AS lng
FROM geolocation GROUP BY 1"""

GEOLOCATION_OUTLIERS_SQL = """
SELECT zip_prefix, CAST(lat AS DOUBLE) AS lat, CAST(lng AS DOUBLE) AS lng, state FROM geolocation
WHERE NOT coalesce(lat BETWEEN -33.75 AND 5.27 AND lng BETWEEN -73.99 AND -34.79, false)"""

SELLER_DISTANCE_SQL = with_star("""
SELECT customer_state, CAST(count(*) AS BIGINT) AS items, round(avg(km), 2) AS avg_distance_km FROM (
  SELECT c.customer_state,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(sg.lat - cg.lat) / 2), 2)
           + cos(radians(cg.lat)) * cos(radians(sg.lat)) * pow(sin(radians(sg.lng - cg.lng) / 2), 2))) AS km
  FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
  JOIN order_customers c ON c.customer_id = o.customer_id
  JOIN sellers s ON s.seller_id = i.seller_id
  JOIN (SELECT zip_prefix, avg(lat) AS lat, avg(lng) AS lng FROM geolocation GROUP BY 1) cg
    ON cg.zip_prefix = c.customer_zip_code_prefix
  JOIN (SELECT zip_prefix, avg(lat) AS lat, avg(lng) AS lng FROM geolocation GROUP BY 1) sg
    ON sg.zip_prefix = s.seller_zip_code_prefix)
GROUP BY 1""")

NEAREST_SELLERS_SQL = """
WITH points AS (SELECT zip_prefix, avg(CAST(lat AS DOUBLE)) AS lat, avg(CAST(lng AS DOUBLE)) AS lng FROM geolocation GROUP BY 1),
buyers AS (SELECT * FROM points WHERE zip_prefix IN (SELECT customer_zip_code_prefix FROM order_customers)),
offered AS (SELECT seller_id, lat, lng FROM sellers JOIN points ON zip_prefix = seller_zip_code_prefix)
SELECT zip_prefix, row_number() OVER (PARTITION BY zip_prefix ORDER BY km, seller_id) AS rank, seller_id, km AS distance_km
FROM (SELECT zip_prefix, seller_id, 2 * 6371.0 * asin(sqrt(pow(sin((radians(o.lat) - radians(b.lat)) / 2), 2)
        + cos(radians(b.lat)) * cos(radians(o.lat)) * pow(sin((radians(o.lng) - radians(b.lng)) / 2), 2))) AS km
      FROM buyers b CROSS JOIN offered o)
QUALIFY rank <= 5"""
