"""Nearest sellers over the whole globe, far beyond the first search distance."""

from __future__ import annotations

import math
import random

from bazaar.operators.geo import nearest_sellers


def test_nearest_sellers_equal_all_distances(spark):
    rng = random.Random(4)
    points = {f"{i:05d}": (rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(120)} | {"90001": (0.0, 179.999), "90002": (0.0, -179.999), "90003": (90.0, 0.0)}
    points |= {f"8{i:04d}": (rng.gauss(-23.5, 0.2), rng.gauss(-46.6, 0.2)) for i in range(100)}
    geo = spark.createDataFrame([(z, *p) for z, p in points.items()], "zip_prefix string, lat double, lng double")
    zips = [*points, "no point"]
    sellers = [(f"s{i:03d}", rng.choice(zips)) for i in range(90)] + [(f"t{i}", "00007") for i in range(9)]
    buyers = spark.createDataFrame([(z,) for z in zips * 2], "customer_zip_code_prefix string")

    def km(a, b):
        (p, q), (r, s) = ([math.radians(v) for v in points[z]] for z in (a, b))
        return 2 * 6371.0 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))

    for offered in (sellers, sellers[:3], []):
        frame = spark.createDataFrame(offered, "seller_id string, seller_zip_code_prefix string")
        got = {(r["zip_prefix"], r["rank"]): r["seller_id"] for r in nearest_sellers(buyers, frame, geo).collect()}
        expected = {}
        for z in points:
            near = sorted((round(km(z, s), 6), name) for name, s in offered if s in points)
            expected |= {(z, n): name for n, (_, name) in enumerate(near[:5], 1)}
        assert got == expected
