"""A hand-worked eight-order marketplace, small enough to check every result by hand.

All rows are made up for the tests. Values are text, as in the exports; an
empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from bazaar.sources.raw import RAW_COLUMNS, RawTables

ROWS = {
    "order_header": [
        "o1,c1,DELIVERED,2017-01-01 23:30:00,2017-01-01 23:45:00,2017-01-02 08:00:00,2017-01-03 00:10:00,2017-01-10 00:00:00",
        "o2,c2,delivered,2018-01-02 09:00:00,,,2018-01-09 14:00:00,2018-01-09 00:00:00",
        "o3,c3,shipped,2017-01-05 10:00:00,,,2017-01-08 10:00:00,2017-01-20 00:00:00",
        "o4,c4,Canceled,2016-12-25 08:00:00,,,,2017-01-15 00:00:00",
        "o5,c5,created,2018-01-06 12:00:00,,,,2018-01-30 00:00:00",
        "o6,c6,delivered,2017-06-10 08:00:00,,,n/a,2017-06-30 00:00:00",
        "o7,c7,,2017-03-01 08:00:00,,,,",
        "o8,c8,unavailable,2018-02-01 08:00:00,,,,",
    ],
    "order_items": [
        "o1,1,p1,s1,,100.00,10.00",
        "o1,2,p2,s2,,50.50,5.00",
        "o2,1,p1,s1,,200.00,20.00",
        "o3,1,p3,s2,,30.00,3.00",
        "o4,1,p1,s1,,999.00,9.00",
        "o6,1,p3,s1,,19.50,2.00",
        "o6,2,p1,s1,,abc,1.00",
        "o7,1,p1,s1,,77.00,7.00",
    ],
    "order_customers": [
        "c1,u1,01001,santos,SP",
        "c2,u1,20010,volta redonda,RJ",
        "c3,u2,30000,betim,MG",
        "c4,u3,01001,santos,SP",
        "c5,u4,80000,curitiba,PR",
        "c6,u5,30000,betim,MG",
        "c7,u6,40000,salvador,BA",
        "c8,u3,01001,santos,SP",
    ],
    "products": ["p1,moveis,,,,,,,", "p2,,,,,,,,", "p3,sem_traducao,,,,,,,"],
    "category_translation": ["moveis,furniture"],
    "sellers": ["s1,13000,campinas,SP", "s2,86000,londrina,PR"],
    "order_reviews": [
        "r1,o1,2,,,2017-01-04 00:00:00,2017-01-05 00:00:00",
        "r2,o1,5,,,2017-01-06 00:00:00,2017-01-06 12:00:00",
        "r3,o2,1,,,2018-01-10 00:00:00,2018-01-10 06:00:00",
        "r4,o2,2,,,2018-01-10 00:00:00,2018-01-11 00:00:00",
        "r5,o5,4,,,2018-01-20 00:00:00,2018-01-20 01:30:00",
        "r6,o5,1,,,bad,2018-01-21 00:00:00",
        "r7,o4,1,,,2017-01-16 00:00:00,2017-01-16 00:00:00",
    ],
    "order_payments": [
        "o1,1,card,1,145.50",
        "o1,2,voucher,1,20.00",
        "o2,1,transfer,1,220.00",
        "o4,1,card,3,1008.00",
    ],
    "geolocation": ["01001,-23.50,-46.60,sao paulo,SP", "01001,-23.60,-46.70,sao paulo,SP", "20010,-22.90,-43.20,rio,RJ"],
}


def frames(spark: SparkSession, rows: dict[str, list[str]] | None = None) -> dict:
    rows = ROWS if rows is None else rows
    out = {}
    for table, cols in RAW_COLUMNS.items():
        data = [tuple(v if v != "" else None for v in line.split(",")) for line in rows.get(table, [])]
        schema = ", ".join(f"{c} string" for c in cols)
        out[table] = spark.createDataFrame(data, schema)
    return out


def raw_tables(spark: SparkSession, rows: dict[str, list[str]] | None = None) -> RawTables:
    return RawTables.from_frames(frames(spark, rows))
