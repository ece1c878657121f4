"""A merge into the published star finds the keys of new rows once, for all tables and the report."""

from __future__ import annotations

import os
import uuid

from bazaar.plans.build import build_star_schema
from bazaar.plans.incremental import merge_into_published
from tests.counting import counted
from tests.fixture import raw_tables


def test_merge_reads_new_orders_once(spark, scratch_dir):
    raw = raw_tables(spark)
    root = os.path.join(scratch_dir, f"star-{uuid.uuid4().hex}")
    build_star_schema(spark, raw, root).collect()
    arrived, seen = counted(raw.order_header)
    merge_into_published(spark, raw, {"order_header": arrived}, root).collect()
    assert seen.value == raw.order_header.count()
