"""Loading CSV files whose columns stand in any order, with and without a declared schema."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

import pytest

from cohortlab.plans.batch import load_and_profile

REVIEWS = (
    '﻿"order_id","review_score","review_id","review_comment_title"\r\n'
    '"o1","5","r1",""\r\n'
    '"o2",,"r2"," two\r\nlines, ""quoted"" "\r\n'
    '"o2",,"r2"," two\r\nlines, ""quoted"" "\r\n'
)


def write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def test_profile_of_loaded_columns(spark, scratch_dir):
    text = '"order_item_id","price","order_id"\n"10","9.50","b"\n"9","10.00","B"\n'
    others = ',"product_id","seller_id","shipping_limit_date","freight_value"'
    head, *lines = text.splitlines()
    text = "\n".join([head + others, *(line + ",,,," for line in lines), ""])
    manifest = {"order_items": write(f"{scratch_dir}/items.csv", text), "returns": f"{scratch_dir}/none.csv"}
    rows = load_and_profile(spark, manifest, f"{scratch_dir}/tables").collect()
    assert {row.table_name for row in rows} == {"order_items"}
    found = {row.column_name: tuple(row)[2:] for row in rows}
    assert found["order_item_id"] == (2, 2, "9", "10")
    assert found["price"] == (2, 2, "9.50", "10.00")
    assert found["order_id"] == (2, 2, "B", "b")
    assert found["seller_id"] == (2, 0, None, None)
