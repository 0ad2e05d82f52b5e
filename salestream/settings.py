"""Defaults shared by the whole package.

Sketch sizes default to those of the production sales job: a Count-Min sketch of
depth 10 and width 1000, and a Bloom filter sized for 100,000 names at 1% false
positives. Daily replay batches count UTC days from 2025-01-01.
"""

from __future__ import annotations

import math

# The 14 text fields of one order line, in wire order.
RAW_FIELDS = (
    "Order_ID", "Date", "Customer_ID", "Product_Category", "Product_Name",
    "Quantity", "Unit_Price_INR", "Total_Sales_INR", "Payment_Method",
    "Delivery_Status", "Review_Rating", "Review_Text", "State", "Country",
)

# Columns of the clean sales table, in order: ten untouched strings, then typed values.
CLEAN_TEXT_FIELDS = (
    "Order_ID", "Date", "Customer_ID", "Product_Category", "Product_Name",
    "Payment_Method", "Delivery_Status", "Review_Text", "State", "Country",
)
CLEAN_TYPED_FIELDS = (
    "Quantity_int", "Unit_Price_INR_double", "Total_Sales_INR_double",
    "Review_Rating_int", "Order_Date",
)
CLEAN_FIELDS = CLEAN_TEXT_FIELDS + CLEAN_TYPED_FIELDS

# Rejection reasons, in the order the checks run.
REJECT_REASONS = (
    "not_object", "no_order_id_text", "order_id_null", "bad_quantity",
    "bad_unit_price", "bad_total", "bad_date",
)

# Day 0 of the daily replay batches.
BATCH_ORIGIN = "2025-01-01"

# Count-Min sketch shape.
CMS_DEPTH = 10
CMS_WIDTH = 1000

# Bloom filter sizing: expected names and false-positive rate.
BLOOM_EXPECTED_ITEMS = 100_000
BLOOM_FPP = 0.01

# Relative standard deviation of the distinct-count estimates.
DISTINCT_RSD = 0.05

TOP_N = 10


def bloom_shape(expected_items: int = BLOOM_EXPECTED_ITEMS, fpp: float = BLOOM_FPP) -> tuple[int, int]:
    """Return (bits, hashes) of the optimal Bloom filter, bits rounded up to 64-bit words.

    m = -n ln p / (ln 2)^2 and k = round(m / n * ln 2); 100,000 names at 1% give
    958,528 bits (14,977 words) and 7 hashes.
    """
    bits = int(-expected_items * math.log(fpp) / (math.log(2) ** 2))
    words = -(-bits // 64)
    hashes = max(1, round(bits / expected_items * math.log(2)))
    return words * 64, hashes
