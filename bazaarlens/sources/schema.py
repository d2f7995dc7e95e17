"""Declared schema of the eleven marketplace tables.

Each table has one explicit StructType. The first column is the primary key;
``not_null`` columns must never be null; strings carry a length limit in
characters (kept in field metadata as ``max_length``); money is decimal(10,2)
and times are wall-clock timestamps without a time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_length: int | None = None

    def field(self) -> T.StructField:
        meta = {"max_length": self.max_length} if self.max_length else {}
        return T.StructField(self.name, self.dtype, True, meta)


INT = T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
BOOL = T.BooleanType()


TABLE_COLUMNS: dict[str, list[Col]] = {
    "cities": [
        Col("city_id", INT, True),
        Col("city_name", T.StringType(), True, 50),
        Col("country", T.StringType(), True, 10),
    ],
    "categories": [
        Col("category_id", INT, True),
        Col("category_name", T.StringType(), True, 100),
        Col("parent_id", INT),
    ],
    "users": [
        Col("user_id", INT, True),
        Col("registered_at", TS, True),
        Col("country", T.StringType(), True, 10),
        Col("city_id", INT, True),
        Col("email", T.StringType(), False, 100),
    ],
    "user_profiles": [
        Col("profile_id", INT, True),
        Col("user_id", INT, True),
        Col("has_pet_profile", BOOL),
        Col("pet_type", T.StringType(), False, 50),
        Col("pet_name", T.StringType(), False, 50),
        Col("updated_at", TS),
    ],
    "listings": [
        Col("listing_id", INT, True),
        Col("seller_id", INT, True),
        Col("category_id", INT, True),
        Col("city_id", INT, True),
        Col("title", T.StringType(), True, 200),
        Col("description", T.StringType(), False, 1000),
        Col("price", MONEY),
        Col("created_at", TS, True),
        Col("status", T.StringType(), False, 20),
        Col("view_count", INT),
    ],
    "listing_promotions": [
        Col("promo_id", INT, True),
        Col("listing_id", INT, True),
        Col("promo_type", T.StringType(), False, 50),
        Col("amount_paid", MONEY),
        Col("purchased_at", TS),
    ],
    "view_bookings": [
        Col("booking_id", INT, True),
        Col("listing_id", INT, True),
        Col("buyer_id", INT, True),
        Col("booking_fee", MONEY),
        Col("booked_at", TS),
        Col("status", T.StringType(), False, 20),
    ],
    "deals": [
        Col("deal_id", INT, True),
        Col("booking_id", INT, True),
        Col("deal_amount", MONEY),
        Col("closed_at", TS),
    ],
    "partner_discounts": [
        Col("discount_id", INT, True),
        Col("user_id", INT, True),
        Col("partner_name", T.StringType(), False, 100),
        Col("discount_code", T.StringType(), False, 50),
        Col("used_at", TS),
    ],
    "clickstream_events": [
        Col("event_id", INT, True),
        Col("user_id", INT, True),
        Col("event_type", T.StringType(), True, 50),
        Col("timestamp", TS, True),
    ],
    "listing_moderation_logs": [
        Col("log_id", INT, True),
        Col("listing_id", INT, True),
        Col("flag_reason", T.StringType(), False, 50),
        Col("flagged_at", TS),
        Col("resolved", BOOL),
    ],
}

# Parents before children: the order in which tables are loaded.
LOAD_ORDER = [
    "cities", "categories", "users", "user_profiles", "listings",
    "listing_promotions", "view_bookings", "deals", "partner_discounts",
    "clickstream_events", "listing_moderation_logs",
]

# The twelve declared foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("users", "city_id", "cities", "city_id"),
    ("listings", "city_id", "cities", "city_id"),
    ("listings", "category_id", "categories", "category_id"),
    ("user_profiles", "user_id", "users", "user_id"),
    ("listings", "seller_id", "users", "user_id"),
    ("view_bookings", "buyer_id", "users", "user_id"),
    ("partner_discounts", "user_id", "users", "user_id"),
    ("clickstream_events", "user_id", "users", "user_id"),
    ("listing_promotions", "listing_id", "listings", "listing_id"),
    ("view_bookings", "listing_id", "listings", "listing_id"),
    ("listing_moderation_logs", "listing_id", "listings", "listing_id"),
    ("deals", "booking_id", "view_bookings", "booking_id"),
]

# Declared defaults, applied only when a column is absent from the input.
DEFAULTS = {
    ("user_profiles", "has_pet_profile"): False,
    ("listings", "view_count"): 0,
    ("listing_moderation_logs", "resolved"): False,
}

MONEY_COLUMNS = [
    ("listings", "price"),
    ("listing_promotions", "amount_paid"),
    ("view_bookings", "booking_fee"),
    ("deals", "deal_amount"),
]


def schema_of(table: str) -> T.StructType:
    """The declared StructType of a table."""
    return T.StructType([c.field() for c in TABLE_COLUMNS[table]])


def key_of(table: str) -> str:
    """The primary key column: the first declared column."""
    return TABLE_COLUMNS[table][0].name


def columns_of(table: str) -> list[str]:
    return [c.name for c in TABLE_COLUMNS[table]]
