"""Declared schemas of the raw extracts and of the warehouse tables.

Every reader enforces these: a file whose column names or types differ is an
error, never silently coerced. Timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
SH = T.ShortType()
D = T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The ten raw marketplace extracts, in load order.
RAW_EXTRACTS: dict[str, T.StructType] = {
    "geo_points": _struct(
        ("geolocation_zip_code_prefix", I),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "customer_accounts": _struct(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "customer_updates": _struct(
        ("customer_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
        ("extracted_at", TS),
    ),
    "sellers": _struct(
        ("seller_id", S),
        ("seller_zip_code_prefix", I),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "products": _struct(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_length", I),
        ("product_description_length", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "category_names": _struct(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "order_headers": _struct(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
        ("extracted_at", TS),
    ),
    "order_items": _struct(
        ("order_id", S),
        ("order_item_id", SH),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", D),
        ("freight_value", D),
    ),
    "order_payments": _struct(
        ("order_id", S),
        ("payment_sequential", SH),
        ("payment_type", S),
        ("payment_installments", SH),
        ("payment_value", D),
    ),
    "order_reviews": _struct(
        ("review_id", S),
        ("order_id", S),
        ("review_score", SH),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
}

# Primary keys of the raw extracts (customer_updates is keyed per extract).
RAW_PRIMARY_KEYS: dict[str, list[str]] = {
    "customer_accounts": ["customer_id"],
    "customer_updates": ["customer_id", "extracted_at"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "category_names": ["product_category_name"],
    "order_headers": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["order_id", "review_id"],
}

# Relations of the source model: name -> (child table, child column, parent table, parent column).
RAW_RELATIONS: dict[str, tuple[str, str, str, str]] = {
    "orders_customers": ("order_headers", "customer_id", "customer_accounts", "customer_id"),
    "items_orders": ("order_items", "order_id", "order_headers", "order_id"),
    "payments_orders": ("order_payments", "order_id", "order_headers", "order_id"),
    "reviews_orders": ("order_reviews", "order_id", "order_headers", "order_id"),
    "items_products": ("order_items", "product_id", "products", "product_id"),
    "items_sellers": ("order_items", "seller_id", "sellers", "seller_id"),
    "customers_geo": ("customer_accounts", "customer_zip_code_prefix", "geo_points", "geolocation_zip_code_prefix"),
    "sellers_geo": ("sellers", "seller_zip_code_prefix", "geo_points", "geolocation_zip_code_prefix"),
    "products_categories": ("products", "product_category_name", "category_names", "product_category_name"),
}

# Warehouse tables. Surrogate keys are longs so they do not overflow at scale.
DIM_PRODUCT = _struct(
    ("productID_SK", L),
    ("productID_BK", S),
    ("product_category_name", S),
    ("product_category_name_english", S),
)
DIM_SELLER = _struct(
    ("sellerID_SK", L),
    ("sellerID_BK", S),
    ("seller_zip_code_prefix", I),
    ("seller_city", S),
    ("seller_state", S),
    ("seller_geolocation_lat", D),
    ("seller_geolocation_lng", D),
)
DIM_CUSTOMER = _struct(
    ("customerID_SK", L),
    ("customerID_BK", S),
    ("customer_zip_code_prefix", I),
    ("customer_city", S),
    ("customer_state", S),
    ("customer_geolocation_lat", D),
    ("customer_geolocation_lng", D),
    ("start_date", TS),
    ("end_date", TS),
    ("is_current", I),
)
DIM_ORDER_PAYMENTS = _struct(
    ("paymentID_SK", L),
    ("payment_sequential", SH),
    ("orderID_BK", S),
    ("payment_type", S),
    ("payment_installments", SH),
)
DIM_DATE = _struct(
    ("Date_SK", I),
    ("Date", DT),
    ("Day", S),
    ("DaySuffix", S),
    ("DayOfWeek", S),
    ("DOWInMonth", SH),
    ("DayOfYear", I),
    ("WeekOfYear", SH),
    ("WeekOfMonth", SH),
    ("Month", S),
    ("MonthName", S),
    ("Quarter", SH),
    ("QuarterName", S),
    ("Year", S),
    ("StandardDate", S),
    ("Holiday_name_en", S),
)
DIM_TIME = _struct(
    ("Time_SK", I),
    ("Time", S),
    ("Hour", S),
    ("MilitaryHour", S),
    ("Minute", S),
    ("Second", S),
    ("AmPm", S),
    ("StandardTime", S),
)

ROLES = ["purchase", "approved", "carrier", "delivered", "estimated"]
ROLE_COLUMNS = {
    "purchase": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "carrier": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
    "estimated": "order_estimated_delivery_date",
}
ROLE_KEY_FIELDS: list[tuple[str, T.DataType]] = [
    (f"{role}_{kind}_FK", I) for role in ROLES for kind in ("date", "time")
]

FACT_ORDERS = _struct(
    ("order_item_SK", L),
    ("orderID_BK", S),
    ("order_item_BK", SH),
    ("customerID_FK", L),
    ("sellerID_FK", L),
    ("productID_FK", L),
    ("paymentID_FK", L),
    *ROLE_KEY_FIELDS,
    ("price", D),
    ("freight_value", D),
    ("order_status", S),
)
FACT_ORDERS_ALL_PAYMENTS = _struct(
    ("order_item_SK", L),
    ("orderID_BK", S),
    ("order_item_BK", SH),
    ("payment_sequential", SH),
    ("customerID_FK", L),
    ("sellerID_FK", L),
    ("productID_FK", L),
    ("paymentID_FK", L),
    *ROLE_KEY_FIELDS,
    ("price", D),
    ("freight_value", D),
    ("order_status", S),
)
FACT_REVIEWS = _struct(
    ("reviewID_SK", L),
    ("reviewID_BK", S),
    ("orderID_BK", S),
    ("customerID_FK", L),
    ("review_date_FK", I),
    ("review_time_FK", I),
    ("review_score", SH),
)

WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "Dim_product": DIM_PRODUCT,
    "Dim_seller": DIM_SELLER,
    "Dim_customer": DIM_CUSTOMER,
    "Dim_order_payments": DIM_ORDER_PAYMENTS,
    "Dim_Date": DIM_DATE,
    "Dim_Time": DIM_TIME,
    "Fact_orders": FACT_ORDERS,
    "Fact_reviews": FACT_REVIEWS,
}
