"""Table schemas, required columns and length limits of the warehouse.

Ids and keys are widened to ``bigint``; ``varchar(n)`` columns are plain
strings whose limits are checked by the quality operators rather than
enforced by truncation.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
DATE = T.DateType()
INT = T.IntegerType()
SHORT = T.ShortType()
BOOL = T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The eleven columns of an order-log extract, in file order.
ORDER_FEED = struct(
    ("id", LONG),
    ("date_time", TS),
    ("city_id", LONG),
    ("city_name", STRING),
    ("customer_id", LONG),
    ("first_name", STRING),
    ("last_name", STRING),
    ("item_id", LONG),
    ("item_name", STRING),
    ("quantity", LONG),
    ("payment_amount", MONEY),
)
ORDER_COLUMNS = ORDER_FEED.fieldNames()

# Daily increments add the order status.
INCREMENT_FEED = T.StructType(ORDER_FEED.fields + [T.StructField("status", STRING, True)])
INCREMENT_COLUMNS = INCREMENT_FEED.fieldNames()

# The status that extracts without a status column imply.
DEFAULT_STATUS = "shipped"
# The one status value that flips the sign of the measures.
REFUND_STATUS = "refunded"

# Columns an order line must have before it can be staged, in check order.
ORDER_REQUIRED = ["id", "date_time", "city_id", "customer_id", "item_id"]

# Staging length limits (characters) of the live layout.
ORDER_TEXT_LIMITS = {
    "city_name": 100,
    "first_name": 100,
    "last_name": 100,
    "item_name": 100,
    "status": 20,
}
# The legacy layout allows 63-character names.
LEGACY_NAME_LIMIT = 63

# Limits of the dimension columns fed by the order log.
DIMENSION_TEXT_LIMITS = {
    "city_name": 50,
    "first_name": 15,
    "last_name": 15,
    "item_name": 50,
}

STAGED_ORDERS = T.StructType(
    INCREMENT_FEED.fields
    + [
        T.StructField("quantity_signed", LONG, True),
        T.StructField("payment_amount_signed", MONEY, True),
    ]
)

STAGED_INCREMENT = T.StructType(
    INCREMENT_FEED.fields
    + [
        T.StructField("business_date", DATE, True),
        T.StructField("quantity_signed", LONG, True),
        T.StructField("payment_amount_signed", MONEY, True),
    ]
)

QUARANTINE = struct(("batch", STRING), ("id", LONG), ("reason", STRING))

LANDED_INCREMENT = T.StructType(
    INCREMENT_FEED.fields
    + [T.StructField("file_name", STRING, True), T.StructField("business_date", DATE, True)]
)

# Legacy feeds.
ACTIVITY_FEED = struct(
    ("id", LONG),
    ("date_time", TS),
    ("action_id", LONG),
    ("customer_id", LONG),
    ("item_id", LONG),
    ("quantity", LONG),
)
ACTIVITY_REQUIRED = ["id", "date_time", "action_id", "customer_id"]

RESEARCH_FEED = struct(
    ("id", LONG),
    ("date_id", TS),
    ("city_id", LONG),
    ("category_id", LONG),
    ("geo_id", LONG),
    ("sales_qty", LONG),
    ("sales_amt", MONEY),
)
RESEARCH_REQUIRED = ["id", "date_id", "category_id", "geo_id"]

PRICE_FEED = struct(
    ("id", LONG),
    ("date_time", TS),
    ("category_id", LONG),
    ("category_name", STRING),
    ("item_id", LONG),
    ("price", MONEY),
)
PRICE_REQUIRED = ["id", "date_time", "category_id", "item_id"]

# Mart tables.
D_ITEM = struct(("id", LONG), ("item_id", LONG), ("item_name", STRING))
# The legacy item dimension also declares a category that no load fills.
D_ITEM_LEGACY = struct(("id", LONG), ("item_id", LONG), ("item_name", STRING), ("category_id", LONG))
D_CITY = struct(("id", LONG), ("city_id", LONG), ("city_name", STRING))
D_CUSTOMER = struct(
    ("id", LONG),
    ("customer_id", LONG),
    ("first_name", STRING),
    ("last_name", STRING),
    ("city_id", LONG),
)
D_CATEGORY = struct(("id", LONG), ("category_id", LONG), ("category_name", STRING))

D_CALENDAR = struct(
    ("date_id", LONG),
    ("date_actual", DATE),
    ("epoch", LONG),
    ("day_suffix", STRING),
    ("day_name", STRING),
    ("day_of_week", INT),
    ("day_of_month", INT),
    ("day_of_quarter", INT),
    ("day_of_year", INT),
    ("week_of_month", INT),
    ("week_of_year", INT),
    ("week_of_year_iso", STRING),
    ("month_actual", INT),
    ("month_name", STRING),
    ("month_name_abbreviated", STRING),
    ("quarter_actual", INT),
    ("quarter_name", STRING),
    ("year_actual", INT),
    ("first_day_of_week", DATE),
    ("last_day_of_week", DATE),
    ("first_day_of_month", DATE),
    ("last_day_of_month", DATE),
    ("first_day_of_quarter", DATE),
    ("last_day_of_quarter", DATE),
    ("first_day_of_year", DATE),
    ("last_day_of_year", DATE),
    ("mmyyyy", STRING),
    ("mmddyyyy", STRING),
    ("weekend_indr", BOOL),
)

D_CALENDAR_COMPACT = struct(
    ("date_id", LONG),
    ("day_num", SHORT),
    ("month_num", SHORT),
    ("month_name", STRING),
    ("year_num", SHORT),
)

# The sales fact as reports read it (the stored table adds a surrogate id and
# a day partition column).
SALES_COLUMNS = ["date_id", "item_id", "customer_id", "city_id", "quantity", "payment_amount"]
F_SALES = struct(
    ("id", LONG),
    ("date_id", LONG),
    ("item_id", LONG),
    ("customer_id", LONG),
    ("city_id", LONG),
    ("quantity", LONG),
    ("payment_amount", MONEY),
    ("part_key", LONG),
)

F_DAILY_SALES = struct(
    ("date_id", LONG),
    ("item_id", LONG),
    ("customer_id", LONG),
    ("price", MONEY),
    ("quantity", LONG),
    ("payment_amount", MONEY),
    ("part_key", LONG),
)
F_ACTIVITY = struct(
    ("activity_id", LONG), ("date_id", LONG), ("click_number", LONG), ("part_key", LONG)
)
F_RESEARCH = struct(
    ("date_id", LONG),
    ("item_id", LONG),
    ("customer_id", LONG),
    ("quantity", LONG),
    ("amount", MONEY),
    ("part_key", LONG),
)

RETENTION = T.StructType(
    [
        T.StructField("period_name", STRING, True),
        T.StructField("period_id", DATE, True),
        T.StructField("new_customers_count", LONG, True),
        T.StructField("new_customers_revenue", T.DecimalType(38, 2), True),
        T.StructField("returning_customers_count", LONG, True),
        T.StructField("returning_customers_revenue", T.DecimalType(38, 2), True),
        T.StructField("refunded_customer_count", LONG, True),
        T.StructField("customers_refunded", LONG, True),
    ]
)
