"""Schemas of the warehouse tables and their inputs."""

import re
from collections.abc import Mapping
from dataclasses import dataclass


def max_length(declared_type: str) -> int | None:
    """Return the length limit of a `varchar(n)` type, or None for any other type."""
    match = re.fullmatch(r"varchar\((\d+)\)", declared_type)
    return int(match[1]) if match else None


def spark_type(declared_type: str) -> str:
    """Map a declared column type to its Spark type. Length limits are checked at load time."""
    return "string" if max_length(declared_type) else declared_type


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema and constraints of a warehouse table. The first column is the primary key."""

    name: str
    columns: Mapping[str, str]
    natural_key: str | None = None
    required: tuple[str, ...] = ()
    updatable: tuple[str, ...] = ()
    dimensions: tuple["TableSpec", ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def unique_keys(self) -> tuple[str, ...]:
        return (self.key, self.natural_key) if self.natural_key else (self.key,)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {spark_type(declared_type)}"
            for name, declared_type in self.columns.items()
        )


# The four warehouse tables, declared with their database column types and limits.
DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "year": "smallint",
        "quarter": "smallint",
        "month": "smallint",
        "month_name": "varchar(10)",
        "week_of_year": "smallint",
        "day_of_week": "smallint",
        "day_name": "varchar(10)",
        "is_weekend": "boolean",
        "is_month_start": "boolean",
        "is_month_end": "boolean",
        "is_quarter_end": "boolean",
    },
    required=("full_date",),
)

DIM_USER = TableSpec(
    "dim_user",
    {
        "user_key": "bigint",
        "user_id": "bigint",
        "username": "varchar(50)",
        "email": "varchar(100)",
        "first_name": "varchar(50)",
        "last_name": "varchar(50)",
        "phone": "varchar(30)",
        "city": "varchar(80)",
        "street": "varchar(100)",
        "zipcode": "varchar(20)",
        "lat": "decimal(10,6)",
        "lng": "decimal(10,6)",
    },
    natural_key="user_id",
    required=("user_id",),
    updatable=("email", "city", "phone"),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    {
        "product_key": "bigint",
        "product_id": "bigint",
        "title": "varchar(200)",
        "price": "decimal(10,2)",
        "category": "varchar(80)",
        "description": "string",
        "image_url": "string",
        "rating": "decimal(3,1)",
        "rating_count": "int",
    },
    natural_key="product_id",
    required=("product_id",),
    updatable=("price", "rating", "rating_count"),
)

DIMENSIONS = (DIM_DATE, DIM_USER, DIM_PRODUCT)

FACT_ORDERS = TableSpec(
    "fact_orders",
    {
        "order_line_id": "bigint",
        "order_id": "bigint",
        "date_key": "bigint",
        "user_key": "bigint",
        "product_key": "bigint",
        "order_date": "date",
        "quantity": "smallint",
        "unit_price": "decimal(10,2)",
        "discount_pct": "decimal(5,2)",
        "discount_amt": "decimal(10,2)",
        "net_price": "decimal(10,2)",
        "revenue": "decimal(12,2)",
    },
    dimensions=DIMENSIONS,
)

# In load order: each table comes after the tables its foreign keys reference.
TABLES = (*DIMENSIONS, FACT_ORDERS)

# In the three raw feeds, `pos` is the ingestion order and a null represents a missing JSON key.
INPUT_SCHEMAS = {
    "api_responses": """
        response_id bigint, endpoint string, page_no bigint, requested_at timestamp_ntz, status int, body string
    """,
    "raw_users": """
        pos bigint, id bigint, email string, username string, phone string,
        name struct<firstname:string, lastname:string>,
        address struct<
            city:string, street:string, number:int, zipcode:string, geolocation:struct<lat:string, long:string>
        >,
        fetched_at timestamp_ntz
    """,
    "raw_products": """
        pos bigint, id bigint, title string, price double, description string, category string, image string,
        rating struct<rate:double, count:int>, fetched_at timestamp_ntz
    """,
    "raw_carts": """
        pos bigint, id bigint, user_id bigint, placed_at timestamp_ntz,
        products array<struct<product_id:bigint, quantity:int>>, fetched_at timestamp_ntz
    """,
    "fact_orders_staging": """
        order_id bigint, date_key bigint, user_key bigint, product_key bigint, order_date date, quantity bigint,
        unit_price double, discount_pct bigint, discount_amt double, net_price double, revenue double
    """,
}

QUARANTINE_SCHEMA = "source string, reason string, record string"

# One row per load: quality check results, a summary of the order lines written, and dimension change counts.
LOAD_REPORT_SCHEMA = """
    load_id string, status string, negative_revenue bigint, zero_quantity bigint, missing_user_keys bigint,
    missing_product_keys bigint, missing_date_keys bigint, line_items bigint, orders bigint, users bigint,
    products bigint, total_revenue decimal(32,2), avg_order_value double, first_date date, last_date date,
    dates_added bigint, users_inserted bigint, users_updated bigint, products_inserted bigint, products_updated bigint
"""
