"""Flatten the typed user and product feeds into dimension rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import round_cents
from tillhouse.functions.text import normalize_email, title_case, truncate
from tillhouse.operators.constraints import filter_accepted, conform, init_validation
from tillhouse.operators.groups import get_latest_per_key
from tillhouse.operators.ordering import EVERY_ROW, number_rows
from tillhouse.schemas import DIM_PRODUCT, DIM_USER, TableSpec

MAX_DESCRIPTION_LENGTH = 300


def flatten_users(raw_users: DataFrame) -> DataFrame:
    """Flatten and clean users into unvalidated dim_user columns. Text defaults to '' and coordinates to 0."""
    flattened = init_validation(raw_users).selectExpr(
        "pos",
        "id AS user_id",
        "coalesce(username, '') AS username",
        "coalesce(email, '') AS email",
        "coalesce(name.firstname, '') AS first_name",
        "coalesce(name.lastname, '') AS last_name",
        "coalesce(phone, '') AS phone",
        "coalesce(address.city, '') AS city",
        "coalesce(address.street, '') AS street",
        "coalesce(address.zipcode, '') AS zipcode",
        "coalesce(nullif(address.geolocation.lat, ''), '0') AS lat",
        "coalesce(nullif(address.geolocation.long, ''), '0') AS lng",
        "reason",
        "record",
    )
    return flattened.withColumn("email", normalize_email("email"))


def flatten_products(raw_products: DataFrame) -> DataFrame:
    """Flatten and clean products into unvalidated dim_product columns. A missing rating stays null."""
    flattened = init_validation(raw_products).selectExpr(
        "pos",
        "id AS product_id",
        "coalesce(title, '') AS title",
        "coalesce(price, 0) AS price",
        "coalesce(category, '') AS category",
        "coalesce(description, '') AS description",
        "coalesce(image, '') AS image_url",
        "rating.rate AS rating",
        "rating.count AS rating_count",
        "reason",
        "record",
    )
    return clean_products(flattened)


def clean_products(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {
            "price": round_cents(F.col("price")),
            "category": title_case("category"),
            "description": truncate("description", MAX_DESCRIPTION_LENGTH),
        }
    )


def screen_users(raw_users: DataFrame) -> DataFrame:
    """Flatten users and cast them to the schema, setting `reason` for a missing ID or a constraint violation."""
    return conform(flatten_users(raw_users), DIM_USER)


def screen_products(raw_products: DataFrame) -> DataFrame:
    """Flatten products and cast them to the schema, setting `reason` for a missing ID or a constraint violation."""
    return conform(flatten_products(raw_products), DIM_PRODUCT)


def get_latest_accepted_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest record that passed validation for each natural key."""
    return get_latest_per_key(filter_accepted(records), [spec.natural_key], "pos")


def new_dimension(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a dimension from validated records only, assigning surrogate keys from 1 in arrival order."""
    numbered = number_rows(
        get_latest_accepted_records(records, spec), ["pos"], {spec.key: EVERY_ROW}
    )
    return numbered.rows.select(*spec.columns)
