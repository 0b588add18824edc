"""Parse and flatten loosely typed JSON from the API.

Each function takes a DataFrame with a variant column named `element` and preserves its other columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_timestamp
from tillhouse.functions.text import normalize_email
from tillhouse.functions.variants import (
    as_integer,
    get_non_null_text,
    integer_at,
    is_object,
    loose_number_at,
    number_at,
    get_object_array,
    get_raw_text,
    text_at,
)
from tillhouse.operators.constraints import reject
from tillhouse.transforms.dimensions import clean_products

NOT_AN_OBJECT = "not an object"

_COORDINATES = {"lat": "address.geolocation.lat", "lng": "address.geolocation.long"}


def parse_users(elements: DataFrame) -> DataFrame:
    """Parse and validate users, without length limits or rounding. Missing text is ''; JSON nulls stay null except in email."""
    parsed = elements.withColumns(
        {
            "user_id": integer_at("element", "id"),
            "username": text_at("element", "username"),
            "email": normalize_email(get_non_null_text("element", "email")),
            "first_name": text_at("element", "name.firstname"),
            "last_name": text_at("element", "name.lastname"),
            "phone": text_at("element", "phone"),
            "city": text_at("element", "address.city"),
            "street": text_at("element", "address.street"),
            "zipcode": text_at("element", "address.zipcode"),
            **{
                name: loose_number_at("element", path)
                for name, path in _COORDINATES.items()
            },
        }
    )
    coordinate_presence = {
        name: get_non_null_text("element", path) != ""
        for name, path in _COORDINATES.items()
    }
    return _validate_parsed_records(parsed, "user_id", coordinate_presence)


def parse_products(elements: DataFrame) -> DataFrame:
    """Parse and validate products, without column limits. A price may be quoted and defaults to 0 if missing or null."""
    parsed = elements.withColumns(
        {
            "product_id": integer_at("element", "id"),
            "title": text_at("element", "title"),
            "price": loose_number_at("element", "price"),
            "category": get_non_null_text("element", "category"),
            "description": get_non_null_text("element", "description"),
            "image_url": text_at("element", "image"),
            "rating": number_at("element", "rating.rate"),
            "rating_count": number_at("element", "rating.count").try_cast("int"),
        }
    )
    return clean_products(
        _validate_parsed_records(
            parsed,
            "product_id",
            {"price": F.isnotnull(get_raw_text("element", "price"))},
        )
    )


def parse_carts(elements: DataFrame) -> DataFrame:
    """Parse carts into the cart feed's schema and validate them. Non-integer IDs and quantities become null."""

    def parse_item(item: Column) -> Column:
        product_id = as_integer(item["productId"])
        quantity = as_integer(item["quantity"])
        return F.struct(product_id.alias("product_id"), quantity.alias("quantity"))

    carts = elements.withColumns(
        {
            "id": integer_at("element", "id"),
            "user_id": integer_at("element", "userId"),
            "placed_at": utc_timestamp(get_raw_text("element", "date")),
            "products": F.transform(
                get_object_array("element", "products", "productId", "quantity"),
                parse_item,
            ),
        }
    )
    validated = reject(
        carts.selectExpr("*", "element AS record"),
        F.when(~is_object("element"), NOT_AN_OBJECT),
    )
    return validated.drop("element")


def _validate_parsed_records(
    parsed: DataFrame, id_column: str, numeric_field_presence: dict[str, Column]
) -> DataFrame:
    """Reject rows with a missing ID or a numeric field that is present but unparseable. Missing numbers default to 0."""
    missing_id_reason = F.when(is_object("element"), f"missing {id_column}").otherwise(
        NOT_AN_OBJECT
    )
    parse_errors = (
        F.when(F.isnull(name) & is_present, f"unreadable {name}")
        for name, is_present in numeric_field_presence.items()
    )
    validated = reject(
        parsed.selectExpr("*", "element AS record"),
        F.when(F.isnull(id_column), missing_id_reason),
        *parse_errors,
    )
    return validated.fillna(0.0, list(numeric_field_presence)).drop("element")
