"""A small retail dataset of edge cases: nulls, skewed keys, duplicates, large IDs and values at the column limits.

All people, addresses and API responses are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

_LARGE_ID_BASE = 2**40
_USER_IDS = [11, -5, _LARGE_ID_BASE + 1, *range(100, 140)]
_PRODUCT_IDS = [90, _LARGE_ID_BASE + 2, *range(200, 225)]
_CATEGORIES = ["chef's tools", "CHEF'S TOOLS", "café & tea", "3d-printer supplies ", ""]
_START_DATE = date(2021, 11, 1)


class EdgeCaseDataset:
    """Seeded test data generator. `tables()` returns the rows for every table in a data folder."""

    def __init__(self, seed: int = 1):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        order_lines = self.with_copies([self.line() for _ in range(900)])
        return {
            "dim_date": [self.day(offset) for offset in range(440) if offset % 37],
            "dim_user": [
                self.stored_user(key, user_id)
                for key, user_id in enumerate(_USER_IDS[:30], start=1)
            ],
            "dim_product": [
                self.stored_product(key, id_)
                for key, id_ in enumerate(_PRODUCT_IDS[:18], start=1)
            ],
            "fact_orders": self.positioned(order_lines),
            "fact_orders_staging": self.with_copies(
                [self.staged_line() for _ in range(150)]
            ),
            "raw_users": self.delivered(
                [tuple(self.user().values()) for _ in range(150)]
            ),
            "raw_products": self.delivered(
                [tuple(self.product().values()) for _ in range(150)]
            ),
            "raw_carts": self.delivered([self.cart() for _ in range(200)]),
            "api_responses": self.with_copies(
                [self.response(response_id) for response_id in range(150)]
            ),
        }

    def one(self, *common, rare=()):
        """Return a random value from `common`, or occasionally None or a value from `rare`."""
        draw = self.random.random()
        return (
            None
            if draw < 0.07
            else self.random.choice(rare if rare and draw < 0.14 else common)
        )

    def skewed(self, values):
        """Return the first value with probability 1/3; otherwise sample using `one`."""
        return values[0] if self.random.random() < 1 / 3 else self.one(*values)

    def with_copies(self, rows):
        rows_with_duplicates = (
            rows + [rows[3]] * (len(rows) // 2) + self.random.sample(rows, 10)
        )
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def positioned(self, rows):
        numbered_rows = [
            (3 * index + _LARGE_ID_BASE * (index > len(rows) / 2), *row)
            for index, row in enumerate(rows)
        ]
        self.random.shuffle(numbered_rows)
        return numbered_rows

    def delivered(self, records):
        return self.positioned(
            [(*record, self.moment()) for record in self.with_copies(records)]
        )

    def moment(self):
        # The first day of this range has a one-hour daylight saving gap in the test time zone.
        minutes = 15 * self.random.randrange(300)
        return datetime(2024, 9, 29) + timedelta(
            minutes=minutes, microseconds=self.random.choice([0, 0, 1])
        )

    def day(self, offset):
        day = _START_DATE + timedelta(offset)
        parts = (
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            1,
            day.weekday(),
            "Day",
            day.weekday() > 4,
        )
        return int(f"{day:%Y%m%d}"), day, *map(self.one, parts), None, False, None

    def stored_user(self, user_key, user_id):
        email = self.one(f"{user_key // 2}@mail.example", rare=[""])
        phone = self.one(f"555-{(user_key + 1) // 2}", rare=["", "000-000-0000"])
        names = (
            ("guest", "checkout")
            if user_key == 1
            else (self.one("ana", "霧汐", ""), self.one("ko", " ko"))
        )
        coordinates = (
            self.one(*map(Decimal, ["0", "90", "-12.345678", "180.000001", "33.5"]))
            for _ in range(2)
        )
        username = self.one("u", "🌿" * 50, rare=["x" * 51])
        return (
            user_key,
            user_id,
            username,
            email,
            *names,
            phone,
            self.one("lyon", "Lyon", ""),
            "way",
            "007",
            *coordinates,
        )

    def stored_product(self, product_key, product_id):
        price = self.one(*map(Decimal, ["109.95", "2.50", "0", "-3.33", "99999999.99"]))
        category = self.one("Chef'S Tools", "Café & Tea", "Café & Tea ", "")
        rating = self.one(*map(Decimal, ["4.5", "1.1", "3.0"]))
        title = self.one("Mug", "mug", "", "🌿")
        return (
            product_key,
            product_id,
            title,
            price,
            category,
            self.one("tea"),
            "",
            rating,
            self.one(7),
        )

    def line(self):
        order_date = _START_DATE + timedelta(self.random.randrange(445))
        amounts = [
            Decimal(amount)
            for amount in ("109.95", "10.99", "98.96", "0.01", "0", "-2.50")
        ]
        return (
            self.skewed([7, -1, _LARGE_ID_BASE, *range(60, 360)]),
            self.one(int(f"{order_date:%Y%m%d}")),
            self.skewed(range(1, 34)),
            self.skewed(range(1, 21)),
            self.one(order_date),
            self.one(1, 2, 3, rare=[0, -1, 32767]),
            self.one(*amounts),
            self.one(*map(Decimal, [0, 5, 10])),
            *(self.one(*amounts) for _ in range(3)),
        )

    def staged_line(self):
        amounts = (
            self.one(2.675, -0.005, 10.0, rare=[99999999.994, 99999999.995, 1e10])
            for _ in range(4)
        )
        price, *derived_amounts = amounts
        order_date = self.one(date(2022, 12, 31), date(2023, 2, 1))
        return (
            *self.line()[:4],
            order_date,
            self.one(0, 1, -32768, rare=[32768]),
            price,
            self.one(5, rare=[1000]),
            *derived_amounts,
        )

    def user(self):
        lat, lng = (
            self.one(
                "1.2345675", " -7. ", "", "+.5", rare=["1e3", "n/a", "9999.9999995"]
            )
            for _ in range(2)
        )
        address = {
            "city": self.one("lyon", "", rare=["c" * 81]),
            "street": self.one("way", "lane"),
            "number": 1,
            "zipcode": self.one("007"),
            "geolocation": self.one({"lat": lat, "long": lng}),
        }
        return {
            "id": self.skewed(_USER_IDS),
            "email": self.one(
                "\u00a0Ana@Mail.example\x1f",
                "1@mail.example",
                rare=[" " + "e" * 100, "e" * 101],
            ),
            "username": self.one("u", "🌿" * 50, rare=["🌿" * 51]),
            "phone": self.one("555-1", ""),
            "name": self.one(
                {"firstname": self.one("ana"), "lastname": self.one("ko")}
            ),
            "address": self.one(address),
        }

    def product(self):
        return {
            "id": self.skewed(_PRODUCT_IDS),
            "title": self.one("Mug", " tea pot", rare=["t" * 201]),
            "price": self.one(
                109.95, 2.675, 2.67, 0.125, -1.005, rare=[99999999.99, 1e8, 1e300]
            ),
            "description": self.one("tea", "🌿" * 301),
            "category": self.one(*_CATEGORIES, rare=["c" * 81]),
            "image": self.one("https://img.example/1"),
            "rating": self.one(
                {
                    "rate": self.one(4.5, 4.45, 0.15, rare=[99.95]),
                    "count": self.one(7, 8),
                }
            ),
        }

    def cart(self):
        items = [
            self.one(
                (
                    self.skewed([*_PRODUCT_IDS, 1]),
                    self.one(1, 2, rare=[0, -1, 32767, 32768]),
                )
            )
            for _ in range(self.random.randrange(5))
        ]
        return (
            self.one(*range(150)),
            self.skewed([*_USER_IDS, 1]),
            self.one(self.moment()),
            self.one(items),
        )

    def cart_json(self):
        cart_id, user_id, _, items = self.cart()
        edge_case_dates = ["2024-02-30", "soon", "2024-05-01"]
        cart_date = self.one(
            "2024-09-29T03:00:00Z", "2024-05-01T09:30:00.25+02:00", rare=edge_case_dates
        )
        products = items and [
            item and {"productId": item[0], "quantity": item[1]} for item in items
        ]
        return {
            "id": cart_id,
            "userId": user_id,
            "date": cart_date,
            "products": self.one(products, rare=["none", {}]),
        }

    def loosened(self, value):
        """Return a copy of the JSON value, randomly dropping keys and converting numbers to strings."""
        if isinstance(value, dict):
            return {
                key: self.loosened(child)
                for key, child in value.items()
                if self.random.random() > 0.04
            }
        if isinstance(value, list):
            return [self.loosened(child) for child in value]
        return (
            str(value)
            if isinstance(value, int | float) and self.random.random() < 0.08
            else value
        )

    def response(self, response_id):
        endpoint, make_record = [
            ("/users", self.user),
            ("/products", self.product),
            ("/carts", self.cart_json),
        ][response_id % 3]
        malformed_records = ["deleted", 5, [1, [True]], {"tags": [{"a": None}]}]
        body = json.dumps(
            [
                self.one(self.loosened(make_record()), rare=malformed_records)
                for _ in range(self.random.randrange(8))
            ]
        )
        status = self.one(200, 200, 200, 304, 429)
        page = self.skewed(range(1, 25)) or _LARGE_ID_BASE
        return (
            response_id,
            endpoint,
            page,
            self.moment(),
            status,
            self.one(body, rare=[body[:-1], body + "]", "{}", ""]),
        )
