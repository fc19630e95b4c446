"""Generators for a small synthetic warehouse and input files covering edge cases allowed in real data.

Every table is skewed, with one hot key holding a third of the rows. Keys are large, negative or sparse.
SCD Type 2 validity intervals overlap and start at any time of day, sales reference nonexistent dimension
versions, and some values are deliberately malformed.
"""

from __future__ import annotations

import csv
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.building import to_csv_bytes, make_raw_line
from tillhouse.tables import (
    CUSTOMERS,
    DEAD_LETTERS,
    INBOX_FILES,
    LEDGER,
    PRODUCTS,
    QUALITY_RULES,
    RAW_SALES,
    SALES,
    SALES_COLUMNS,
    STAGING,
    Table,
)

EDGE_CASE_CITIES = [
    "Malmö",
    "MALMÖ",
    "Malmo\u0308",
    "Malmo",
    "Malmo ",
    "Tromsø",
    "Tromso",
    "𝔘lm",
    "ﬁnspång",
    "",
]
CATEGORIES = ["Décor", "decor", "Toys, Games", "Tools"]
CUSTOMER_IDS = ["", "C1", "c1 ", "007", "7", *(f"c{number}" for number in range(40))]
PRODUCT_IDS = ["𝔭", "ﬁ", "P1", *(f"p{number}" for number in range(110))]
PRICES = [
    Decimal(text)
    for text in ("0.01", "1.00", "3.00", "9.00", "9.01", "10.00", "250.50")
]
INVALID_VALUES = {
    "transaction_id": [None, "", "NA", "nan", "1e5", "007"],
    "transaction_date": [
        None,
        "20250230",
        "2025011",
        "2025-01-05",
        " 20250105",
        "00000101",
        "２０２５０１０５",
    ],
    "first_name": [
        "None",
        " ",
        '"Bo"',
        'B"o',
        "back\\slash\\",
        "x" * 1100,
        "two\nlines",
    ],
    "city": ["N/A", "n/A", "A, B", "#1"],
    "price": [
        "5d",
        "1e2",
        " 7.005 ",
        "+.5",
        "5.",
        "1e8",
        "99999999.995",
        "12,50",
        "inf",
        "1_0",
        "٣",
        "7\n",
    ],
    "quantity": ["2.9", "+1", "1e1", "25e-1", "2147483648", "0x1F", ".", " 3 "],
    "load_timestamp": [
        "2025-01-31T23:59:59",
        "2025-01-31 24:00:00",
        "2025-01-31",
        "2025-01-31 10:00:00.5",
    ],
}


class _RandomGenerator(random.Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def sometimes(self, probability: float, value, default=None):
        return value if self.random() < probability else default

    def keys(self, count: int) -> list[int]:
        return sorted(
            self.sample(range(-(2**40), 2**60), count - 2) + [-(2**41), 2**60]
        )

    def moment(self, start: datetime, days: int) -> datetime:
        offset_micros = self.choice([0, 0, 0, 1, 43_200_500_000])
        return start + timedelta(days=self.randrange(days), microseconds=offset_micros)


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[dict]]:
    rng = _RandomGenerator(seed)
    customers = _generate_history(
        rng, "customer", CUSTOMER_IDS, 150, _generate_customer
    )
    products = _generate_history(rng, "product", PRODUCT_IDS, 400, _generate_product)
    tables = {
        CUSTOMERS: customers,
        PRODUCTS: products,
        SALES: _sales(rng, customers, products),
        STAGING: _generate_staging_rows(rng, customers, products),
        RAW_SALES: _generate_raw_lines(rng),
        INBOX_FILES: _generate_inbox_files(rng),
        DEAD_LETTERS: _generate_dead_letters(rng),
        LEDGER: _generate_ledger(rng),
        QUALITY_RULES: [],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_customer(dice: _RandomGenerator) -> dict:
    email = dice.choice(
        [
            "a{}@x.example",
            " A{}@X.example",
            "Ä{}@x.example",
            "ä{}@x.example",
            "no-at",
            " ",
        ]
    )
    first_name = dice.choice(["Bo", "bo"])
    city = dice.choice(EDGE_CASE_CITIES)
    return {
        "first_name": first_name,
        "city": city,
        "email": email.format(dice.randrange(30)),
    }


def _generate_product(dice: _RandomGenerator) -> dict:
    return {
        "name": dice.choice(["Mug", "mug"]),
        "price": dice.choice(PRICES),
        "category": dice.skewed(CATEGORIES),
    }


def _generate_history(
    dice: _RandomGenerator, dimension: str, ids: list[str], count: int, make_attrs
) -> list[dict]:
    versions, last_by_id = [], {}
    for surrogate_key in dice.keys(count):
        natural_key = dice.skewed(ids)
        previous = last_by_id.get(natural_key)
        period = (
            (previous["start_date"] - timedelta(8), 40)
            if previous
            else (datetime(2022, 12, 1), 400)
        )
        start = dice.moment(*period)
        attrs = previous if previous and dice.random() < 0.3 else make_attrs(dice)
        end = dice.sometimes(0.05, dice.moment(start, 900))
        validity = {
            "start_date": start,
            "end_date": end,
            "is_current": dice.random() < 0.9,
        }
        if previous and dice.random() < 0.9:
            previous |= {
                "end_date": dice.sometimes(0.9, start, dice.moment(start, 60)),
                "is_current": False,
            }
        last_by_id[natural_key] = {
            **attrs,
            f"{dimension}_sk": surrogate_key,
            f"{dimension}_id": natural_key,
            **validity,
        }
        versions.append(last_by_id[natural_key])
    return versions


def _sales(
    dice: _RandomGenerator, customers: list[dict], products: list[dict]
) -> list[dict]:
    customer_keys = [row["customer_sk"] for row in customers] + [5]
    product_keys = [row["product_sk"] for row in products] + [5, 6]
    bundle = dice.sample(product_keys, 5)
    baskets = [
        [dice.skewed(product_keys) for _ in range(dice.randint(1, 3))]
        for _ in range(300)
    ]
    baskets += [dice.sample(bundle, 4) for _ in range(16)] + [
        dice.sample(product_keys, 230) for _ in range(3)
    ]
    sales = []
    for basket in baskets:
        day = date(2022, 12, 20) + timedelta(
            dice.choice([*range(150), *range(220, 760)])
        )
        loaded_at = dice.moment(
            datetime(day.year, day.month, day.day) - timedelta(1),
            dice.choice([2, 4, 40]),
        )
        basket_fields = {
            "customer_sk": dice.skewed(customer_keys),
            "sale_date": day,
            "loaded_at": loaded_at,
        }
        for key in basket:
            amount = dice.sometimes(0.002, Decimal("99999999.99"), dice.choice(PRICES))
            sales.append(
                {
                    **basket_fields,
                    "product_sk": key,
                    "amount": amount,
                    "quantity": dice.randint(1, 3),
                }
            )
    sale_ids = dice.keys(len(sales))
    dice.shuffle(sale_ids)
    return [
        {**sale, "sale_id": sale_ids[i], "transaction_id": f"t{i}"}
        for i, sale in enumerate(sales)
    ]


def _generate_staging_rows(
    dice: _RandomGenerator, customers: list[dict], products: list[dict]
) -> list[dict]:
    existing_by_id = {row["customer_id"]: row for row in customers} | {
        row["product_id"]: row for row in products
    }
    rows = []
    for key in dice.keys(500):
        customer_id = dice.skewed([*CUSTOMER_IDS, "new"])
        product_id = dice.skewed([*PRODUCT_IDS, "new"])
        customer = dice.sometimes(
            0.9, existing_by_id.get(customer_id)
        ) or _generate_customer(dice)
        product = dice.sometimes(
            0.9, existing_by_id.get(product_id)
        ) or _generate_product(dice)
        row = {
            "transaction_id": dice.sometimes(
                0.3, "again", f"t{dice.randrange(1200, 2500)}"
            ),
            "transaction_date": date(2024, 12, 29) + timedelta(dice.randrange(12)),
            "customer_id": customer_id,
            "first_name": dice.sometimes(0.1, "Renamed", customer["first_name"]),
            "city": dice.sometimes(0.05, customer["city"].swapcase(), customer["city"]),
            "email": customer["email"],
            "product_id": product_id,
            "product_name": product["name"],
            "product_category": dice.sometimes(0.1, "Moved", product["category"]),
            "price": dice.sometimes(
                0.05,
                dice.choice([Decimal(0), Decimal("-4.5"), Decimal(10**7)]),
                product["price"],
            ),
            "quantity": dice.choice([1, 2, 3, 1, 2, 3, 1000, 1001, 0, -1]),
            "load_timestamp": dice.moment(datetime(2025, 1, 10), 6),
        }
        rows.append(
            {"raw_id": key}
            | {name: dice.sometimes(0.99, value) for name, value in row.items()}
        )
    return rows


def _generate_dirty_lines(
    dice: _RandomGenerator, count: int, start_date: date
) -> list[dict]:
    """Generate raw rows with some malformed values, using new customer and product IDs so most files can load."""
    lines = []
    for _ in range(count):
        row = make_raw_line(
            dice.sometimes(0.3, "again", f"t{dice.randrange(1200, 2000)}"),
            f"{start_date + timedelta(dice.randrange(4)):%Y%m%d}",
            customer_id=dice.skewed([f"k{number}" for number in range(20)]),
            product_id=dice.skewed([f"q{number}" for number in range(20)]),
            first_name=dice.sometimes(0.1, "Bo", "Ada"),
            city=dice.sometimes(0.1, "Malmö", "Lund"),
            product_category=dice.sometimes(0.1, "Tools", "Kitchen"),
        )
        lines.append(
            row
            | {
                name: dice.choice(values)
                for name, values in INVALID_VALUES.items()
                if dice.random() < 0.07
            }
        )
    return lines


def _generate_raw_lines(dice: _RandomGenerator) -> list[dict]:
    def generate_batch(start_day: int, *extra_lines: dict) -> list[dict]:
        return _generate_dirty_lines(dice, 60, date(2025, 3, start_day)) + list(
            extra_lines
        )

    files = {
        "raw_sales_1.csv": generate_batch(5),
        "raw_sales_2 (a+b) 100%.csv": generate_batch(5),
        "raw_sales_3[gate].csv": generate_batch(
            9, make_raw_line("g", "20250309", email="ada@shop.example\n")
        ),
        "raw_sales_4 late.csv": generate_batch(1),
        "raw_sales_5.csv": [make_raw_line("d", "1.3.2025")],
        "raw_sales_6 ö.csv": generate_batch(12),
        "raw_sales_7.csv": generate_batch(
            15, make_raw_line("big", "20250315", price="99999999", quantity="2")
        ),
        "raw_sales_8.csv": generate_batch(18),
        "Raw_sales_9.csv": generate_batch(20),
    }
    lines = [{**row, "file_name": name} for name, rows in files.items() for row in rows]
    return [{**row, "line_id": key} for row, key in zip(lines, dice.keys(len(lines)))]


def _generate_inbox_files(dice: _RandomGenerator) -> list[dict]:
    header = to_csv_bytes([])
    contents = [
        b"",
        b"\r\n\n",
        b"\xef\xbb\xbf",
        header,
        header.decode().encode("utf-16"),
    ]
    contents += [b"a,b\n1,2\n", b" \n" + header]
    contents += [
        header + b'1,"never closed\n2,3\n',
        header + b"," * 12,
        header.replace(b"city", b"email"),
    ]
    contents += [
        header.replace(b"city", b'"CITY",\xc3\x96l'),
        header + b'a"b,"c"d"e,"""",\\"\n\n""\n \nx\ry\r\n',
    ]
    for number in range(24):
        columns = dice.sometimes(0.3, dice.sample(SALES_COLUMNS, 12), SALES_COLUMNS)
        dialect = {
            "lineterminator": dice.choice(["\n", "\r\n"]),
            "quoting": dice.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        }
        lines = _generate_dirty_lines(
            dice,
            100 if number == 0 else 8,
            date(2025, 1, 1) + timedelta(dice.randrange(60)),
        )
        lines += dice.sometimes(0.2, [make_raw_line("g", quantity="1001")], [])
        head, _, body = to_csv_bytes(lines, columns, **dialect).partition(b"\n")
        head = dice.choice(
            [
                head,
                head.upper().replace(b"_", b" "),
                b"\xef\xbb\xbf\n" + head.replace(b"_", b"-"),
            ]
        )
        contents.append(
            head
            + b"\n"
            + dice.choice([body, body.rstrip(b"\r\n"), b"\r\n" + body + b"\n"])
        )
    names = [f"raw_sales_{number}.csv" for number in range(len(contents))]
    misnamed_files = dict.fromkeys(
        ["_raw_sales.csv", ".hidden", "raw_sales.CSV", "raw_sales.csv.gz"], header
    )
    files = (
        dict(zip(names, contents))
        | misnamed_files
        | {"raw_sales {ö} 1+1%20.csv": contents[-1]}
    )

    def generate_month_boundary_timestamp() -> datetime:
        return datetime(2025, dice.randint(1, 3), 1) - dice.choice(
            [timedelta(0), timedelta(seconds=1)]
        )

    return [
        {
            "file_name": name,
            "file_bytes": content,
            "modified_at": generate_month_boundary_timestamp(),
        }
        for name, content in files.items()
    ]


def _generate_dead_letters(dice: _RandomGenerator) -> list[dict]:
    invalid_price_reason = 'empty or wrong data in "price" column'
    return [
        make_raw_line(
            dice.skewed(
                [
                    "again",
                    "nan",
                    "",
                    None,
                    *(f"t{number}" for number in range(1300, 1400)),
                ]
            ),
            dice.choice(
                [
                    "2023-06-01",
                    "2024-02-29",
                    "2024-11-30",
                    "2023-02-29",
                    "2024-1-5",
                    "NaT",
                ]
            ),
            product_id=dice.skewed(PRODUCT_IDS),
            price="nan",
            quantity=dice.choice(
                ["1", "2.9", "1000.5", "003", "0.9", "1001", "-1", "1e1"]
            ),
            load_timestamp=dice.skewed(
                ["2024-05-01 10:00:00", "2024-13", "soon", "NaT", None]
            ),
        )
        | {
            "raw_id": key,
            "rejection_reason": dice.choice(
                [invalid_price_reason] * 4 + ["unknown", None]
            ),
        }
        for key in dice.keys(400)
    ]


def _generate_ledger(dice: _RandomGenerator) -> list[dict]:
    months = [datetime(2024, 3, 1), datetime(2024, 4, 1)]
    return [
        {
            "id": key,
            "file_name": dice.skewed(
                [*(f"raw_sales_{number}.csv" for number in range(0, 120, 2)), None]
            ),
            "status": dice.choice(["failed"] * 5 + ["success"] * 3 + ["FAILED", None]),
            "error_message": dice.choice(["", "𝔵" * 400, "two\nlines", None]),
            "processed_at": dice.sometimes(0.95, dice.moment(dice.choice(months), 15)),
        }
        for key in dice.keys(300)
    ]
