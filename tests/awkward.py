"""Generate a small marketplace dataset of edge cases.

All data is synthetic, including the deliberately corrupted CSV records. It has frequent nulls in
nullable columns, skewed keys (one value holds about a third of the rows), orphaned foreign keys,
tied and boundary timestamps, and strings that are hard to parse or compare.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import DecimalType

from marketlens.sources.schemas import INT, MODEL_TABLES, TIME, Field, Table

EDGE_CASE_IDS = [
    "",
    " ",
    "A",
    "a",
    "a ",
    "é",
    "é",
    "￮",
    "😀",
    "NULL",
    'q"q',
    "c,c",
    "l\nl",
    "r\r\nr",
    "#x",
    "b\\",
]
STATES = ["SP", "sp", "RJ", "NA", "", "É", "S "]
CITIES = [
    "são paulo",
    "são paulo",
    "SÃO PAULO",
    "sao paulo ",
    "osasco",
    "",
    'd\'oeste, "alto"',
    "a\rb",
]
STATUSES = [
    "delivered",
    "Delivered",
    " delivered ",
    "shipped",
    "canceled",
    "Canceled",
    "unavailable",
    "created",
    "",
]
CATEGORIES = [
    "cama",
    "Cama",
    "óculos",
    "sem_tradução",
    "unknown",
    "",
    *(f"categoria_{n}" for n in range(9)),
]
REVIEW_PHRASES = [
    "Não recebi até hoje",
    "NÃO recebi",
    "veio com defeito",
    "ótimo produto 👍",
    "ok",
    "a1b2c3 pé-de-moleque",
    'tela de 7"',
    " ",
    "",
]

# Town centres: typical, neighbouring, on both sides of the antimeridian, near a pole and out of range.
CENTRES = [
    (-23.5, -46.6),
    (-23.1, -46.0),
    (-22.9, -43.2),
    (10, 179.8),
    (10, -179.8),
    (89.7, 0),
    (89.7, 170),
    (95, 20),
]

EDGE_CASE_TIMESTAMPS = [
    datetime(2022, 1, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 2, 28, 12),
    datetime(2023, 10, 1, 0, 30),
    datetime(2023, 11, 1),
    datetime(2023, 12, 1),
    datetime(2024, 2, 29, 8),
    datetime(2024, 3, 1),
]
EDGE_CASE_INTERVALS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=15),
    timedelta(hours=24, microseconds=-1),
    timedelta(hours=24),
    timedelta(hours=-12),
    timedelta(hours=-36),
    timedelta(days=7),
    timedelta(days=7, microseconds=1),
    timedelta(days=90),
]

BAD_INTS = [
    "3.5",
    "+1",
    " 1",
    "1 ",
    "1\n",
    "١",
    "-",
    "",
    "2147483648",
    "-2147483649",
    "9" * 45,
    "1e3",
    "NULL",
]
BAD_DECIMALS = [
    "12,50",
    ".5",
    "5.",
    "1e2",
    "NaN",
    "",
    "99999999999.995",
    "9" * 45,
    "-1" + "0" * 12,
]
BAD_TIMES = [
    "2023-02-30 10:00:00",
    "2023-02-03 24:00:00",
    "2023-02-03",
    "2023-02-03T10:00:00",
    "soon",
    "",
]
BAD_BYTES = [
    b"\xc3",
    b"\xe9",
    b"\x81",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x98",
    b"\x93x\x94",
]


class RandomValueGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def parent(self, ids):
        return self.maybe("nobody" if self.random() < 0.04 else self.skewed(ids), 0.04)

    def time(self) -> datetime:
        if self.random() < 0.3:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        return datetime(2023, 8, 1) + timedelta(
            days=self.randrange(280), hours=self.choice([0, 0, 9, 23])
        )

    def gap(self) -> timedelta:
        return (
            self.choice(EDGE_CASE_INTERVALS)
            if self.random() < 0.5
            else timedelta(hours=self.randrange(-60, 400))
        )

    def amount(self) -> Decimal | None:
        return self.maybe(
            Decimal(
                self.choice([0, 1, 1000, 1000, 2550, -300, self.randrange(90000)])
            ).scaleb(-2)
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = RandomValueGenerator(seed)
    zips = [f"{n:05d}" for n in range(40)] + ["", "00001 "]
    customer_ids, seller_ids, product_ids, order_ids = (
        [f"{prefix}{n}" for n in range(count)] + EDGE_CASE_IDS
        for prefix, count in (("c", 150), ("s", 14), ("p", 50), ("o", 300))
    )

    def make_address() -> tuple:
        return (
            rng.parent(zips),
            rng.maybe(rng.choice(CITIES)),
            rng.maybe(rng.skewed(STATES)),
        )

    def make_order(order_id: str) -> tuple:
        purchased_at = rng.time()
        delivered_at = purchased_at + rng.gap()
        timestamps = (
            purchased_at,
            purchased_at + rng.gap(),
            purchased_at + rng.gap(),
            rng.maybe(delivered_at),
            delivered_at - rng.gap(),
        )
        return (
            order_id,
            rng.parent(customer_ids),
            rng.maybe(rng.skewed(STATUSES)),
            *map(rng.maybe, timestamps),
        )

    def make_update(update_id: int) -> tuple:
        changed_at = rng.time()
        return (
            update_id,
            *make_order(rng.skewed([*order_ids[:60], "new1", "new2", ""])),
            changed_at,
            changed_at + rng.gap(),
        )

    def make_review(review_pk: int) -> tuple:
        message = ". ".join(rng.choices(REVIEW_PHRASES, k=rng.randint(1, 3)))
        comments = rng.maybe(rng.choice(REVIEW_PHRASES), 0.7), rng.maybe(message, 0.2)
        score = rng.maybe(rng.choice([0, 1, 1, 2, 3, 4, 5, 5, 9]))
        timestamps = rng.maybe(rng.choice(EDGE_CASE_TIMESTAMPS)), rng.maybe(rng.time())
        return (
            review_pk,
            rng.maybe(rng.skewed(["r0", "R0", "r1"])),
            rng.parent(order_ids),
            score,
            *comments,
            *timestamps,
        )

    def make_product(product_id: str) -> tuple:
        measurements = (rng.maybe(Decimal(rng.randrange(-1, 40))) for _ in range(4))
        return (
            product_id,
            rng.maybe(rng.skewed(CATEGORIES)),
            1,
            1,
            rng.maybe(1),
            *measurements,
        )

    updates = [make_update(update_id) for update_id in range(-5, 220)]
    return {
        "geolocation": _generate_geolocation_samples(rng, zips),
        "customers": [
            (
                customer_id,
                rng.skewed([*customer_ids[:90], *EDGE_CASE_IDS]),
                *make_address(),
            )
            for customer_id in customer_ids
        ],
        "sellers": [
            (seller_id, *make_address()) for seller_id in [*seller_ids, "idle"]
        ],
        "products": [
            *map(make_product, product_ids),
            ("resent", None, 1, None, 3, Decimal(30), None, None, None),
        ],
        "product_category_name_translation": [
            ("cama", "bed"),
            ("Cama", "Bed"),
            ("óculos", None),
            ("categoria_0", "bed"),
            ("categoria_1", ""),
        ],
        "marketplace_orders": [*map(make_order, order_ids)],
        "order_items": [
            (
                rng.parent(order_ids) or "o1",
                n,
                rng.parent(product_ids),
                rng.parent(seller_ids),
                rng.maybe(rng.time()),
            )
            + (rng.amount(), rng.amount())
            for n in range(800)
        ],
        "order_payments": [
            (
                rng.parent(order_ids) or "o1",
                n,
                rng.maybe(rng.choice(["card", "Card", "voucher", ""]), 0.2),
            )
            + (rng.maybe(rng.randrange(4)), rng.amount())
            for n in range(500)
        ],
        "order_reviews": [make_review(review_pk) for review_pk in range(-3, 600)],
        "order_updates": rng.sample(updates, len(updates))
        + [rng.skewed(updates) for _ in range(90)],
        "raw_csv_records": _generate_csv_records(rng),
    }


def _generate_geolocation_samples(
    rng: RandomValueGenerator, zips: list[str]
) -> list[tuple]:
    samples = []
    for _ in range(700):
        prefix = rng.skewed(zips[:-5] + zips[-2:])
        centre = CENTRES[zips.index(prefix) % len(CENTRES)]
        if prefix in zips[:3] and rng.random() < 0.1:
            centre = rng.choice([(0, 0), centre[::-1], (500, -700)])
        point = (
            rng.maybe(Decimal(f"{degrees + rng.uniform(-0.19, 0.19):.20f}"))
            for degrees in centre
        )
        samples.append(
            (
                rng.maybe(prefix),
                *point,
                rng.maybe(rng.choice(CITIES)),
                rng.maybe(rng.choice(STATES)),
            )
        )
    rounding_boundary_samples = [
        (zips[-5], Decimal(lat), Decimal(0))
        for lat in ("0.00000049999999999999", "0.0000005")
    ]
    return samples + samples[:100] + rounding_boundary_samples + [(zips[-4],)]


def _generate_csv_records(rng: RandomValueGenerator) -> list[tuple]:
    records = [
        ("products", "again.csv", 1, b"resent,,01,,3,30.001,,,"),
        ("sellers", "only a header.csv", 0, b"x"),
    ]
    for table in MODEL_TABLES:
        header = ",".join(column.name for column in table.csv_fields).encode()
        for name, error_rate in (
            ("clean", 0),
            ("dirty", 0.07),
            ("_a b+c%20=é/x", 0.03),
            ("headless", 0.03),
        ):
            file_name = name if name == "dirty" else f"{name}-{table.name}.csv"
            if name != "headless":
                records.append(
                    (
                        table.name,
                        file_name,
                        0,
                        rng.choice([b"", b"\xef\xbb\xbf"]) + header,
                    )
                )
            rows = [_generate_csv_record(rng, table, error_rate) for _ in range(22)]
            records += [
                (table.name, file_name, n, raw)
                for n, raw in enumerate(rows + rows[:3], start=1)
            ]
    windows_encoded_rows = [b"\xe9", b"w1,,s\xe3o \x80\x81,", b"w2,,,", b""]
    records += [
        ("sellers", "windows.csv", n, raw) for n, raw in enumerate(windows_encoded_rows)
    ]
    return [(record_id, *record) for record_id, record in enumerate(records, start=-20)]


def _generate_csv_record(
    rng: RandomValueGenerator, table: Table, error_rate: float
) -> bytes:
    values = [
        _value(rng, table, column, rng.random() < error_rate)
        for column in table.csv_fields
    ]
    if rng.random() < error_rate:
        values = rng.choice([values[:-1], [*values, None], [*values, "x"]])
    quote_all = rng.random() < 0.2

    def format_field(value: str | None) -> str:
        needs_quotes = value is not None and (
            quote_all or not value or any(char in value for char in ',"\r\n')
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    raw = ",".join(map(format_field, values)).encode()
    return (
        raw.replace(b"1", rng.choice(BAD_BYTES), 1)
        if rng.random() < error_rate
        else raw
    )


def _value(
    rng: RandomValueGenerator, table: Table, column: Field, inject_error: bool
) -> str | None:
    if rng.random() < (0.5 * inject_error if column.name in table.required else 0.1):
        return None
    if column.data_type == INT:
        return rng.choice(
            BAD_INTS if inject_error else ["1", "01", "2", "3", "-0", "5"]
        )
    if isinstance(column.data_type, DecimalType):
        return rng.choice(
            BAD_DECIMALS
            if inject_error
            else ["30", "30.00", "1.005", "-1.005", "-0.001", "0." + "1" * 44]
        )
    if column.data_type == TIME:
        return (
            rng.choice(BAD_TIMES) if inject_error else f"{rng.time():%Y-%m-%d %H:%M:%S}"
        )
    if inject_error and column.max_length:
        return "😀" * (column.max_length + rng.randrange(2))
    if column.name.endswith("_id") and rng.random() < 0.9:
        return f"{column.name[0]}{rng.randrange(90)}"
    return rng.choice(
        [
            text
            for text in EDGE_CASE_IDS + ["�", '"', "\n\n"]
            if len(text) <= (column.max_length or 9)
        ]
    )
