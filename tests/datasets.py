"""Small registry datasets for tests. All people, passwords and corrupted values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.schema import RELATIONS

Rows = Sequence[tuple | dict]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "DEFAULT",
    "x\n",
    "a,b",
    '"quoted"',
    "back\\slash",
    "\r\n",
    "\t",
    "ž" * 11,
    "🚗",
    "nájdené ",
    "nájdené",
    "Policajt",
    "ban ",
    "long " * 300,
]
EDGE_CASE_NUMBERS = [
    "2.5",
    "-0.4",
    "-0.5",
    "+7",
    " 12 ",
    "007",
    "1e3",
    ".5",
    "5.",
    "3,5",
    "-3",
    "9999.5",
    "9999999999",
    "9999999999.5",
    "9" * 45,
    "0" * 45 + "4",
    "1." + "4" * 45,
    "5\n",
    "\t5",
    "٣",
]
EDGE_CASE_DATES = [
    "0001-01-01",
    "9999-12-31",
    "1582-10-10",
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "2025-1-7",
    "2025-01-07 08:30",
    "2025-01-07\n",
    "7.1.2025",
]


def to_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, rows: Rows, schema: str) -> DataFrame:
    """Create a DataFrame. `schema` is either a registry table name or a DDL string."""
    spark_schema = (
        RELATIONS[schema].schema if schema in RELATIONS else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(to_arrow_table(rows, spark_schema), spark_schema)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write every registry table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, relation in RELATIONS.items():
        table = to_arrow_table(tables.get(name, []), relation.schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def person_id(number: int) -> str:
    return f"800101{number:04d}"


def vin(number: int) -> str:
    return f"1TESTVIN000{number:06d}"


def person(number: int, **overrides: object) -> dict:
    """Build a valid citizen record, or an officer record if `badge_number` is set."""
    row = {
        "person_id": person_id(number),
        "first_name": "Testo",
        "last_name": f"Vymyslený{number}",
        "birth_date": date(1980, 1, 1),
        "address": f"Skúšobná {number}",
        "email": f"testo{number}@posta.example",
        "password": "made-up",
        "licence_classes": "B",
        "score": 0,
        "person_type": "občan",
    }
    if overrides.get("badge_number") is not None:
        row |= {
            "person_type": "policajt",
            "officer_rank": "čatár",
            "department": "hliadka",
        }
    return row | overrides


def vehicle(number: int, owner: int = 0, **overrides: object) -> dict:
    values = (
        vin(number),
        person_id(owner),
        "Model",
        "kombi",
        "sivá",
        2010,
        "spôsobilé",
        "E6",
    )
    return dict(zip(RELATIONS["vehicle"].columns, values)) | overrides


def fine(number: int, driver: int, points: int, **overrides: object) -> dict:
    values = (
        number,
        person_id(driver),
        person_id(0),
        "pás",
        points,
        30,
        date(2024, 1, 1),
        "D1",
    )
    return dict(zip(RELATIONS["fine"].columns, values)) | overrides


def theft(number: int, stolen: int = 0, **overrides: object) -> dict:
    values = (
        number,
        vin(stolen),
        person_id(0),
        date(2024, 1, 1),
        "Mesto",
        1000,
        "nenájdené",
    )
    return dict(zip(RELATIONS["theft"].columns, values)) | overrides


def penalty(
    driver: int, points: int | None, kind: str = "fine", **overrides: object
) -> dict:
    values = (
        kind,
        person_id(driver),
        person_id(0),
        "rýchlosť",
        points,
        30,
        date(2025, 1, 1),
        "D1",
    )
    return dict(zip(RELATIONS["penalty_feed"].columns, values)) | overrides


def to_feed_rows(rows: Sequence[dict], first_seq: int = 1) -> list[dict]:
    """Convert rows to the raw feed format: cast values to strings, add `seq` and `received_at`."""
    return [
        {name: None if value is None else str(value) for name, value in row.items()}
        | {"seq": seq, "received_at": datetime(2025, 1, 1) + timedelta(hours=seq % 97)}
        for seq, row in enumerate(rows, start=first_seq)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate registry tables of edge cases, keeping primary keys unique and non-null.

    Every grouping column is skewed, with one hot key in a third of the rows. The data includes
    orphaned foreign keys, negative or huge amounts, dates spanning ten thousand years, and
    near-identical strings.
    """
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    PEOPLE, VEHICLES = 60, 90
    PLACES = ["Žilina", " žilina ", "ŽILINA", "Zilina", "\tZ", "ｚ", "🚗", *"abcdefghi"]
    PLATES = [
        "BA1",
        *(f"BA{n}X{letter}" for n in range(9) for letter in "ABCDEFHI"),
        "ŽA1XA",
        "1",
        "A",
        "",
    ]

    def hot(self, values: Sequence) -> object:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def someone(self) -> str:
        return person_id(self.hot(range(self.PEOPLE + 8)))

    def some_vin(self) -> str:
        return vin(self.hot(range(self.VEHICLES + 8)))

    def day(self) -> date:
        if self.random() < 0.04:
            return self.choice(
                [date(1975, 3, 1), date(2014, 12, 30), date(2031, 1, 1), date.max]
            )
        return date(2022, 6, 1) + timedelta(days=self.hot(range(0, 960, 3)))

    def length(self) -> int:
        return self.choice([0, 1, 2, 3, 3, 4, 6, 6, 30, -5] * 9 + [9_999_999_999])

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-5, 5 * count), count - 1) + [2**40]

    def tables(self) -> dict[str, list[dict]]:
        return {
            "person": [self.person(n) for n in range(self.PEOPLE)] + self.namesakes(),
            "vehicle": [self.vehicle(n) for n in range(self.VEHICLES)],
            "registration": [self.registration(n) for n in self.ids(160)]
            + self.chain_of_sales(),
            "theft": [self.theft(n) for n in self.ids(120)],
            "fine": self.fines(),
            "ban": [self.ban(n) for n in self.ids(70)],
            "person_feed": self.feed("person_feed", self.new_people()),
            "vehicle_feed": self.feed(
                "vehicle_feed",
                [self.vehicle(self.hot(range(130, 80, -1))) for _ in range(150)],
            ),
            "registration_feed": self.feed(
                "registration_feed", [self.registration(0) for _ in range(150)]
            ),
            "theft_feed": self.feed("theft_feed", [self.theft(0) for _ in range(200)]),
            "penalty_feed": self.feed(
                "penalty_feed", [self.penalty() for _ in range(300)]
            ),
            "plate_request": self.delivered([self.request(n) for n in self.ids(400)]),
        }

    def person(self, number: int) -> dict:
        row = person(
            number,
            badge_number=number if number % 3 == 0 else None,
            score=self.choice([0, 0, 5, 10, 11, -30, None]) if number else -150,
            birth_date=self.choice([date(1980, 1, 1), date(2023, 7, 1)]),
            email=self.choice(
                ["nikto@b.example", "Nikto@B.Example", f"a{number}@b.example"]
            ),
            licence_classes=self.choice(
                [None, "", "B", "b, B ,a", " , ", "ž,none", "B,\tT"]
            ),
        )
        departments = ["dopravné oddelenie", "dopravné oddelenie ", None]
        return row | ({"department": self.hot(departments)} if number % 2 == 0 else {})

    def namesakes(self) -> list[dict]:
        return [
            self.person(n) | {"person_id": f"800101/{n:04d}"} for n in range(1, 30, 3)
        ]

    def vehicle(self, number: int) -> dict:
        return vehicle(
            number,
            owner_id=self.someone(),
            model=self.hot(["Šíp", "šíp", "Šíp ", *"ABCDEFGHIJKLMNOP"]),
            vehicle_type=self.hot(["kombi", "all", "unknown", "ťahač"]),
            production_year=self.choice([0, 1999, 2000, 2001, 2023, 9999]),
        )

    def registration(self, number: int) -> dict:
        foreign_keys = (self.some_vin(), self.someone(), self.someone())
        values = (number, *foreign_keys, self.day(), self.hot(self.PLATES))
        return dict(zip(RELATIONS["registration"].columns, values))

    def chain_of_sales(self) -> list[dict]:
        """Build an ownership chain connected to the main component and a longer, isolated one."""
        owners = [0, *range(200, 206), None, *range(300, 340)]
        return [
            self.registration(10_000 + 2 * sale_idx + offset)
            | {"vin": vin(500 + sale_idx), "owner_id": person_id(owner)}
            for sale_idx in range(len(owners) - 1)
            for offset, owner in enumerate(owners[sale_idx : sale_idx + 2])
            if owner is not None
        ]

    def theft(self, number: int) -> dict:
        return theft(
            number,
            vin=self.some_vin(),
            officer_id=self.someone(),
            theft_date=self.day(),
            place=self.hot(self.PLACES),
            damage=self.choice([0, 1, 500, 500, 70_000, 9_999_999_999, -4]),
            status=self.choice(["nájdené", "nenájdené", "nenájdené", "Nájdené"]),
        )

    def fines(self) -> list[dict]:
        rows = [
            fine(0, 0, self.choice([0, 0, 1, 1, 2, 3, 6, -2] * 20 + [9_999_999_999]))
            | {
                "driver_id": self.someone(),
                "officer_id": self.someone(),
                "reason": self.hot(
                    ["rýchlosť", "rýchlosť ", "státie", "Pás", "ｚ", "🚗", ""]
                ),
                "points_validity": self.length(),
                "fine_date": self.day(),
            }
            for _ in range(500)
        ]
        rows += self.choices(rows, k=40) + rows[:1] * 30
        return [
            row | {"fine_id": fine_id}
            for row, fine_id in zip(rows, self.ids(len(rows)))
        ]

    def ban(self, number: int) -> dict:
        values = (
            number,
            self.someone(),
            self.someone(),
            "súd",
            self.length(),
            self.day(),
        )
        return dict(zip(RELATIONS["ban"].columns, values))

    def penalty(self) -> dict:
        return penalty(
            0, self.choice([0, 1, 4]), self.choice(["fine"] * 4 + ["ban"])
        ) | {
            "driver_id": self.someone(),
            "officer_id": self.someone(),
            "duration": self.length(),
            "penalty_date": self.day(),
        }

    def new_people(self) -> list[dict]:
        """Generate random conflicts on both unique keys, plus a long chain of conflicting rows."""
        conflicting_rows = [
            person(
                self.hot(range(110, 50, -1)),
                badge_number=self.choice([None, self.hot(range(90, 50, -1))]),
                score=self.choice([None, "DEFAULT", 9]),
            )
            for _ in range(200)
        ]
        return conflicting_rows + [
            person(400 + (n + 1) // 2, badge_number=400 + n // 2) for n in range(60)
        ]

    def request(self, number: int) -> dict:
        raw_plates = [
            "ba1xa",
            "BA-1 XB",
            "BA1XZ",
            "BA1X",
            " - ",
            "žA1XA",
            "🚗A1XA",
            "B" * 300,
            None,
        ]
        # This range spans the start of daylight saving time in Bratislava, which skips an hour.
        requested_at = datetime(2024, 3, 30, 20) + timedelta(
            minutes=self.randrange(0, 3000, 10)
        )
        return {
            "request_id": number,
            "officer_id": self.choice([self.someone()] * 9 + [None]),
            "requested_at": self.choice(
                [requested_at] * 8 + [datetime(2022, 6, 1, 23, 59, 59), None]
            ),
            "plate": self.hot(self.PLATES + raw_plates * 3),
        }

    def feed(self, feed_name: str, rows: list[dict]) -> list[dict]:
        """Convert rows to the raw feed format and corrupt one field in a third of them."""
        feed_rows = to_feed_rows(rows, first_seq=2**33)
        for row in self.sample(feed_rows, len(feed_rows) // 3):
            field = self.choice(RELATIONS[feed_name].fields)
            type_edge_cases = (
                EDGE_CASE_NUMBERS
                if field.digits
                else EDGE_CASE_DATES if "date" in field.name else []
            )
            row[field.name] = self.choice(EDGE_CASE_TEXTS + 2 * type_edge_cases)
        return self.delivered(feed_rows)

    def delivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=10) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))
