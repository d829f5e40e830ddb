"""Schemas and validation rules for the registry's tables and feeds.

The definitions are declarative. `roadledger.registry.validation` compiles them into column
expressions, so a new rule or column only needs to be added here.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Stored values. Registry data is in Slovak.
CITIZEN = "občan"
OFFICER = "policajt"
FOUND = "nájdené"
NOT_FOUND = "nenájdené"
TRAFFIC_DEPARTMENT = "dopravné oddelenie"

# A fine that leaves the driver's score above the threshold triggers a ban with this reason.
BAN_THRESHOLD = 10
AUTOMATIC_BAN_REASON = "príliš vysoké skóre vodiča"

# Each pattern must match the whole value. A plate must contain a digit and none of G, O, Q, W.
BIRTH_NUMBER_PATTERN = "[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])/?[0-9]{3,4}"
EMAIL_PATTERN = "[a-zA-Z0-9.]+@[a-zA-Z]+[.][a-zA-Z]+"
VIN_PATTERN = "[0-9][A-Z0-9]{10}[0-9]{6}"
PLATE_PATTERN = "(?!.*[GOQW])[A-Z]*[0-9][A-Z0-9]*"

# Feed constants: the two penalty kinds and the sentinel for an omitted value.
FINE_KIND = "fine"
BAN_KIND = "ban"
DEFAULT_MARKER = "DEFAULT"

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        max_bytes: Maximum string length, in UTF-8 bytes.
        digits: Maximum number of digits after rounding to an integer.
        parent: Table that this column references as a foreign key.
        default: Value used when the column is omitted. An explicit null stays null.
        generated: Whether the registry generates the ID, in which case feeds exclude the column.
        only_when: A (column, value) condition. The field is ignored in rows that don't match.
    """

    name: str
    type: DataType = TEXT
    required: bool = True
    max_bytes: int | None = None
    digits: int | None = None
    non_negative: bool = False
    allowed: tuple[str, ...] = ()
    pattern: str | None = None
    parent: str | None = None
    unique: bool = False
    default: int | None = None
    generated: bool = False
    only_when: tuple[str, str] | None = None


@dataclass(frozen=True)
class Subtype:
    """Requires all `columns` to be non-null for type `having` and null for type `lacking`."""

    type_column: str
    having: str
    lacking: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Relation:
    """A named list of fields."""

    name: str
    fields: tuple[Field, ...]
    subtype: Subtype | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


class Feed(Relation):
    """A feed of insert requests: `seq` and `received_at`, then the fields as unvalidated strings.

    `seq` is the arrival order. Rows with the same `seq` are duplicate deliveries of one insert.
    """

    @property
    def schema(self) -> StructType:
        envelope = [
            StructField("seq", LONG),
            StructField("received_at", TimestampNTZType()),
        ]
        return StructType(envelope + [StructField(name, TEXT) for name in self.columns])


class Table(Relation):
    """A stored table whose first column is the primary key."""

    @property
    def key(self) -> str:
        return self.fields[0].name

    def feed(self) -> Feed:
        """Return the feed definition for inserts into this table."""
        input_fields = tuple(field for field in self.fields if not field.generated)
        return Feed(f"{self.name}_feed", input_fields, self.subtype)


PERSON = Table(
    "person",
    (
        Field("person_id", max_bytes=11, pattern=BIRTH_NUMBER_PATTERN, unique=True),
        Field("first_name", max_bytes=20),
        Field("last_name", max_bytes=20),
        Field("birth_date", DATE),
        Field("address", max_bytes=50),
        Field("email", max_bytes=50, pattern=EMAIL_PATTERN),
        Field("password", max_bytes=20),
        Field("licence_classes", required=False, max_bytes=30),
        Field("score", LONG, required=False, digits=10, default=0),
        Field("badge_number", LONG, required=False, digits=10, unique=True),
        Field("officer_rank", required=False, max_bytes=10),
        Field("department", required=False, max_bytes=30),
        Field("person_type", max_bytes=10, allowed=(CITIZEN, OFFICER)),
    ),
    Subtype(
        "person_type", OFFICER, CITIZEN, ("badge_number", "officer_rank", "department")
    ),
)

VEHICLE = Table(
    "vehicle",
    (
        Field("vin", max_bytes=17, pattern=VIN_PATTERN, unique=True),
        Field("owner_id", parent="person"),
        Field("model", max_bytes=30),
        Field("vehicle_type", max_bytes=20),
        Field("colour", max_bytes=20),
        Field("production_year", INT, digits=4),
        Field("roadworthiness", max_bytes=20),
        Field("emission_class", max_bytes=6),
    ),
)

REGISTRATION = Table(
    "registration",
    (
        Field("registration_id", LONG, generated=True),
        Field("vin", parent="vehicle"),
        Field("officer_id", parent="person"),
        Field("owner_id", parent="person"),
        Field("registration_date", DATE),
        Field("plate", max_bytes=8, pattern=PLATE_PATTERN),
    ),
)

THEFT = Table(
    "theft",
    (
        Field("theft_id", LONG, generated=True),
        Field("vin", parent="vehicle"),
        Field("officer_id", parent="person"),
        Field("theft_date", DATE),
        Field("place", max_bytes=50),
        Field("damage", LONG, digits=10, non_negative=True),
        Field("status", max_bytes=14, allowed=(FOUND, NOT_FOUND)),
    ),
)

FINE = Table(
    "fine",
    (
        Field("fine_id", LONG, generated=True),
        Field("driver_id", parent="person"),
        Field("officer_id", parent="person"),
        Field("reason", max_bytes=50),
        Field("points", LONG, digits=10, non_negative=True),
        Field("points_validity", LONG, digits=10, non_negative=True),
        Field("fine_date", DATE),
        Field("place", max_bytes=50),
    ),
)

BAN = Table(
    "ban",
    (
        Field("ban_id", LONG, generated=True),
        Field("driver_id", parent="person"),
        Field("officer_id", parent="person"),
        Field("reason", max_bytes=50),
        Field("duration", LONG, digits=10, non_negative=True),
        Field("ban_date", DATE),
    ),
)

# Store table that maps each automatic ban to the fine that triggered it.
BAN_CAUSE = Table("ban_cause", (BAN.field("ban_id"), FINE.field("fine_id")))

PERSON_FEED = PERSON.feed()
VEHICLE_FEED = VEHICLE.feed()
REGISTRATION_FEED = REGISTRATION.feed()
THEFT_FEED = THEFT.feed()

# Fines and manual bans share one feed because their relative order determines the ban IDs.
# For a fine, `duration` is the validity period of its points.
PENALTY_FEED = Feed(
    "penalty_feed",
    (
        Field("kind", allowed=(FINE_KIND, BAN_KIND)),
        FINE.field("driver_id"),
        FINE.field("officer_id"),
        FINE.field("reason"),
        replace(FINE.field("points"), only_when=("kind", FINE_KIND)),
        BAN.field("duration"),
        Field("penalty_date", DATE),
        replace(FINE.field("place"), only_when=("kind", FINE_KIND)),
    ),
)

# Plate lookup log. Rows with the same `request_id` are duplicate deliveries of one request.
PLATE_REQUEST = Relation(
    "plate_request",
    (
        Field("request_id", LONG),
        Field("officer_id", required=False),
        Field("requested_at", TimestampNTZType(), required=False),
        Field("plate", required=False),
    ),
)

# In dependency order: parent tables precede the tables that reference them.
TABLES = (PERSON, VEHICLE, REGISTRATION, THEFT, FINE, BAN)
FEEDS = (PERSON_FEED, VEHICLE_FEED, REGISTRATION_FEED, THEFT_FEED, PENALTY_FEED)
RELATIONS = {relation.name: relation for relation in (*TABLES, *FEEDS, PLATE_REQUEST)}
