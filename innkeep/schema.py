"""Schemas and constraints for the eleven record tables, the desk log and desk scripts.

The definitions are declarative and shared by the load, data quality checks, desk jobs and
cascading deletes, so each constraint is defined only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(18, 0)
# A booking total is nights times cost, so tables that hold bookings need higher precision.
WIDE_MONEY = DecimalType(38, 0)
DATE = DateType()
TIME = TimestampNTZType()

# Allowed values for enum columns.
GENDERS = ("male", "female", "another")
CUSTOMER_STATUSES = ("VIP", "Basic", "Regular")
JOB_TITLES = ("Receptionist", "Cleaner", "Cook", "Guard", "Bellboy")
ACCESS_LEVELS = ("LOW", "MEDIUM", "HIGH")
PAYMENT_METHODS = ("cash", "card")
PAYMENT_STATUSES = ("Pending", "Completed", "Failed")
SERVICE_NAMES = ("Room Cleaning", "Breakfast", "Spa Access", "Gym Access", "Wi-Fi")

# Regexes that values must match when cast to string. `\z` rejects a trailing newline.
PHONE_FORMAT = r"\A\+[0-9]{12}\z"
PASSPORT_FORMAT = r"\A[0-9]{9}\z"
COUNTRY_FORMAT = r"\A[a-zA-Z]{2}\z"
ROOM_NUMBER_FORMAT = r"\A[0-9]{3}"
CURRENCY_FORMAT = r"\A[a-zA-Z]{3}"


@dataclass(frozen=True)
class Default:
    """Default for a column omitted from an insert: a constant or a column of the log entry."""

    value: str | int | None = None
    log_column: str | None = None


@dataclass(frozen=True)
class Bounds:
    """An inclusive range constraint. A bound is a number or the name of another column."""

    name: str
    low: int | str
    high: int | None = None


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `log_column` is set for ID fields and names the desk log column that holds the ID. All other
    values are stored as text in the entry's payload.
    """

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    allowed: tuple | None = None
    pattern: str | None = None
    bounds: Bounds | None = None
    default: Default | None = None
    log_column: str | None = None
    parent: str | None = None
    cascades: bool = False


@dataclass(frozen=True)
class Table:
    """A record table. The first `key_size` columns are its primary key, generated if `identity`."""

    name: str
    fields: tuple[Field, ...]
    key_size: int = 1
    identity: bool = False

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_size]

    @property
    def id(self) -> str:
        """Name of the first column, which is the full primary key except in link tables."""
        return self.fields[0].name

    @property
    def is_link(self) -> bool:
        return self.key_size == 2

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def payload_fields(self) -> list[Field]:
        return [field for field in self.fields if not field.log_column]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _text_field(name: str, max_length: int, **constraints) -> Field:
    return Field(name, TEXT, max_length=max_length, **constraints)


def _optional_text_field(
    name: str, max_length: int, default: str | None, **constraints
) -> Field:
    return _text_field(
        name, max_length, required=False, default=Default(default), **constraints
    )


def _id(name: str, log_column: str | None = None, **constraints) -> Field:
    return Field(name, ID, log_column=log_column or name, **constraints)


_CUSTOMER_ID_FIELD = _id(
    "customer_id", "person_id", parent="hotel_customer", cascades=True
)
_SERVICE_ID_FIELD = _id("service_id", parent="hotel_service", cascades=True)

_RECORD_TABLES = (
    Table(
        "person",
        (
            _id("person_id"),
            _text_field("name", 20),
            _text_field("surname", 30),
            _text_field("contact_number", 13, pattern=PHONE_FORMAT),
            Field("age", INT, bounds=Bounds("min_age", 18)),
            _text_field("gender", 8, allowed=GENDERS),
            Field("date_of_birth", DATE),
        ),
        identity=True,
    ),
    Table(
        "hotel_customer",
        (
            _id("customer_id", "person_id", parent="person"),
            Field("pas_number", ID, pattern=PASSPORT_FORMAT),
            _optional_text_field("status", 10, "Basic", allowed=CUSTOMER_STATUSES),
            _text_field("citizenship", 2, pattern=COUNTRY_FORMAT),
        ),
    ),
    Table(
        "personnel",
        (
            _id("personnel_id", "person_id", parent="person"),
            _text_field("job_title", 20, allowed=JOB_TITLES),
            _optional_text_field("access_level", 20, "LOW", allowed=ACCESS_LEVELS),
        ),
    ),
    Table(
        "room_type",
        (
            _id("type_id"),
            _text_field("name", 20),
            Field("capacity", INT),
            Field("pet_friendly", INT, default=Default(0)),
            Field("smoke_friendly", INT, default=Default(0)),
            _optional_text_field("description", 100, None),
        ),
        identity=True,
    ),
    Table(
        "room",
        (
            _id("room_number", pattern=ROOM_NUMBER_FORMAT),
            Field("floor", INT, bounds=Bounds("floor_range", 0, 9)),
            Field("cost", MONEY),
            Field("is_reserved", INT, allowed=(0, 1), default=Default(0)),
            _optional_text_field("description", 100, None),
            _id("room_type_id", "type_id", parent="room_type"),
        ),
    ),
    Table(
        "hotel_service",
        (
            _id("service_id"),
            _text_field("name", 20, allowed=SERVICE_NAMES),
            Field("price", MONEY),
            _optional_text_field(
                "required_status", 10, "Basic", allowed=CUSTOMER_STATUSES
            ),
        ),
        identity=True,
    ),
    Table(
        "reservation",
        (
            _id("reservation_id"),
            _CUSTOMER_ID_FIELD,
            Field("arrival", DATE),
            Field("departure", DATE, bounds=Bounds("date_order", "arrival")),
            Field("total", MONEY),
            Field("people_amount", INT),
        ),
        identity=True,
    ),
    Table(
        "payment",
        (
            _id("payment_id"),
            Field("amount", MONEY),
            Field(
                "pay_time",
                TIME,
                required=False,
                default=Default(log_column="entered_at"),
            ),
            _text_field("method", 4, allowed=PAYMENT_METHODS),
            _text_field("status", 10, allowed=PAYMENT_STATUSES),
            _text_field("currency", 3, pattern=CURRENCY_FORMAT),
            _CUSTOMER_ID_FIELD,
        ),
        identity=True,
    ),
    Table("service_customer", (_SERVICE_ID_FIELD, _CUSTOMER_ID_FIELD), key_size=2),
    Table(
        "service_personnel",
        (
            _SERVICE_ID_FIELD,
            _id("personnel_id", "person_id", parent="personnel", cascades=True),
        ),
        key_size=2,
    ),
    Table(
        "reservation_room",
        (
            _id("reservation_id", parent="reservation", cascades=True),
            _id("room_id", "room_number", parent="room", cascades=True),
        ),
        key_size=2,
    ),
)

TABLES = {table.name: table for table in _RECORD_TABLES}


def _get_dependency_depth(table: Table) -> int:
    return max(
        (_get_dependency_depth(TABLES[fk.parent]) + 1 for fk in table.foreign_keys),
        default=0,
    )


# Table names grouped by foreign key depth. Each level depends only on earlier levels.
DEPENDENCY_LEVELS = [
    [table.name for table in tables]
    for _, tables in groupby(
        sorted(_RECORD_TABLES, key=_get_dependency_depth), key=_get_dependency_depth
    )
]

DESK_LOG_SCHEMA = (
    StructType()
    .add("entry_id", ID)
    .add("entered_at", TIME)
    .add("verb", TEXT)
    .add("entity", TEXT)
    .add("person_id", ID)
    .add("type_id", ID)
    .add("room_number", ID)
    .add("payment_id", ID)
    .add("service_id", ID)
    .add("reservation_id", ID)
    .add("new_room_number", ID)
    .add("new_service_id", ID)
    .add("arrival", DATE)
    .add("departure", DATE)
    .add("people_amount", INT)
    .add("payload", TEXT)
)

# Instead of giving a row's ID, a script can reference the entry that will generate that ID.
SCRIPT_REFERENCES = {
    "person_id": "person_entry",
    "reservation_id": "reservation_entry",
    "payment_id": "payment_entry",
}
_SCRIPT_ONLY_COLUMNS = [*SCRIPT_REFERENCES.values(), "new_person_id"]
DESK_SCRIPT_SCHEMA = StructType(
    [*DESK_LOG_SCHEMA, *(StructField(name, ID) for name in _SCRIPT_ONLY_COLUMNS)]
)

SCHEMAS = {name: table.schema for name, table in TABLES.items()}
SCHEMAS |= {"desk_log": DESK_LOG_SCHEMA, "desk_script": DESK_SCRIPT_SCHEMA}

# Entry IDs act as logical timestamps. Existing rows are valid from MIN_ENTRY_ID, and rows that
# are never deleted are valid until MAX_ENTRY_ID.
MIN_ENTRY_ID = -(2**63)
MAX_ENTRY_ID = 2**63 - 1
