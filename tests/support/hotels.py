"""Small hotel test datasets. All names, phones, passports and malformed payloads are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from innkeep.schema import SCHEMAS, SCRIPT_REFERENCES, TABLES


def write_table(path, table_name, rows):
    """Write rows, given as dicts or as tuples of the leading columns, to one Parquet file."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_hotel(folder, **tables):
    """Write a source directory. Omitted tables are written empty; tables set to None are skipped."""
    for name in SCHEMAS:
        if tables.get(name, ()) is not None:
            write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return folder


def read_hotel(folder):
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist() for name in SCHEMAS
    }


def log(*entries):
    """Build a log with sequential entry IDs starting at 1 and timestamps one minute apart."""
    start_time = datetime(2024, 1, 1, 8)
    return [
        {
            "entry_id": entry_id,
            "entered_at": start_time + timedelta(minutes=entry_id),
            **fields,
        }
        for entry_id, fields in enumerate(entries, start=1)
    ]


def entry(verb, entity=None, values=None, **columns):
    if values is not None:
        columns["payload"] = json.dumps(
            {k: v if v is None else str(v) for k, v in values.items()}
        )
    return {"verb": verb, "entity": entity, **columns}


def book(customer, room, arrival, departure, people=1):
    dates = {"arrival": arrival, "departure": departure}
    return entry(
        "book", person_id=customer, room_number=room, people_amount=people, **dates
    )


def march(day):
    return date(2024, 3, 1) + timedelta(day - 1)


# Sample values by column: (valid values, invalid or boundary values).
_SAMPLE_VALUES = {
    "person.name": (
        ["Ada", "Bo", "Cyrus", "Émi"],
        ["ada", "Ada ", "Émi", "", "😀" * 20, "x" * 21],
    ),
    "surname": (["Quill", "Thorn"], [" ", "", "long " * 900]),
    "contact_number": (
        [f"+{country}00000000{n}" for country in (420, 999) for n in range(6)],
        ["+420000000001\n", "+４20000000001", "+420", ""],
    ),
    "age": ([18, 44], [17, -(2**31)]),
    "gender": (["male", "female", "another"], ["Male", ""]),
    "date_of_birth": (
        [date(1980, 1, n) for n in (1, 2, 3)],
        [date(1, 1, 1), date(1582, 10, 10)],
    ),
    "pas_number": (
        [100000000 + n for n in range(12)] + [999999999],
        [99999999, -123456789, 10**9],
    ),
    "hotel_customer.status": (
        ["VIP", "Basic", "Basic", None],
        ["Regular", "vip", "", "Basic "],
    ),
    "citizenship": (["CZ", "cz", "NO"], ["CZ\n", "Č1", "C", ""]),
    "job_title": (["Cook", "Guard"], ["cook", ""]),
    "access_level": (["LOW", "HIGH", None], ["", "ALL"]),
    "room_type.name": (["Twin", "Loft"], ["y" * 21, ""]),
    "capacity": ([2, 3, 4], [0, 2**31 - 1]),
    "pet_friendly": ([0, 1], [2]),
    "smoke_friendly": ([0, 1], [-1]),
    "description": (['a "quiet"\nroom', None], ["", "z" * 101]),
    "floor": ([0, 5, 9], [-1, 10]),
    "cost": ([80, 80, 95, 120, 150], [-5, 0, 10**12]),
    "is_reserved": ([1, 1, 1, 0], [2]),
    "hotel_service.name": (["Breakfast", "Wi-Fi", "Spa Access"], ["Sauna", ""]),
    "price": ([0, 10, 25], [-3]),
    "required_status": (["Basic", "VIP", None, None], ["", "vip"]),
    "total": ([160, 240, 475, 1000], [0, -90, 10**12]),
    "people_amount": ([1, 2], [0, 5, 2**31 - 1]),
    "amount": ([50, 50, 50, 120, 333], [0, -70, 10**18 - 1]),
    "method": (["card", "card", "cash"], ["CARD", "cheque", ""]),
    "payment.status": (["Completed"] * 4 + ["Pending", "Failed"], ["completed", ""]),
    "currency": (
        ["eur", "eur", "EUR", "usd", "gbp"],
        ["USD", "euro", "ÉUR", "éur", " usd", ""],
    ),
}
_EDGE_CASE_TEXTS = [
    *("99.5", "-0.5", "007.49", "1e3", " 5", "5.", "+5", "٥", "2147483647.5", "9" * 45),
    *(
        "2024-2-9",
        "2023-02-29",
        "0000-01-01",
        "2024-02-09 24:00:00",
        "2024-02-09 07:08:09\n",
    ),
]
_EDGE_CASE_PAYLOADS = [
    *(None, "", "null", "[]", "{}", " {\n} ", '{"status":"VIP"} x', "{'status':'VIP'}"),
    *(
        '{"amount":5}',
        '{"cost":{"a":"b"}}',
        '{"status":true}',
        '{"Status":"VIP","person_id":"x"}',
    ),
    *('{"status":"x","status":"VIP"}', '{"status":"Failed","status":null}'),
    '{"st\\u0061tus":"VIP"}',
]
# Sampling weight of each (verb, entity) type in a dirty log.
_LOG_KIND_WEIGHTS = {
    ("book", None): 30,
    ("balance", None): 8,
    ("insert", "person"): 2,
    ("insert", "hotel_customer"): 8,
    ("insert", "personnel"): 3,
    ("insert", "room_type"): 0.6,
    ("insert", "room"): 4,
    ("insert", "hotel_service"): 0.6,
    ("insert", "reservation"): 3,
    ("insert", "payment"): 5,
    ("insert", "service_customer"): 6,
    ("insert", "service_personnel"): 4,
    ("insert", "reservation_room"): 4,
    ("update", "hotel_customer"): 6,
    ("update", "room"): 4,
    ("update", "payment"): 6,
    ("update", "service_customer"): 8,
    ("update", "reservation_room"): 8,
    ("delete", "person"): 2,
    ("delete", "hotel_customer"): 1.2,
    ("delete", "personnel"): 1.5,
    ("delete", "room_type"): 1,
    ("delete", "room"): 0.6,
    ("delete", "hotel_service"): 0.2,
    ("delete", "reservation"): 2,
    ("delete", "payment"): 0.2,
    ("update", "personnel"): 0.2,
    ("insert", None): 0.2,
}
_SCRIPT_KIND_WEIGHTS = {
    ("update", "person"): 3,
    ("update", "personnel"): 2,
    ("update", "room_type"): 1,
    ("update", "hotel_service"): 1,
    ("update", "reservation"): 10,
    ("update", "service_customer"): 16,
    ("delete", "payment"): 2,
    ("delete", "service_customer"): 1,
    ("delete", "service_personnel"): 1,
    ("delete", "reservation_room"): 2,
    ("insert", "person"): 1,
}
# Number of stored rows per ID column. IDs just above this range are unknown or not yet assigned.
_ID_CARDINALITIES = {
    "person_id": 40,
    "type_id": 7,
    "room_number": 12,
    "service_id": 9,
    "reservation_id": 150,
    "payment_id": 400,
}


class _DirtyDataGenerator:
    """Generate random rows with many edge-case values and skewed IDs.

    In each ID column, one hot key accounts for about a third of the generated values.
    """

    def __init__(self, seed):
        self.random = random.Random(seed)

    def chance(self, probability):
        return self.random.random() < probability

    def id(self, column, nullable=True, range_factor=1.15):
        if nullable and self.chance(0.02):
            return None
        max_id = int(_ID_CARDINALITIES[column] * range_factor) + 1
        number = 3 if self.chance(1 / 3) else self.random.randint(1, max_id)
        return number + 98 if column == "room_number" else number

    def stay(self, spread):
        if self.chance(0.03):
            return {"arrival": date(2023, 10, 6), "departure": date(2023, 10, 25)}
        arrival = date(2024, 3, 15) - timedelta(self.random.randrange(spread))
        dates = [
            arrival,
            arrival + timedelta(self.random.choice([-2, 0, 1, 1, 1, 1, 2, 2, 5, 9])),
        ]
        if self.chance(0.02):
            dates[1] += timedelta(60)
        arrival, departure = (None if self.chance(0.02) else day for day in dates)
        return {"arrival": arrival, "departure": departure}

    def values(self, table_name):
        row = self.stay(spread=300)
        timestamp = datetime(2023, self.random.choice([5, 9, 12]), 3) + timedelta(
            seconds=self.random.randrange(-20, 20) * 60, microseconds=self.chance(0.2)
        )
        row["pay_time"] = None if self.chance(0.03) else timestamp
        for field in TABLES[table_name].payload_fields:
            if field.name not in row:
                valid, edge_cases = (
                    _SAMPLE_VALUES.get(field.name)
                    or _SAMPLE_VALUES[f"{table_name}.{field.name}"]
                )
                row[field.name] = self.random.choice(
                    [*edge_cases, None] if self.chance(0.06) else valid
                )
        return {
            field.name: row[field.name] for field in TABLES[table_name].payload_fields
        }

    def payload(self, table_name, fill_rate):
        if self.chance(0.08):
            return self.random.choice(_EDGE_CASE_PAYLOADS)
        raw_values = {
            name: self.random.choice(_EDGE_CASE_TEXTS) if self.chance(0.04) else value
            for name, value in self.values(table_name).items()
            if self.chance(
                fill_rate
                - 0.3 * bool(TABLES[table_name][name].default and fill_rate > 0.5)
            )
        }
        payload_json = entry("insert", values=raw_values)["payload"]
        return payload_json[:-2] if self.chance(0.02) else payload_json

    def script_entry(self):
        record = self.entry(_SCRIPT_KIND_WEIGHTS)
        if "new_service_id" in record and self.chance(0.7):
            record["new_person_id"] = self.id("person_id")
        return record | {
            name: 1 for name in SCRIPT_REFERENCES.values() if self.chance(0.04)
        }

    def entry(self, weights=_LOG_KIND_WEIGHTS):
        ((verb, entity),) = self.random.choices(list(weights), weights.values())
        if verb == "book":
            people = self.random.choice([1, 1, 1, 2, 2, 2, 2, 3, 5, None])
            dates = self.stay(spread=40)
            return book(
                self.id("person_id"), self.id("room_number"), **dates, people=people
            )
        if entity is None:
            return entry(verb, person_id=self.id("person_id"))
        table = TABLES[entity]
        id_columns = [field.log_column for field in table.fields if field.log_column]
        id_columns = (
            id_columns[table.identity :]
            if verb == "insert"
            else id_columns[: table.key_size]
        )
        columns = {column: self.id(column) for column in id_columns}
        if verb == "delete" and entity in ("reservation", "hotel_service"):
            columns[id_columns[0]] = self.random.randint(
                1, int(_ID_CARDINALITIES[id_columns[0]] * 1.3)
            )
        if verb == "update" and table.is_link:
            updated_column = (
                "room_number" if entity == "reservation_room" else "service_id"
            )
            columns[f"new_{updated_column}"] = self.id(updated_column)
        elif verb != "delete" and not table.is_link:
            columns["payload"] = self.payload(entity, 0.99 if verb == "insert" else 0.4)
        return entry(verb, entity, **columns)

    def table(self, table):
        id_column = table.fields[0].log_column
        if table.is_link:
            row_indices = range(
                2 * _ID_CARDINALITIES[table.fields[1].log_column]
                + _ID_CARDINALITIES[id_column]
            )
            range_factors = {
                f.name: 0.99 if f.name == "reservation_id" else 1.15
                for f in table.fields
            }
            return [
                {
                    f.name: self.id(f.log_column, False, range_factors[f.name])
                    for f in table.fields
                }
                for _ in row_indices
            ]
        sample_rate = {"hotel_customer": 0.7, "personnel": 0.3}.get(table.name, 0.93)
        return [
            {table.id: number + 98 * (id_column == "room_number")}
            | {
                field.name: self.id(field.log_column)
                for field in table.fields[1:]
                if field.parent
            }
            | self.values(table.name)
            for number in range(1, _ID_CARDINALITIES[id_column] + 1)
            if number in (3, _ID_CARDINALITIES[id_column]) or self.chance(sample_rate)
        ]


def make_dirty_hotel(seed, entries=1200):
    """Build a small, dense dataset of dirty data.

    Includes constraint violations, orphaned rows, duplicates, hot keys and an out-of-order log.
    """
    generator = _DirtyDataGenerator(seed)
    tables = {name: generator.table(table) for name, table in TABLES.items()}
    desk_log = [
        generator.entry()
        | {"entry_id": entry_id}
        | {
            "entered_at": datetime(2024, 1, 1)
            + timedelta(days=4 * generator.random.random())
        }
        for entry_id, _ in zip(count(2**33, 7), range(entries))
    ]
    desk_log += generator.random.sample(desk_log, entries // 20) + desk_log[:1] * 40
    generator.random.shuffle(desk_log)
    desk_script = log(*(generator.script_entry() for _ in range(entries)))
    desk_script += generator.random.sample(desk_script, entries // 20)
    generator.random.shuffle(desk_script)
    return tables | {"desk_log": desk_log, "desk_script": desk_script}


def make_high_churn_hotel(seed, entries, rooms=6):
    """Build a clean dataset whose log frequently cancels and moves newly booked reservations."""
    rng = random.Random(seed)
    room_numbers = range(101, 101 + rooms)
    customer_ids = range(1, rooms + 1)
    passport = {"pas_number": 10**8, "citizenship": "NO"}

    def generate_entry(index):
        room, new_room = rng.choices(room_numbers, k=2)
        customer_id = rng.choice(customer_ids)
        day = rng.randrange(12)
        reservation_key = {"reservation_id": rng.randint(1, index // 3 + 1)}
        link_key = reservation_key | {"room_number": room}
        weighted_entries = [
            (book(customer_id, room, march(day), march(day + rng.randrange(3))), 30),
            (entry("delete", "reservation", **reservation_key), 6),
            (
                entry(
                    "update", "reservation_room", new_room_number=new_room, **link_key
                ),
                9,
            ),
            (entry("insert", "reservation_room", **link_key), 2),
            (entry("delete", "hotel_customer", person_id=customer_id), 1),
            (entry("insert", "hotel_customer", passport, person_id=customer_id), 5),
            (entry("balance", person_id=customer_id), 3),
        ]
        return rng.choices(*zip(*weighted_entries))[0]

    return {
        "person": [(customer_id,) for customer_id in customer_ids],
        "hotel_customer": [(customer_id,) for customer_id in customer_ids],
        "room_type": [(1, "Twin", 2)],
        "room": [(number, 1, number, 1, None, 1) for number in room_numbers],
        "desk_log": log(*map(generate_entry, range(entries))),
    }
