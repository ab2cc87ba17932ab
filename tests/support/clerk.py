"""Pure-Python reference implementation that processes the desk log one entry at a time.

This is the test oracle for the Spark jobs. It takes column names and types from the schema, but
reimplements every business rule independently.
"""

import json
import re
from datetime import datetime
from fractions import Fraction

from innkeep.schema import TABLES

_STATUSES = (None, "VIP", "Basic", "Regular")
_TYPE_LIMITS = {"int": 2**31, "bigint": 2**63, "decimal(18,0)": 10**18}
_DEFAULTS = {
    "hotel_customer": {"status": "Basic"},
    "personnel": {"access_level": "LOW"},
    "room_type": {"pet_friendly": 0, "smoke_friendly": 0},
    "room": {"is_reserved": 0},
    "hotel_service": {"required_status": "Basic"},
}


def _make_regex_validator(pattern):
    return lambda value: value is not None and re.fullmatch(
        pattern, str(value), re.DOTALL
    )


# Validation rules by column. Unlisted columns only need to be non-null.
_VALIDATORS = {
    "name": _make_regex_validator(".{1,20}"),
    "surname": _make_regex_validator(".{1,30}"),
    "contact_number": _make_regex_validator(r"\+[0-9]{12}"),
    "age": lambda age: age is not None and age >= 18,
    "gender": _make_regex_validator("male|female|another"),
    "pas_number": _make_regex_validator("[0-9]{9}"),
    "hotel_customer.status": lambda status: status in _STATUSES,
    "citizenship": _make_regex_validator("[A-Za-z]{2}"),
    "job_title": _make_regex_validator("Receptionist|Cleaner|Cook|Guard|Bellboy"),
    "access_level": lambda level: level in (None, "LOW", "MEDIUM", "HIGH"),
    "description": lambda text: len(text or "") <= 100,
    "room_number": lambda number: number is not None and number >= 100,
    "floor": _make_regex_validator("[0-9]"),
    "is_reserved": _make_regex_validator("0|1"),
    "hotel_service.name": _make_regex_validator(
        "Room Cleaning|Breakfast|Spa Access|Gym Access|Wi-Fi"
    ),
    "required_status": lambda status: status in _STATUSES,
    "pay_time": lambda _: True,
    "method": _make_regex_validator("cash|card"),
    "payment.status": _make_regex_validator("Pending|Completed|Failed"),
    "currency": _make_regex_validator("[A-Za-z]{3}"),
}


class EntryRejectedError(Exception):
    pass


def _require(condition, outcome):
    if not condition:
        raise EntryRejectedError(outcome)


def _parse_value(text, data_type):
    if not text or data_type == "string":
        return text or None
    if data_type in _TYPE_LIMITS:
        _require(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text), "unreadable")
        magnitude = int(abs(Fraction(text)) + Fraction(1, 2))
        number = -magnitude if text.startswith("-") else magnitude
        _require(
            magnitude < _TYPE_LIMITS[data_type]
            or (number == -_TYPE_LIMITS[data_type] and "int" in data_type),
            "unreadable",
        )
        return number
    time_pattern = (
        "" if data_type == "date" else "(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?"
    )
    match = re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + time_pattern, text)
    _require(match, "unreadable")
    try:
        timestamp = datetime(*map(int, match.groups("0")))
    except ValueError:
        raise EntryRejectedError("unreadable") from None
    return timestamp.date() if data_type == "date" else timestamp


def _parse_payload(entry, table):
    try:
        raw_values = json.loads(entry["payload"] or "")
    except ValueError:
        raise EntryRejectedError("unreadable") from None
    _require(isinstance(raw_values, dict), "unreadable")
    _require(
        all(value is None or isinstance(value, str) for value in raw_values.values()),
        "unreadable",
    )
    return {
        field.name: _parse_value(raw_values[field.name], field.type.simpleString())
        for field in table.payload_fields
        if field.name in raw_values
    }


def _validate_values(table, values, row=None):
    for column, value in values.items():
        validator = _VALIDATORS.get(f"{table.name}.{column}") or _VALIDATORS.get(column)
        _require(validator(value) if validator else value is not None, "invalid")
    if values.keys() & {"arrival", "departure"}:
        dates = [((row or {}) | values)[name] for name in ("arrival", "departure")]
        _require(None in dates or dates[0] <= dates[1], "invalid")


def _key(table, row):
    return (
        tuple(row[column] for column in table.key) if table.is_link else row[table.id]
    )


class ReferenceDesk:
    """Apply log entries to in-memory tables indexed by primary key.

    `results` holds one dict per processed entry.
    """

    reads = "desk_log"

    def __init__(self, hotel):
        self.log = sorted({e["entry_id"]: e for e in hotel[self.reads]}.items())
        self.tables = {
            name: {_key(table, row): dict(row) for row in hotel[name]}
            for name, table in TABLES.items()
        }
        self.last_key = {
            name: max(self.tables[name], default=0)
            for name, t in TABLES.items()
            if t.identity
        }
        self.results = []

    def work(self, *entry_types):
        """Apply entries of the given (verb, entity) types, or all entries if none are given."""
        for entry_id, entry in self.log:
            verb = entry["verb"]
            entity = None if verb in ("book", "balance") else entry["entity"]
            if entry_types and (verb, entity) not in entry_types:
                continue
            try:
                result = {"outcome": "accepted"} | (
                    getattr(self, verb)(entry, entity) or {}
                )
            except EntryRejectedError as error:
                result = {"outcome": str(error)}
            if (verb, entity) == ("update", "service_customer"):
                result["orders_after"] = len(
                    self.of_customer(entity, entry["person_id"])
                )
            self.results.append({"entry_id": entry_id} | result)
        return self

    def report(self, *columns):
        return [
            tuple(result.get(column) for column in columns) for result in self.results
        ]

    def rows(self, table_name):
        return [
            tuple(row[c] for c in TABLES[table_name].columns)
            for row in self.tables[table_name].values()
        ]

    def of_customer(self, table_name, customer_id):
        return [
            row
            for row in self.tables[table_name].values()
            if row["customer_id"] == customer_id
        ]

    def insert(self, entry, entity):
        _require(entity in TABLES, "unsupported")
        table = TABLES[entity]
        row = {f.name: entry.get(f.log_column) for f in table.fields[table.identity :]}
        if entity == "payment":
            row["pay_time"] = entry["entered_at"]
        if not table.is_link:
            row |= _DEFAULTS.get(entity, {}) | _parse_payload(entry, table)
        if entity != "service_customer":
            _validate_values(table, row)
        self._check_parents(table, row, table.foreign_keys)
        return self._store(table, row)

    def _check_parents(self, table, row, foreign_keys):
        for foreign_key in foreign_keys:
            _require(
                row[foreign_key.name] in self.tables[foreign_key.parent],
                "missing_parent",
            )
        if table.name == "service_customer":
            status = self.tables["hotel_customer"][row["customer_id"]]["status"]
            required_status = self.tables["hotel_service"][row["service_id"]][
                "required_status"
            ]
            _require(
                not status or not required_status or status == required_status,
                "status_mismatch",
            )

    def _store(self, table, row):
        if table.identity:
            row[table.id] = self.last_key[table.name] = self.last_key[table.name] + 1
        _require(_key(table, row) not in self.tables[table.name], "duplicate")
        self.tables[table.name][_key(table, row)] = row
        if table.name == "reservation_room":
            self.tables["room"][row["room_id"]]["is_reserved"] = 1
        return {"new_id": row[table.id]} if table.identity else {}

    def update(self, entry, entity):
        if entity in ("service_customer", "reservation_room"):
            return self._move(entry, TABLES[entity])
        _require(entity in ("hotel_customer", "room", "payment"), "unsupported")
        table = TABLES[entity]
        values = _parse_payload(entry, table)
        _validate_values(table, values)
        key = entry[table.fields[0].log_column]
        _require(key in self.tables[entity], "not_found")
        return self.tables[entity][key].update(values)

    def _move(self, entry, table):
        links = self.tables[table.name]
        old_row = links.get(tuple(entry[field.log_column] for field in table.fields))
        _require(old_row, "not_found")
        if table.name == "service_customer":
            new_row = old_row | {"service_id": entry["new_service_id"]}
            self._check_parents(table, new_row, table.foreign_keys)
        else:
            lineage = {
                "origin": old_row.get("origin", old_row["room_id"]),
                "moves": old_row.get("moves", 0) + 1,
            }
            new_row = old_row | lineage | {"room_id": entry["new_room_number"]}
            self._check_parents(table, new_row, [table["room_id"]])
        _require(links.get(_key(table, new_row), old_row) is old_row, "duplicate")
        del links[_key(table, old_row)]
        return self._store(table, new_row)

    def delete(self, entry, entity):
        _require(
            entity in TABLES.keys() - {"payment"} and not TABLES[entity].is_link,
            "unsupported",
        )
        key = entry[TABLES[entity].fields[0].log_column]
        _require(key in self.tables[entity], "not_found")
        if entity == "person":
            _require(key not in self.tables["hotel_customer"], "blocked_customer")
            _require(key not in self.tables["personnel"], "blocked_personnel")
        if entity == "room_type":
            _require(
                all(r["room_type_id"] != key for r in self.tables["room"].values()),
                "blocked",
            )
        self._remove(entity, key)
        return {"outcome": "deleted"}

    def _remove(self, table_name, key):
        del self.tables[table_name][key]
        for child in TABLES.values():
            for foreign_key in child.foreign_keys:
                if foreign_key.parent == table_name:
                    for child_key, row in list(self.tables[child.name].items()):
                        if row[foreign_key.name] == key:
                            self._remove(child.name, child_key)

    def book(self, entry, _):
        customer_id = entry["person_id"]
        room_number = entry["room_number"]
        guest_count = entry["people_amount"]
        dates = (entry["arrival"], entry["departure"])
        room = self.tables["room"].get(room_number)
        _require(
            room and room["room_type_id"] in self.tables["room_type"], "unknown_room"
        )
        capacity = self.tables["room_type"][room["room_type_id"]]["capacity"]
        _require(
            None in (guest_count, capacity) or guest_count <= capacity, "over_capacity"
        )
        _require(room["is_reserved"] == 1, "ignored")
        for reservation_id, linked_room in self.tables["reservation_room"]:
            reservation = linked_room == room_number and self.tables["reservation"].get(
                reservation_id
            )
            if reservation and reservation["arrival"] and reservation["departure"]:
                for day in filter(None, dates):
                    _require(
                        not reservation["arrival"] <= day <= reservation["departure"],
                        "conflict",
                    )
        _require(
            None not in (*dates, guest_count, room["cost"]) and dates[0] <= dates[1],
            "invalid_row",
        )
        _require(customer_id in self.tables["hotel_customer"], "invalid_row")
        for reservation in self.of_customer("reservation", customer_id):
            _require(
                (reservation["arrival"], reservation["departure"]) != dates,
                "duplicate_stay",
            )

        total = (dates[1] - dates[0]).days * room["cost"]
        table = TABLES["reservation"]
        result = self._store(
            table,
            dict(zip(table.columns[1:], (customer_id, *dates, total, guest_count))),
        )
        link = {"reservation_id": result["new_id"], "room_id": room_number}
        self.tables["reservation_room"][result["new_id"], room_number] = link
        return result | {"booked_total": total}

    def balance(self, entry, _=None):
        person_id = entry["person_id"]
        _require(person_id in self.tables["person"], "unknown_person")
        prices = [
            self.tables["hotel_service"].get(order["service_id"], {}).get("price") or 0
            for order in self.of_customer("service_customer", person_id)
        ]
        reservations = self.of_customer("reservation", person_id)
        due = sum(
            (reservation["total"] or 0) + price
            for reservation in reservations
            for price in prices or [0]
        )
        paid = sum(
            payment["amount"] or 0 for payment in self.of_customer("payment", person_id)
        )
        return {
            "outcome": "answered",
            "total_due": due,
            "total_paid": paid,
            "balance": due - paid,
        }


class ReferenceScriptDesk(ReferenceDesk):
    """Apply a desk script's updates, transfers and deletes. Script inserts are not covered."""

    reads = "desk_script"

    def _find(self, entry, table):
        columns = [table[key_column].log_column for key_column in table.key]
        unresolved_columns = [
            f"{n}_id"
            for n in ("person", "reservation", "payment")
            if entry[f"{n}_entry"]
        ]
        ids = [
            None if column in unresolved_columns else entry[column]
            for column in columns
        ]
        key = tuple(ids) if table.is_link else ids[0]
        _require(key in self.tables[table.name], "not_found")
        return key

    def update(self, entry, entity):
        table, rows = TABLES[entity], self.tables[entity]
        if table.is_link:
            return self._transfer(entry, table, rows)
        values = _parse_payload(entry, table)
        row = rows[self._find(entry, table)]
        _validate_values(table, values, row)
        row.update(values)
        return {
            "row_after": [
                None if row[c] is None else str(row[c]) for c in table.columns
            ]
        }

    def _transfer(self, entry, table, orders):
        key = self._find(entry, table)
        new_customer_id = (
            key[1] if entry["new_person_id"] is None else entry["new_person_id"]
        )
        new_row = {
            "service_id": entry["new_service_id"],
            "customer_id": new_customer_id,
        }
        self._check_parents(table, new_row, table.foreign_keys)
        _require(
            _key(table, new_row) == key or _key(table, new_row) not in orders,
            "duplicate",
        )
        original_key = orders.pop(key).get("origin", key)
        self._store(table, new_row | {"origin": original_key})
        return dict(zip(("original_service_id", "original_customer_id"), original_key))

    def delete(self, entry, entity):
        del self.tables[entity][self._find(entry, TABLES[entity])]
