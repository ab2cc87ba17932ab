"""Tests for parsing user-entered values. The malformed strings and payloads are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from innkeep.functions import payload
from innkeep.schema import DATE, ID, INT, MONEY, TEXT, TIME
from tests.support.compare import collect_rows

PARSE_CASES_BY_TYPE = {
    INT: {
        "99.5": 100,
        "-0.5": -1,
        "-0.49": 0,
        "0" * 60 + "7.4" + "9" * 60: 7,
        "-2147483648.4": -(2**31),
        **dict.fromkeys(
            ["2147483647.5", "1e3", "+5", " 5", "5\n", "5.", ".5", "5,0", "٥", ""]
        ),
    },
    ID: {str(2**63 - 1): 2**63 - 1, str(2**63): None},
    MONEY: {"9" * 18 + ".4": 10**18 - 1, "9" * 18 + ".5": None, "9" * 400: None},
    DATE: {
        "2024-2-29": date(2024, 2, 29),
        "0001-1-1": date(1, 1, 1),
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "24-01-01", "2024-01", "2024-01-01 00:00:00"]
        ),
    },
    TIME: {
        "2024-9-8": datetime(2024, 9, 8),
        "2024-3-7 23:59:59": datetime(2024, 3, 7, 23, 59, 59),
        **dict.fromkeys(["2024-3-7 24:00:00", "2024-3-7 9:05:00", "2024-3-7T09:05:00"]),
    },
    TEXT: {" a ": " a ", "": None},
}


@pytest.mark.parametrize(
    "data_type", PARSE_CASES_BY_TYPE, ids=lambda data_type: data_type.simpleString()
)
def test_parse_value_enforces_strict_format(spark, data_type):
    input_df = spark.createDataFrame(
        [(text,) for text in PARSE_CASES_BY_TYPE[data_type]], ["text"]
    )
    parsed_df = input_df.select("text", payload.parse_value(F.col("text"), data_type))
    assert dict(collect_rows(parsed_df)) == PARSE_CASES_BY_TYPE[data_type]


def test_parses_only_flat_json_objects_of_strings(spark):
    wide_object = {f"note {number}": None for number in range(30_000)}
    cases = [
        ('\n{ "cost" : "1" }\t', (True, "1")),
        ('{"cost":"1","cost":"2"}', (True, "2")),
        ('{"cost":"1","cost":null}', (True, None)),
        ('{"c\\u006fst":"\\"\\\\"}', (True, '"\\')),
        ('{"Cost":"1"}', (False, None)),
        (json.dumps({"note": 'é"\n' * 100_000, "cost": "3"}), (True, "3")),
        (json.dumps(wide_object | {"cost": "4"}), (True, "4")),
    ]
    malformed = [
        None,
        "",
        "null",
        "[]",
        '{"cost":1}',
        '{"cost":"1",}',
        '{"cost":"1"}{}',
    ]
    malformed += [
        "{'cost':'1'}",
        '{"cost":"\n"}',
        '{"a":{}}',
        json.dumps(wide_object)[:-1],
    ]
    cases += [(text, (None, None)) for text in malformed]
    entries_df = spark.createDataFrame([(text,) for text, _ in cases], "payload string")
    parsed_df = payload.with_parsed_payload(entries_df).select(
        payload.names("cost"), payload.get_field_text("cost")
    )
    assert collect_rows(parsed_df) == [expected for _, expected in cases]
