"""Test column expressions against known results and plain Python. Malformed input is synthetic."""

import csv
import itertools
import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from triloom.functions.csv import csv_fields
from triloom.functions.dates import dashed_date, iso_date, repaired_date
from triloom.functions.json import parse_json_array, json_type, json_value
from triloom.functions.numbers import decimal_number, integer, scaled
from triloom.functions.text import person_name, words


@pytest.fixture
def check(table):
    """``check(func, cases)`` asserts that ``func`` maps each input to its expected value."""

    def assert_cases(func, cases, data_type="string"):
        df = table(f"given {data_type}", *([value] for value in cases))
        assert dict(df.select("given", func(F.col("given"))).collect()) == cases

    return assert_cases


def test_words_matches_python_str_split(check):
    chars = [
        chr(code) for code in range(sys.maxunicode) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = ["x".join(chars), "", "  ", " Hi,  there\n"]
    check(words, {None: None, **{text: text.split() for text in texts}})


def test_person_name_parsing(check):
    check(
        person_name,
        {
            "Ann Lee": ("Ann", "Lee"),
            "Lee,Ann,Jr": ("Ann", "Lee"),
            "Lee, Ann": (" Ann", "Lee"),
            "Mary Ann Lee": ("Mary", "Ann"),
            "Ann  Lee": ("Ann", ""),
            "Lee,": ("", "Lee"),
            **dict.fromkeys(["Ann", "Ann\xa0Lee", "", None]),
        },
    )
    check(lambda name: person_name(name, trim=True), {"Lee , Ann": ("Ann", "Lee")})


def test_repaired_date_parses_three_formats(check):
    check(
        repaired_date,
        {
            **dict.fromkeys(
                ["1999-05-10", "May-10-1999", "5/10/1999/x"], date(1999, 5, 10)
            ),
            "Ma-10-1999": date(1999, 3, 10),
            "u-1-2000": date(2000, 6, 1),
            "-1-2000": date(2000, 1, 1),
            "0001-1-1": date(1, 1, 1),
            "2/29/2000": date(2000, 2, 29),
            **dict.fromkeys(
                ["may-10-1999", "June-10-1999", "05-10-1999", "1999/05/10", "5/1/99"]
            ),
            **dict.fromkeys(
                ["2/29/1900", "0000-01-01", "1999-05-10\n", "19990510", "", None]
            ),
        },
    )


def test_strict_date_parsing(check):
    check(
        dashed_date,
        {"1999-5-1": date(1999, 5, 1), "1999-05": None, "1999-05-10T00": None},
    )
    check(iso_date, {"1999-05-01": date(1999, 5, 1), "1999-5-1": None})


def test_strict_number_parsing(check):
    invalid = dict.fromkeys(
        ["three", "1e3", "NaN", "3d", "\t3", "3\n", ".5", "5.", "\u0663", ""]
    )
    limits = {str(2**63): None, str(-(2**63)): -(2**63)}
    check(integer, {" 3 ": 3, "03": 3, "+4": 4, "3.0": None, **limits, **invalid})
    check(decimal_number, {" -0.25": -0.25, "7": 7.0, **invalid})


def test_scaled_returns_null_on_overflow(check):
    check(lambda value: scaled(value, 10), {4: 40, 2**62: None, None: None}, "bigint")


def test_csv_fields_matches_reference_on_all_short_lines(check):
    def parse_with_python(line):
        try:
            fields = next(csv.reader([line], strict=True)) or [""]
        except csv.Error:
            return None
        quoting_variants = [
            ['"' + field.replace('"', '""') + '"', *([] if '"' in field else [field])]
            for field in fields
        ]
        return (
            fields
            if line in map(",".join, itertools.product(*quoting_variants))
            else None
        )

    lines = [
        "".join(line)
        for size in range(7)
        for line in itertools.product('a,"', repeat=size)
    ]
    check(csv_fields, {line: parse_with_python(line) for line in lines})


def test_csv_fields_handles_very_long_line(check):
    check(csv_fields, {'"' + 'a"",' * 100_000 + '",b': ['a",' * 100_000, "b"]})


def test_parse_json_array_requires_single_valid_array(check):
    invalid = [
        "",
        "{}",
        "null",
        '"[]"',
        "[1,]",
        "[1",
        "[1]]",
        "[1] x",
        "[1],[2]",
        "['a']",
        "[NaN]",
    ]
    sizes = {" [] ": 0, "[1, {}]": 2, **dict.fromkeys(invalid)}
    check(lambda text: F.array_size(parse_json_array(text)), sizes)


def test_json_values_are_not_coerced(check):
    def read_as(data_type):
        return lambda text: json_value(F.parse_json(text), data_type)

    check(
        read_as("bigint"),
        {"7": 7, **dict.fromkeys(['"7"', "7.0", "7e0", "true", str(2**63)])},
    )
    check(read_as("double"), {"7": 7.0, "1.5": 1.5, "1e2": 100.0, '"1.5"': None})
    check(
        read_as("string"), {'"\\u00e9"': "\xe9", "7": None, "null": None, '["a"]': None}
    )
    check(
        read_as("array<bigint>"),
        {'[1, "2", null]': [1, None, None], "1": [1], '"1"': None},
    )
    types = {
        "null": "null",
        "1.5": "number",
        "[]": "array",
        "{}": "object",
        "true": "boolean",
    }
    check(lambda text: json_type(F.parse_json(text)), types)
