"""Compare upload parsing with Python's ``csv`` module applied to one line at a time."""

from __future__ import annotations

import csv
import datetime
import io
import random

from assetlife.sources.uploads import (
    DRIVE_READOUT_FILES,
    LOADED,
    QUARANTINED,
    parse_uploads,
)
from tests.helpers import assert_same_rows, table

UPLOADS_SCHEMA = (
    "upload_id long, dataset string, kind string, split string, body string"
)
UNPARSEABLE = object()
NULL_TOKENS = dict.fromkeys(["", "NA", "N/A", "NaN", "null", "NULL"])

# Synthetic raw fields, many deliberately malformed, and their expected parsed values.
SAMPLE_STRINGS = [
    "a",
    " a ",
    "na",
    "None",
    '"',
    '""',
    '"x"',
    ",",
    'a,"b",',
    "\\",
    "\\n",
    "霜",
    '"' * 5_000,
]
PARSE_CASES_BY_COLUMN = {
    "serial_number": {text: text for text in SAMPLE_STRINGS},
    "model": {text: text for text in SAMPLE_STRINGS},
    "date": {
        "2024-02-29": datetime.date(2024, 2, 29),
        "9999-12-31": datetime.date(9999, 12, 31),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-1", "2024-02-01 ", "0000-01-01"], UNPARSEABLE
        ),
    },
    "failure": {
        "+1": 1,
        "-0": 0,
        "0" * 30 + "7": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "1.0", "1e0", "true"], UNPARSEABLE),
    },
    "smart_5_raw": {
        "7": 7.0,
        "-1.25E+2": -125.0,
        "1e-400": 0.0,
        "9" * 30: 1e30,
        **dict.fromkeys(
            ["1e400", "nan", "inf", "0x10", "1f", "1,5", "1_0"], UNPARSEABLE
        ),
    },
}


def format_csv_line(fields: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def generate_random_csv_lines(rng: random.Random) -> list[str]:
    optional_columns = ["model", "failure", "smart_5_raw", 'extra, "odd"']
    sampled_columns = rng.sample(
        optional_columns, rng.randrange(len(optional_columns) + 1)
    )
    header = rng.sample(
        ["serial_number", "date", *sampled_columns], len(sampled_columns) + 2
    )
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    lines = [format_csv_line(header, quoting)]
    for _ in range(rng.randrange(20)):
        fields = [
            rng.choice([*PARSE_CASES_BY_COLUMN.get(name, SAMPLE_STRINGS), *NULL_TOKENS])
            for name in header
        ]
        num_fields = rng.choice(
            [len(header)] * 6 + [0, 1, len(header) - 1, len(header) + 1]
        )
        lines.append(format_csv_line([*fields, ""][:num_fields], quoting))
    return lines


def parse_line(header: str, line: str) -> list | None:
    """Return values for the ``PARSE_CASES_BY_COLUMN`` columns, or None if the line is invalid."""
    column_names, fields = csv.reader([header, line])
    raw_values = dict(zip(column_names, fields))
    values = [
        {**cases, **NULL_TOKENS}[raw_values.get(name, "")]
        for name, cases in PARSE_CASES_BY_COLUMN.items()
    ]
    return None if len(fields) > len(column_names) or UNPARSEABLE in values else values


def test_parse_uploads_matches_reference_parser_on_random_files(spark):
    rng = random.Random(0)
    uploads = []
    expected_loaded = []
    expected_quarantined = []
    for upload_id in range(300):
        lines = generate_random_csv_lines(rng)
        line_endings = rng.choices(["\n", "\r\n"], k=len(lines))
        line_endings[-1] = rng.choice(["", line_endings[-1]])
        body = rng.choice(["", "\N{BYTE ORDER MARK}"]) + "".join(
            map(str.__add__, lines, line_endings)
        )
        uploads.append((upload_id, "drive", "readouts", "train", body))
        for line_no, line in enumerate(lines[1:], start=2):
            values = parse_line(lines[0], line)
            if values is None:
                expected_quarantined.append((upload_id, line_no, line))
            elif line:
                expected_loaded.append((upload_id, line_no, *values))

    parsed_df = parse_uploads(
        table(spark, uploads, UPLOADS_SCHEMA), DRIVE_READOUT_FILES
    )
    keys = ["upload_id", "line_no"]
    columns = map(DRIVE_READOUT_FILES.stored_name, PARSE_CASES_BY_COLUMN)
    assert min(len(expected_loaded), len(expected_quarantined)) > 500
    assert_same_rows(
        parsed_df.filter(parsed_df.fate == LOADED).select(*keys, *columns),
        expected_loaded,
    )
    assert_same_rows(
        parsed_df.filter(parsed_df.fate == QUARANTINED).select(*keys, "line"),
        expected_quarantined,
    )
