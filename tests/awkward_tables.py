"""Small input tables covering the edge cases that the input contract allows.

All data is synthetic, including the deliberately malformed CSV text. The readouts are skewed: one
asset has a third of them, mostly at a single timestamp. Assets appear in multiple splits, and
sequence numbers are too large to be distinguished at double precision.
"""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from assetlife.sources.schemas import SMART_COLUMNS, SPEC_COLUMNS, VEHICLE_SENSORS
from tests.helpers import INF, NAN

_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_FIRST_SEQ = 2**62
_SPLITS = ["train"] * 5 + ["validation", "validation", "test", "test", "Train", "spare"]
_TEXTS = [None, "", " ", "a", "a", "A", " a", "NA", 'say "hi", twice', "\\", "#x", "é"]
_TEXTS += ["e\N{COMBINING ACUTE ACCENT}", "\N{FULLWIDTH TILDE}", "\N{DELIVERY TRUCK}"]
_TEXTS += ["two\nlines", "cr\r\nlf"]
_VEHICLES = [-7, -1, 0, *range(1, 25), 2**60]
_SERIALS = [
    "",
    "s1",
    "S1",
    " S1",
    "S1 ",
    "null",
    'a,"b"',
    *(f"D{n}" for n in range(18)),
]

_VEHICLE_FILE = (
    "\N{BYTE ORDER MARK}note,time_step,vehicle_id,sensor_171_0,sensor_167_9\r\n"
    '"a, ""b""",1.5,1,1e3,NA\r\n\r\n'
    "x,+2,+2,-0.5E-1\r\n"
    "x,3,3,1,2,3\r\n"
    "x,4,4.0,1,2\r\n"
    "x,5,5, 1,2\r\n"
    "x,6,6,1e999,2\r\n"
    "x,7,7,Infinity,1d\r\n"
    "x,8,9223372036854775808,1,2\r\n"
    ',,,"7",""\r\n'
    " \r\n"
    "x,9,\N{ARABIC-INDIC DIGIT NINE},1,2"
)
_DRIVE_FILE = (
    'date,"serial_number",model,failure,capacity_bytes,smart_5_raw\n'
    '2024-01-05,D1,"3.5"" disk, slim",1,100,7\n'
    "2024-01-05,D1,later,0,,\n"
    "2024-02-30,D2,m,0,1,1\n"
    "2024-1-5,D2,m,0,1,1\n"
    "2024-02-29,NEW,null,2147483648,1,1\n"
    "2024-02-29,NEW,N/A,2,-1\n"
    ",D3,m,0,1,1\n"
    "2024-01-06,NULL,m,0,1,1\n"
    "2024-01-06, S1,m,0,1,1,\n"
)
_UPLOADS = [
    (" Vehicle\t", "readouts", _VEHICLE_FILE),
    ("vehicle", "readouts", _VEHICLE_FILE),
    ("vehicle", "readouts", "vehicle_id,time_step"),
    ("vehicle", "readouts", "VEHICLE_ID,time_step\n1,2\n"),
    ("vehicle", "readouts", "vehicle_id\n1\n"),
    ("vehicle", "readouts", "\nvehicle_id,time_step\n1,2\n"),
    ("DRIVE\r\n", "readouts", _DRIVE_FILE),
    ("drive", "readouts", "serial_number,date\nD1,2024-01-05\n\n\nNEW,2023-12-31"),
    ("drive", "readouts", "serial_number,model\nD1,m\n"),
    ("drive", "readouts", None),
    ("drive", "readouts", ""),
    ("drive", "readouts", "\N{BYTE ORDER MARK}"),
    ("drive", "outcomes", "serial_number\nD1\n"),
    ("drives", "readouts", _DRIVE_FILE),
    (None, "ids", None),
    (
        "vehicle",
        "labels",
        "class_label,vehicle_id,y\n2.0,1,9\n-1.9,2,9\n3e9,3,9\n,4,9\n1,,9\n1,5",
    ),
    (
        "vehicle",
        "labels",
        "vehicle_id,batch,y\n1,1,2147483647.5\n2,1\n3,1,4,4\n4,1,1e0\n4,1,1e0\n",
    ),
    ("vehicle", "labels", "y,vehicle_id\n1,3\n"),
    ("vehicle", "labels", "id,class_label\n1,1\n"),
    ("drive", "ids", "serial_number,id\nD1,1\nD1,1\nD2,1\nD3,2\nNA,3\nD4,x\nD5,5,5\n"),
    ("drive", "labels", "label,id\n0,1\n2,1\n1.0,2\n1,3\n1,5\n"),
    (
        "vehicle",
        "specifications",
        'spec_1,vehicle_id\n"x, ""y""",1\n霜,999\nz,\nw,1.5\n,2\n',
    ),
    ("vehicle", "specifications", "vehicle_id,spec_0\n999,first\n999, last \n3,a,b\n"),
    ("vehicle", "outcomes", "vehicle_id,length_of_study_time_step\n5,1\n"),
    (
        "vehicle",
        "outcomes",
        "in_study_repair,vehicle_id,length_of_study_time_step\n"
        "1,1,10\n1,1,45\n,2,30\n1,3,NaN\n1,24,20\n0,23,20\nx,4,1\n1,,1\n1,6",
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    choice = rng.choice

    def write_table(
        name: str, fields: dict[str, pa.DataType], rows: list[tuple]
    ) -> None:
        rng.shuffle(rows)
        records = [dict(zip(fields, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )

    def random_double() -> float | None:
        if rng.random() < 0.3:
            return choice([None, None, NAN, INF, -INF, 0.0, -0.0, -1.0, 1e9])
        return rng.randrange(-20, 400) / 4

    def sample_skewed_key(hot_key, other_keys):
        return choice([hot_key] * 4 + [None] + [choice(other_keys) for _ in range(7)])

    def make_vehicle_readout(seq: int) -> tuple:
        vehicle_id = sample_skewed_key(1, _VEHICLES)
        split = choice(_SPLITS)
        time_step = (
            30.0 if vehicle_id == 1 and rng.random() < 0.7 else rng.randrange(160) / 2
        )
        time_step = choice([None, NAN, INF, -INF]) if rng.random() < 0.02 else time_step
        sensors = [
            None if vehicle_id == 2 else random_double() for _ in VEHICLE_SENSORS
        ]
        sensors[1] = sensors[1] if rng.random() < 0.03 else None
        sensors[-1] = None if split == "train" else sensors[-1]
        return (_FIRST_SEQ + seq, split, vehicle_id, time_step, *sensors)

    def make_drive_readout(seq: int) -> tuple:
        serial = sample_skewed_key("S1", _SERIALS)
        split = choice(_SPLITS)
        day = 40 if serial == "S1" and rng.random() < 0.7 else rng.randrange(120)
        date = datetime.date(2023, 12, 1) + datetime.timedelta(day)
        failure = choice([0] * 14 + [1, 2, None])
        smart = [random_double() for _ in SMART_COLUMNS]
        smart[2], smart[5] = None, None if split == "train" else smart[5]
        metadata = (None if rng.random() < 0.02 else date, serial, choice(_TEXTS))
        return (
            _FIRST_SEQ + seq,
            split,
            *metadata,
            choice([None, -1, 4 * 10**12]),
            failure,
            *smart,
        )

    def make_submissions(ids: list, count: int) -> list[tuple]:
        classes = [None, -1, 0, 0, 1, 2, 3, 4, 5, 2**31 - 1]
        rows = [
            (choice("aAbc"), sample_skewed_key(ids[4], [*ids, 777]), choice(classes))
            for _ in range(count)
        ]
        return [
            *rows,
            ("never valid", ids[0], 9),
            ("never paired", None, 0),
            ("one", ids[1], 0),
        ]

    ingest_fields = {"seq": _LONG, "split": _TEXT}
    write_table(
        "vehicle_readouts",
        {
            **ingest_fields,
            "vehicle_id": _LONG,
            **dict.fromkeys(["time_step", *VEHICLE_SENSORS], _DOUBLE),
        },
        [make_vehicle_readout(seq) for seq in range(901)],
    )
    drive_fields = {
        "date": pa.date32(),
        "serial_number": _TEXT,
        "model": _TEXT,
        "capacity_bytes": _LONG,
    }
    write_table(
        "drive_readouts",
        {
            **ingest_fields,
            **drive_fields,
            "failure": _INT,
            **dict.fromkeys(SMART_COLUMNS, _DOUBLE),
        },
        [make_drive_readout(seq) for seq in range(900)],
    )
    specifications = []
    for vehicle_id in [*_VEHICLES[1:], 500]:
        split = choice(_SPLITS)
        last_spec = None if split == "train" else "held out"
        specifications += [
            (vehicle_id, split, *rng.choices(_TEXTS, k=4), last_spec)
        ] * choice([1, 1, 3])
    write_table(
        "vehicle_specs",
        {"vehicle_id": _LONG, **dict.fromkeys(["split", *SPEC_COLUMNS], _TEXT)},
        specifications,
    )
    outcomes = [
        (v, random_double(), choice([1] * 6 + [0, 2, None]))
        for v in [*range(2, 23), -7, -1, 600]
    ]
    write_table(
        "vehicle_outcomes",
        {
            "vehicle_id": _LONG,
            "length_of_study_time_step": _DOUBLE,
            "in_study_repair": _INT,
        },
        [(1, 54.0, 1), *outcomes],
    )
    write_table(
        "vehicle_labels",
        {"vehicle_id": _LONG, "class_label": _INT},
        [
            (vehicle_id, choice([0, 0, 1, 2, 3, 4, 4, 7]))
            for vehicle_id in _VEHICLES[:-3]
        ],
    )
    submission_fields = {"model_name": _TEXT, "id": _LONG, "label": _INT}
    write_table(
        "vehicle_submissions", submission_fields, make_submissions(_VEHICLES, 200)
    )
    case_ids = list(range(26))
    write_table(
        "drive_ids",
        {"id": _LONG, "serial_number": _TEXT},
        [(i, choice(_SERIALS)) for i in case_ids],
    )
    write_table(
        "drive_labels",
        {"id": _LONG, "label": _INT},
        [
            (case_id, choice([0, 0, 1, 1, 2, 2, 3, -1]))
            for case_id in [*case_ids[:20], 99]
        ],
    )
    write_table(
        "drive_submissions",
        {"model_name": _TEXT, "split": _TEXT, "id": _LONG, "label": _INT},
        [
            (name, choice(["validation", "test"]), *rest)
            for name, *rest in make_submissions(case_ids, 300)
        ],
    )
    write_table(
        "csv_uploads",
        {
            "upload_id": _LONG,
            "dataset": _TEXT,
            "kind": _TEXT,
            "split": _TEXT,
            "body": _TEXT,
        },
        [
            (i, dataset, kind, "test", body)
            for i, (dataset, kind, body) in enumerate(_UPLOADS)
        ],
    )
    cost_entries = [
        (t, p, 2**33 + 10 * t + p) for t in range(-1, 8) for p in range(-1, 6)
    ]
    cost_fields = {"true_class": _INT, "predicted_class": _INT, "cost": _LONG}
    write_table(
        "cost_matrices",
        {"matrix_name": _TEXT, "fleet": _TEXT, **cost_fields},
        [
            ("wide", fleet, *entry)
            for fleet in ("vehicle", "drive", "turbine")
            for entry in cost_entries
        ]
        + [("draft", "vehicle", 0, 0, 1)],
    )
    start = datetime.datetime(2024, 1, 1)
    timestamps = [
        None,
        *(start + datetime.timedelta(microseconds=n) for n in range(60)),
    ]
    events = [
        (
            choice(range(9)),
            choice(timestamps),
            sample_skewed_key(1, range(9)),
            random_double(),
        )
        for _ in range(300)
    ]
    write_table(
        "events",
        {
            "event_id": _LONG,
            "ts": pa.timestamp("us"),
            "user_id": _LONG,
            "value": _DOUBLE,
        },
        events + events[:100],
    )
