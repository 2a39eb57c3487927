"""Small lab tables covering edge cases. All patients, readings and corrupted files are synthetic test data.

Each table is skewed: a single key or reading accounts for about a third of its rows.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from nearlab.protocol import FEATURES

HEADER = ",".join(("id", "diagnosis", *FEATURES))
CONTROL_ID = 2**40
START = datetime(2025, 1, 1)

_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
_INVALID_DIAGNOSES = (
    None,
    "",
    "m",
    " M",
    "NA",
    "benign",
    "\N{CYRILLIC CAPITAL LETTER EM}",
)
_EDGE_CASE_CELLS = (
    None,
    "",
    "NA",
    "nan",
    " 1.5",
    "+1.5",
    ".5",
    "5.",
    "1E+00",
    "inf",
    "-Infinity",
    "1e999",
    "1,5",
    "1.5d",
    "0x1F",
    "1_000",
    "NAN",
    "\t2",
    "2\n",
    "\N{NO-BREAK SPACE}2",
    "\N{FULLWIDTH DIGIT TWO}",
    'redo, "blurred" ' * 200,
)


def generate_edge_case_tables() -> dict[str, pa.Table]:
    rng = Random(7)
    specimens = _generate_specimens(rng)
    patient_ids = [row["id"] for row in specimens]
    tables = {
        "labs": [
            {"lab_id": lab, "lab_name": f"Labor Süd {lab % 2}"} for lab in range(1, 5)
        ],
        "specimens": specimens,
        "intake_rows": _generate_intake_rows(rng, patient_ids),
        "csv_uploads": _generate_csv_uploads(rng),
        "scan_requests": _with_duplicates(
            rng, _generate_scan_requests(rng, patient_ids)
        ),
        "pathology_reports": _with_duplicates(
            rng, _generate_pathology_reports(rng, patient_ids)
        ),
        "tuning_log": _with_duplicates(rng, _generate_tuning_log(rng)),
        "embeddings": _generate_embeddings(rng),
    }
    return {name: pa.Table.from_pylist(rows) for name, rows in tables.items()}


def write_tables(tables: dict[str, pa.Table], output_dir: Path) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_csv_line(rng: Random, patient_id: object) -> str:
    diagnosis = rng.choice("MBB")
    return ",".join(map(str, (patient_id, diagnosis, *_random_reading(rng, diagnosis))))


def _random_reading(rng: Random, diagnosis: str | None) -> list[float]:
    """Generate features: six correlated with size, 21 uniform, one collinear, an integer percentage and a sparse count."""
    size = rng.gauss(1.5 if diagnosis == "M" else 0, 1)
    values = [size * sign + rng.gauss(0, 0.2) for sign in (1, 1, -1, 1, -1, 1)]
    values += [rng.uniform(0, 10 ** (power % 5 - 2)) for power in range(21)]
    if rng.random() < 0.04:
        values[rng.randrange(len(values))] *= -1000
    values = [round(value, 6) for value in values]
    return [
        *values,
        2 * values[-1],
        float(rng.randint(0, 100)),
        float(rng.random() < 0.02),
    ]


_DEFAULT_READING = _random_reading(Random(1), "B")


def _random_diagnosis(rng: Random) -> str | None:
    return rng.choice(_INVALID_DIAGNOSES) if rng.random() < 0.08 else rng.choice("MBB")


def _random_lab_id(rng: Random) -> int | None:
    return rng.choices((1, 2, 3, 5, 6, None), (35, 30, 20, 4, 1, 10))[0]


def _random_timestamp(rng: Random) -> datetime:
    return START + timedelta(days=7 * rng.randrange(6))


def _random_patient_id(rng: Random, patient_ids: list[int]) -> int | None:
    return rng.choices(
        (CONTROL_ID, rng.choice(patient_ids), rng.randrange(40), None), (33, 45, 17, 5)
    )[0]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_specimens(rng: Random) -> list[dict]:
    rows = []
    for patient_id in (CONTROL_ID, -5, 2**63 - 1, *rng.sample(range(100, 10**12), 237)):
        diagnosis = _random_diagnosis(rng)
        values = (
            list(_DEFAULT_READING)
            if rng.random() < 0.33
            else _random_reading(rng, diagnosis)
        )
        if rng.random() < 0.06:
            values[rng.randrange(len(values))] = rng.choice(_NON_FINITE_VALUES)
        metadata = {
            "lab_id": _random_lab_id(rng),
            "measured_at": rng.choice(
                (None, _random_timestamp(rng), _random_timestamp(rng))
            ),
        }
        rows.append(
            {
                "id": patient_id,
                "diagnosis": diagnosis,
                **dict(zip(FEATURES, values)),
                **metadata,
            }
        )
    return rows


def _generate_intake_rows(rng: Random, patient_ids: list[int]) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(-(10**6), 10**15), 500):
        patient_id = _random_patient_id(rng, patient_ids)
        diagnosis = _random_diagnosis(rng)
        if patient_id == CONTROL_ID:
            diagnosis, cells = "B", [
                *map(str, _DEFAULT_READING[:-1]),
                rng.choice(("0", "0", "NA", "", None)),
            ]
        else:
            cells = list(map(str, _random_reading(rng, diagnosis)))
            cells = [
                rng.choice(_EDGE_CASE_CELLS) if rng.random() < 0.02 else cell
                for cell in cells
            ]
        timestamps = {
            "measured_at": rng.choice((None, *[_random_timestamp(rng)] * 5)),
            "received_at": _random_timestamp(rng),
        }
        record = {
            "id": patient_id,
            "diagnosis": diagnosis,
            **dict(zip(FEATURES, cells)),
        }
        rows.append(
            {"row_id": row_id, **record, "lab_id": _random_lab_id(rng), **timestamps}
        )
    return rows


def _generate_csv_uploads(rng: Random) -> list[dict]:
    def generate_lines(start_id: int, count: int) -> list[str]:
        return [
            generate_csv_line(rng, patient_id)
            for patient_id in range(start_id, start_id + count)
        ]

    def transform_lines(transform, lines: list[str]) -> str:
        return "\n".join(",".join(transform(line.split(","))) for line in lines)

    valid_csv = "\n".join([HEADER, *generate_lines(0, 60), ""])
    edge_case_id_lines = [
        generate_csv_line(rng, patient_id)
        for patient_id in (" +900 ", "9.0", "NA", "x", 2**63, -(2**63), 5)
    ]
    csv_texts = [
        valid_csv,
        valid_csv,
        "\N{ZERO WIDTH NO-BREAK SPACE}\r\n"
        + "\r\n".join(
            [HEADER, *generate_lines(100, 10), "", HEADER, *generate_lines(110, 10)]
        ),
        transform_lines(
            lambda cells: [f'"{cell}"' for cell in cells],
            [HEADER, *generate_lines(200, 20)],
        )[:-2],
        transform_lines(reversed, [HEADER, *generate_lines(300, 20)]),
        "\n".join(
            [
                HEADER + ",,f01,note",
                *(line + ',,7,"a, ""b"""' for line in generate_lines(400, 15)),
            ]
        ),
        "\n".join(
            [
                HEADER,
                *edge_case_id_lines,
                "901,M,1",
                "906,m",
                generate_lines(902, 1)[0] + ",extra",
            ]
        ),
        "\n".join([HEADER, '903,M,1"5', '904,"M"x,1', " ", "905,B,1\r"]),
        "\n".join([HEADER.upper(), *generate_lines(500, 3)]),
        '"id,diagnosis\n1,M\n',
        HEADER,
        "\n\n",
        "",
        None,
    ]
    return [
        {
            "upload_id": 2**35 - i,
            "lab_id": 1,
            "file_name": "é 1.csv",
            "received_at": START,
            "csv_text": text,
        }
        for i, text in enumerate(csv_texts)
    ]


def _generate_scan_requests(rng: Random, patient_ids: list[int]) -> list[dict]:
    readings = [
        _DEFAULT_READING if i % 3 == 0 else _random_reading(rng, rng.choice("MB"))
        for i in range(90)
    ]
    invalid_readings = [
        None,
        [],
        _DEFAULT_READING[:5],
        [*_DEFAULT_READING, 1.0],
        *([x, *readings[1][1:]] for x in _NON_FINITE_VALUES),
    ]
    outlier = [value * 1e4 for value in readings[2]]
    return [
        {
            "request_id": request_id,
            "id": _random_patient_id(rng, patient_ids),
            "lab_id": _random_lab_id(rng),
            "requested_at": _random_timestamp(rng)
            + timedelta(microseconds=rng.choice((0, 0, 1, -1))),
            "features": features,
        }
        for request_id, features in enumerate([*readings, *invalid_readings, outlier])
    ]


def _generate_pathology_reports(rng: Random, patient_ids: list[int]) -> list[dict]:
    return [
        {
            "report_id": report_id,
            "id": _random_patient_id(rng, patient_ids),
            "diagnosis": _random_diagnosis(rng),
            "reported_at": _random_timestamp(rng),
        }
        for report_id in range(150)
    ]


def _generate_tuning_log(rng: Random) -> list[dict]:
    rows = []
    configs = [
        (1, "uniform", 1),
        (1, "distance", 1),
        (5, "uniform", 2),
        (5, "Uniform", 2),
        (31, "distance", 3),
    ]
    for study_id, phase, (k, weight, p) in product(
        range(6), ("kfold", "bootstrap", "holdout", "KFold"), configs
    ):
        labels = {1: (0,), 2: (None,)}.get(study_id, (0, 0, 1, 1, None, 2))
        for split_no, case_id in product(
            range(1, rng.randint(1, 7)), range(10 if study_id == 0 else 4)
        ):
            int_fields = {
                "k": k,
                "p": p,
                "split_no": split_no,
                "label": rng.choice(labels),
            }
            int_fields["prediction"] = rng.choice((0, 0, 1, 1, None, -1))
            int32_fields = {
                name: None if value is None else np.int32(value)
                for name, value in int_fields.items()
            }
            other_fields = {
                "study_id": study_id,
                "phase": phase,
                "weight": weight,
                "case_id": case_id,
                "logged_at": START,
            }
            rows.append({**other_fields, **int32_fields})
    return rows


def _generate_embeddings(rng: Random) -> list[dict]:
    rows = []
    for vec_id in range(120):
        label = rng.choice((-1, 3, 4, 9))
        vector = np.float32([rng.gauss(label / 20, 1) for _ in range(64)])
        rows.append({"vec_id": vec_id, "embedding": vector, "label": np.int32(label)})
    rows[0]["label"] = rows[1]["embedding"] = None
    rows[2]["embedding"] = rows[2]["embedding"][:10]
    rows[3]["embedding"][5] = math.nan
    rows[4]["label"] = np.int32(77)
    return rows
