"""Sample tables for tests. All patients, diagnoses and notes are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens.sources import SCHEMAS

# The day before a DST transition in New York, when clocks skip from 02:00 to 03:00.
BASE_TIME = datetime(2150, 3, 7)

VENTILATOR = 1
HEART_RATE = 3
TEMPERATURE = 4
ALARM = 5
SYSTOLIC = 6
FAHRENHEIT = 7
MEAN_PRESSURE, BREATHING_RATE = 9, 11

ITEMS = [
    (VENTILATOR, "Ventilator Mode", "Respiratory", None, None, None),
    (2, "VENT RATE", None, "/min", 8.0, 30.0),
    (HEART_RATE, "Heart Rate", "Routine Vital Signs", "bpm", 60.0, 100.0),
    (TEMPERATURE, "Temperature Celsius", "Routine Vital Signs", "°C", 36.0, 38.0),
    (ALARM, "Heart Rate Alarm - High", "Alarms", "bpm", None, None),
    (SYSTOLIC, "Systolic Pressure", "VITAL SIGNS", "mmHg", math.nan, 110.0),
    (FAHRENHEIT, "Temperature (F)", "vital signs", "°F", 96.8, -math.inf),
    (8, "Systolic Pressure", "Lines", " mmHg ", 90.0, 160.0),
    (MEAN_PRESSURE, "Mean Arterial Pressure", "Vital Signs", None, 100.0, 70.0),
    (10, "Mean Arterial Pressure", "Vital  Signs", "mmHg", None, None),
    (BREATHING_RATE, "Breathing Rate", "Vital Signs", "bpm", math.inf, None),
    (12, "Oxygen Saturation", "Vital Signs", "%", 92.0, None),
    (13, None, "Vital Signs", None, None, None),
    (14, "Ventricular Rate", "Vital Signs", "bpm", 60.0, 100.0),
    (15, " Vent check", "Respiratory", None, None, None),
]

DIAGNOSIS_TITLES = [
    "Severe SEPSIS",
    "Septic shock",
    " Septic gland",
    "Aseptic necrosis",
    "Late septicemia",
    "Old septicaemia",
    "Sepsis of the kidney",
    "Acute KIDNEY failure",
    "Kidney stone",
    "Kidney stone",
    "Heart failure",
    "Crohn's disease",
    "Burn of 50% of skin",
    "Loss of 50%",
    "Ödem der Lunge",
    "a_b syndrome",
    "axb syndrome",
    "Back\\slash\nlung",
    "",
    None,
    None,
    "𝛼 deficiency",
]

CHART_VALUES = [
    0.0,
    -5.0,
    37.0,
    50.0,
    60.0,
    80.5,
    100.0,
    120.0,
    140.0,
    1000.0,
    math.nan,
    -math.inf,
    None,
]

DAYS_TO_DEATH = [-2, 0, 1, 28, 29, 31, 32, 91, 366, 400]

SEARCH_TERMS = [
    "kidney",
    "K_DNEY",
    "acute%failure",
    "'s",
    "ÖDEM",
    "50\\%",
    "50\\",
    "a\\_b",
    "lu\\ng",
    "\\\\",
    "slash_lung",
    "h.art",
    "",
    None,
]

TEXTS = [
    None,
    None,
    "",
    "NULL",
    "\\N",
    " a ",
    'a,"b"\\',
    "a\nb",
    "a\r\nb\rc",
    "\t",
    "#é𝛼",
    "\uffff",
]


def at(hours: float = 0, **kwargs: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours, **kwargs)


def rows_to_dicts(table: str, rows: list[tuple]) -> list[dict]:
    """Convert tuples in schema column order to dicts. Omitted trailing columns load as null."""
    return [dict(zip(SCHEMAS[table].names, row)) for row in rows]


def chart_row(
    itemid: int, charttime: datetime | None, valuenum: float | None = None, **overrides
) -> dict:
    ids = {"subject_id": 1, "hadm_id": 10, "stay_id": 100, "itemid": itemid}
    return {
        **ids,
        "charttime": charttime,
        "storetime": charttime,
        "valuenum": valuenum,
        **overrides,
    }


def as_arrow(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


def write_tables(folder: Path, rows: dict[str, list[dict]]) -> str:
    for table in SCHEMAS:
        pq.write_table(
            as_arrow(table, rows.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def small_cohort() -> dict[str, list[dict]]:
    """Build a cohort small enough to verify by hand.

    Patient 4 is missing from the patients table, and patient 0 has no admissions.
    """
    parse_time = datetime.fromisoformat
    stays = [
        (100, 1, 10, parse_time("2150-01-10 10:00")),
        (110, 1, 11, parse_time("2150-02-09 10:00")),
        (111, 1, 11, parse_time("2150-02-10 10:00")),
        (200, 2, 20, parse_time("2163-06-01 10:00")),
        (300, 3, 30, parse_time("2170-05-01 00:00")),
        (400, 4, 40, parse_time("2175-01-01 10:00")),
    ]
    admissions_by_diagnosis = {
        ("A41", 10, "Sepsis, unspecified organism"): [10, 40],
        ("038", 9, "Unspecified septicemia"): [11],
        ("785", 9, "Septic shock"): [11, 20],
        ("785", 10, "Crohn's disease"): [20],
        ("M87", 10, "Aseptic necrosis of bone"): [30],
        ("N17", 10, "Acute kidney failure"): [10, 10, 30],
    }
    diagnoses = [
        (hadm_id, 1, *entry[:2])
        for entry, hadm_ids in admissions_by_diagnosis.items()
        for hadm_id in hadm_ids
    ]
    tables = {
        "patients": [
            (3, "F", 40, 2170, date(2172, 5, 1)),
            (1, "F", 60, 2150, date(2150, 2, 10)),
            (2, "M", 91, 2160, None),
            (0, "M", 30, 2180, None),
        ],
        "admissions": [
            (30, 3, parse_time("2170-05-01 00:00"), None, "BLACK", 0),
            (11, 1, parse_time("2150-02-09 08:00"), None, "OTHER", 1),
            (10, 1, parse_time("2150-01-10 08:00"), None, "WHITE", 0),
            (20, 2, parse_time("2163-06-01 08:00"), None, "ASIAN", 1),
            (40, 4, parse_time("2175-01-01 08:00"), None, "UNKNOWN", 0),
        ],
        "icustays": [
            (*ids, "MICU", "MICU", intime, intime + timedelta(hours=6), 0.25)
            for *ids, intime in reversed(stays)
        ],
        "d_icd_diagnoses": list(admissions_by_diagnosis),
        "diagnoses_icd": [*diagnoses, (40, 2, "ZZZ", 10)],
        "d_items": ITEMS[:5],
    }
    chart_events = [
        chart_row(TEMPERATURE, at(13), 37.2),
        chart_row(HEART_RATE, None, 90.0),
        chart_row(HEART_RATE, at(12)),
        chart_row(HEART_RATE, at(11), 80.0),
        chart_row(ALARM, at(14), 120.0),
        chart_row(HEART_RATE, at(15), 70.0, stay_id=999),
    ]
    return {
        "chartevents": chart_events,
        **{table: rows_to_dicts(table, rows) for table, rows in tables.items()},
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables from small value sets, so ties and boundary values are common.

    The data includes nulls, NaN, infinities, duplicates, orphaned foreign keys, inverted intervals
    and timestamps on both sides of the Unix epoch. Keys are skewed: patient 0, admission 0 and
    stay 0 each account for about a third of the rows that reference a patient, admission or stay.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_id(count: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(-2, count + 2)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def add_offset(time: datetime, hours: list[float]) -> datetime:
        return time + timedelta(
            hours=choice(hours), microseconds=choice([0, 0, 0, 0, 0, 1, -1])
        )

    def get_base_time(subject_id: int) -> datetime:
        return datetime(1969, 12, 30) if subject_id % 7 == 3 else BASE_TIME

    patients = [
        (
            subject_id,
            choice(["F", "F", "M", "M", "f", None]),
            maybe_null(choice([-3, 61, 64, 65, 89, 91, 300])),
            maybe_null(get_base_time(subject_id).year - choice([0, 1])),
            choice(
                [
                    None,
                    get_base_time(subject_id).date() + timedelta(choice(DAYS_TO_DEATH)),
                ]
            ),
        )
        for subject_id in range(40)
    ]
    admissions = []
    for hadm_id in range(120):
        subject_id = skewed_id(40)
        admittime = add_offset(
            get_base_time(subject_id),
            [24 * days for days in (0, 0, 1, 2, 32, 365, 366, 730)],
        )
        race = choice(
            ["WHITE", " white ", "Asian", "Éwé", "unknown", "", " ", "\tASIAN", None]
        )
        dischtime = maybe_null(add_offset(admittime, [-48, -24, 0, 24, 48, 48]))
        admissions.append(
            (
                hadm_id,
                subject_id,
                admittime,
                dischtime,
                race,
                choice([0, 0, 0, 1, 1, 2, None]),
            )
        )

    stays = []
    for stay_id in range(110):
        hadm_id = rng.randrange(-2, 122) if stay_id % 10 else 0
        use_random_subject = not 0 <= hadm_id < 120 or rng.random() < 0.05
        subject_id = (
            rng.randrange(-2, 44) if use_random_subject else admissions[hadm_id][1]
        )
        intime = add_offset(
            get_base_time(subject_id), [0, 0, 2, 10, 24, 26.5, 50, 100, 200]
        )
        outtime = add_offset(
            intime, [-24, -2, 0, 0.5, 8, 24, 24, 72] if stay_id else [2100]
        )
        unit = choice(["North", "North", "north", "South", None])
        los = choice([-1.0, 0.0, 0.5, 1.0, 2.25, 3.0, 90.0, math.nan, math.inf, None])
        times = (
            (maybe_null(intime), maybe_null(outtime)) if stay_id else (intime, outtime)
        )
        stays.append(
            (stay_id, subject_id, hadm_id, unit, maybe_null("South"), *times, los)
        )

    icd_lookup = [
        (f"{index // 2:03d}", 9 + index % 2, title)
        for index, title in enumerate(DIAGNOSIS_TITLES)
    ]
    codes = [entry[:2] for entry in icd_lookup] + [
        ("1", 9),
        ("001 ", 10),
        (None, 9),
        ("001", None),
    ]
    diagnoses = [
        (skewed_id(120), choice([1, 2, 3]), *choice(codes)) for _ in range(900)
    ]

    chart_events = []
    for _ in range(5000):
        stay_id = skewed_id(45)
        _, subject_id, hadm_id, *_ = stays[stay_id]
        if rng.random() < 0.002:
            subject_id = rng.randrange(44)
        if stay_id < 2 and rng.random() < 0.1:
            hadm_id = 500
        charttime = add_offset(
            get_base_time(subject_id),
            [-1, 0, 2, 4, 8, 10, 24, 26.5, 27, 41, 55, 70, 72, 120, 170],
        )
        charttime += timedelta(seconds=choice([0] * 8 + [17, 18, 522]))
        value = choice(CHART_VALUES)
        chart_events.append(
            (
                subject_id,
                hadm_id,
                stay_id,
                maybe_null(charttime),
                maybe_null(add_offset(charttime, [-1, 0, 0.5, 24, 900])),
                choice([VENTILATOR, HEART_RATE, HEART_RATE, SYSTOLIC, *range(1, 17)]),
                choice(TEXTS),
                value,
                choice([None, None, "bpm", " BPM ", "°c", "°F", "mmHg", ""]),
            )
        )
    chart_events += rng.sample(chart_events, 300)

    vital_types = [None, "", "RATE", "_emp%(f)", "none"]
    limits = [None, 0, 30]
    studies = [
        (n, f"study {n}", term, vital_types[n % 5], limits[n % 3])
        for n, term in enumerate(SEARCH_TERMS)
    ]
    study_subjects = [
        (1, None),
        (2, 999),
        (99, 1),
        *((choice([0, 4, 12]), maybe_null(skewed_id(40))) for _ in range(90)),
    ]

    tables = {
        "patients": patients,
        "admissions": admissions,
        "icustays": stays,
        "d_icd_diagnoses": icd_lookup,
        "diagnoses_icd": diagnoses,
        "d_items": ITEMS,
        "chartevents": chart_events,
        "studies": studies,
        "study_subjects": study_subjects,
        "transfers": _generate_edge_case_transfers(random.Random(seed), stays),
    }
    return {
        table: rows_to_dicts(table, rng.sample(rows, len(rows)))
        for table, rows in tables.items()
    }


def _generate_edge_case_transfers(
    rng: random.Random, stays: list[tuple]
) -> list[tuple]:
    transfers = []
    for transfer_id in range(600):
        stay_id = rng.randrange(-2, len(stays)) if transfer_id % 3 else 0
        hours = rng.choice([-1, 0, 0.5, 2, 8, 23, 24, 50, 56, 72, 104, 900])
        transfer_time = (stays[stay_id][5] or BASE_TIME) + timedelta(hours=hours)
        unit = rng.choice(["North", "North", "north", "South", "South", None])
        transfers.append(
            (transfer_id, stay_id, transfer_time if transfer_id % 20 else None, unit)
        )
    return transfers
