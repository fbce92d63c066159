"""Generate a small hospital dataset with frequent edge cases and data quality issues.

All records are synthetic, including the malformed and oversized strings. Timestamps fall on a
coarse grid around calendar edge cases, so ties and exact window boundaries are common. The data is
skewed: one admission and one patient account for a third of the rows.
"""

import random
from datetime import datetime, timedelta

from tests.support.tables import at

(
    RED_CELLS,
    PLATELETS,
    PLASMA,
    UNLABELLED,
    OVERLONG,
    FLUSH,
    SALINE,
    HEMOGLOBIN,
    UNUSED,
) = range(1, 10)

_BASE_TIMES = [
    at("2118-06-01"),
    at("2149-12-29"),
    at("2150-03-06"),
    at("2152-02-27"),
    at("2160-12-29"),
    at("2181-11-02"),
]
_PLACEHOLDER_TIMES = [at("1969-12-31 23:59:59"), at("1970-01-01")]
_UNITS = [
    "Ward A",
    "Ward A ",
    "ward a",
    "Ward B",
    "Soins intensifs é",
    "discharge",
    None,
]
_CODES = [(f"C{i}", 9 + i % 2) for i in range(24)] + [("C0", 10), ("C 1", 9)]
_RESULT_NAMES = ["Weight (kg)"] * 4 + ["WEIGHT (KG) ", " Weight (kg)"]
_RESULT_NAMES += ["Height (cm)", "Resting Pulse"]
_RESULT_NAMES += [
    "Blood Pressure",
    "Blood_Pressure",
    "a/b",
    "",
    None,
    "n" * 51,
    "1",
    "5",
    "C1_10",
]
_RESULT_VALUES = [
    "80",
    " 79.6 ",
    "64.25",
    "101",
    "0",
    "-3.5",
    "120/80",
    "1.5/2.25",
    "<0.5",
    ">9",
]
_RESULT_VALUES += [
    "70\n",
    "7,5",
    "1e3",
    "5.",
    "1234567890",
    "٨٠",
    "-1/2",
    "< 5",
    "1/2/3",
    "",
    "  ",
]
_RESULT_VALUES += [None, 'said "fine",\r\nthen left \\', "😀" * 255, "v" * 256]


class _RandomGenerator(random.Random):
    def maybe(self, value: object, null_probability: float = 0.08) -> object:
        return None if self.random() < null_probability else value

    def rarely(self, odd: object, default: object, probability: float = 0.05) -> object:
        return odd if self.random() < probability else default

    def after(
        self, base_time: datetime, max_hours: int, min_hours: int = 0
    ) -> datetime:
        hours = self.randrange(min_hours, max_hours + 1, 3)
        return base_time + timedelta(
            hours=hours, seconds=self.choice([0] * 6 + [-1, 1, 59])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 12)
        self.shuffle(rows)
        return rows


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomGenerator(seed)
    subject_ids = [2**33 + i for i in range(30)] + [0, -5]
    stays = [
        {
            "subject_id": rng.rarely(subject_ids[0], rng.choice(subject_ids), 1 / 3),
            "hadm_id": 2**34 + i,
            "began": rng.after(rng.choice(_BASE_TIMES), 48),
        }
        for i in range(90)
    ]
    stays[0]["subject_id"] = subject_ids[0]

    def sample_stay(
        hot_key_probability: float = 1 / 3, pool_size: int = len(stays)
    ) -> tuple[dict, datetime]:
        stay = rng.rarely(stays[0], rng.choice(stays[:pool_size]), hot_key_probability)
        subject_id = rng.rarely(rng.choice(subject_ids), stay["subject_id"], 0.03)
        return {"subject_id": subject_id, "hadm_id": stay["hadm_id"]}, stay["began"]

    return {
        "patients": [
            _make_patient(rng, s, odd=s != subject_ids[0])
            for s in [*subject_ids[:-3], 0, -5, 77]
        ],
        "admissions": [
            _make_admission(rng, stay) for stay in stays if stay is not stays[5]
        ],
        "transfers": rng.with_copies(
            [_make_admit_transfer(rng, i, stay) for i, stay in enumerate(stays[:-4])]
            + [_make_transfer(rng, 1000 + i, *sample_stay()) for i in range(600)]
        ),
        "inputevents": rng.with_copies(
            [
                row
                for i in range(700)
                for row in _make_order_events(rng, i, *sample_stay(pool_size=60))
            ]
        ),
        "d_items": _make_items(),
        "diagnoses_icd": rng.with_copies(
            [row for stay in stays for row in _make_diagnoses(rng, stay)]
        ),
        "d_icd_diagnoses": _make_icd_dictionary(),
        "omr": rng.with_copies(
            [_make_omr_result(rng, *sample_stay()) for _ in range(700)]
        ),
        "icustays": [_make_icu_stay(rng, i, *sample_stay()) for i in range(70)],
        "chartevents": rng.with_copies(
            [_make_chart_event(rng, *sample_stay()) for _ in range(600)]
        ),
        "pharmacy": [_make_prescription(rng, i, *sample_stay()) for i in range(700)],
        "microbiologyevents": [
            _make_culture(rng, i, *sample_stay()) for i in range(200)
        ],
    }


def _make_patient(rng: _RandomGenerator, subject_id: int, odd: bool) -> dict:
    return {
        "subject_id": subject_id,
        "gender": rng.choice(["F", "M", "f", None]),
        "anchor_age": rng.choice(
            [0, 255, None, *range(20, 90, 5)] + [-1, 256, 70_000] * odd
        ),
        "anchor_year": rng.choice(
            [0, 65_535, None, *range(2140, 2160)] + [65_536] * odd
        ),
        "anchor_year_group": rng.choice(["2011 - 2013", "", None]),
    }


def _make_admission(rng: _RandomGenerator, stay: dict) -> dict:
    discharge_time = rng.after(stay["began"], 72, -12)
    return {
        "hadm_id": stay["hadm_id"],
        "subject_id": stay["subject_id"],
        "admittime": rng.maybe(stay["began"]),
        "dischtime": rng.maybe(discharge_time),
        "deathtime": rng.maybe(discharge_time, 0.85),
        "edregtime": rng.maybe(rng.after(stay["began"], 0, -9), 0.5),
        "admission_type": rng.choice(["URGENT", "urgent", "ELECTIVE", None]),
        "admission_location": rng.choice(["HOME", "é" * 255, None]),
        "discharge_location": rng.rarely("x" * 256, rng.choice(["HOME", "", None])),
        "insurance": rng.rarely(None, "Public", 0.2),
        "language": rng.rarely("", "ENGLISH", 0.1),
        "marital_status": rng.rarely("SINGLE", None, 0.1),
        "ethnicity": rng.rarely("e" * 256, rng.rarely("other", "OTHER"), 0.02),
    }


def _make_admit_transfer(rng: _RandomGenerator, transfer_id: int, stay: dict) -> dict:
    ids = {name: stay[name] for name in ("subject_id", "hadm_id")}
    unit = "Ward A" if transfer_id == 0 else rng.rarely("u" * 1001, rng.choice(_UNITS))
    eventtype = rng.choice(["admit", "ADMIT", "admit  "])
    transfer = _make_transfer(rng, transfer_id, ids, stay["began"])
    return transfer | ids | {"eventtype": eventtype, "careunit": unit}


def _make_transfer(
    rng: _RandomGenerator, transfer_id: int, ids: dict, admit_time: datetime
) -> dict:
    in_time = rng.after(admit_time, 120)
    return ids | {
        "transfer_id": transfer_id,
        "hadm_id": rng.maybe(ids["hadm_id"], 0.03),
        "eventtype": rng.rarely(
            "Admit", rng.choice(["transfer", " admit", "ED", None]), 0.02
        ),
        "careunit": rng.choice(_UNITS),
        "intime": rng.maybe(in_time, 0.03),
        "outtime": rng.maybe(rng.after(in_time, 48, -3), 0.02),
    }


def _make_order_events(
    rng: _RandomGenerator, order_id: int, ids: dict, admit_time: datetime
) -> list[dict]:
    item_id = rng.choice(
        [RED_CELLS] * 8 + [PLASMA, UNLABELLED, OVERLONG, FLUSH, SALINE, 404]
    )
    item_id = rng.rarely(PLATELETS, item_id, 0.03)
    start_time = rng.after(admit_time, 120, -6)
    category = rng.choice(
        ["Blood Products", "LIFEBLOOD", "Fluids", None, "blood" + "c" * 251]
    )
    if item_id == SALINE or (item_id == FLUSH and admit_time.year < 2170):
        category = "Fluids"

    def sample_measure() -> float | None:
        typical_value = rng.choice(
            [300, 310, 320, 280.125, 1.015, 0.005, 0.0, -2.675, 3000, None]
        )
        return rng.rarely(
            rng.choice([1e13, -9999999999999.996, 1e300]), typical_value, 0.01
        )

    row = ids | {
        "orderid": rng.rarely(rng.randrange(5), order_id, 0.15),
        "itemid": item_id,
        "ordercategoryname": category,
        "isopenbag": rng.choice([0, 1, None]),
        "starttime": rng.maybe(start_time, 0.04),
        "endtime": rng.maybe(rng.after(start_time, rng.rarely(30, 6), -3), 0.04),
        "storetime": rng.maybe(rng.after(start_time, 27, 21)),
        "totalamount": rng.choice(
            [300.0, 310.0, 320.0] * 5 + [280.125, 0.0, -5.0, 3000.0, None]
        ),
        **{
            name: sample_measure()
            for name in ("rate", "amount", "originalamount", "patientweight")
        },
        "originalrate": rng.choice([9999999999999.99, 1234567890123.45, None]),
    }
    correction = {
        "totalamount": rng.maybe(250.5, 0.3),
        "storetime": rng.maybe(start_time, 0.3),
    }
    return rng.rarely([row, row | correction], [row], 0.1)


def _make_items() -> list[dict]:
    labels = {
        RED_CELLS: "packed red BLOOD cells ",
        PLATELETS: "Pooled Platelets",
        PLASMA: "Plasma",
        UNLABELLED: None,
        OVERLONG: "Cryo",
        FLUSH: "plasma",
        SALINE: "Saline for blood lines",
        HEMOGLOBIN: "HEMOGLOBIN",
        UNUSED: "Packed Red Blood Cells",
    }
    return [
        {
            "itemid": item_id,
            "label": label,
            "abbreviation": "a" * (256 if item_id == OVERLONG else 255),
            "lownormalvalue": -item_id,
            "highnormalvalue": item_id / 10,
        }
        for item_id, label in labels.items()
    ]


def _make_icd_dictionary() -> list[dict]:
    titles = {"C0": "Ulcer with BLEEDING", "C2": "Fever", "C3": "fever "}
    titles |= {"C4": None, "C5": "t" * 1001}
    return [
        {
            "icd_code": code,
            "icd_version": version,
            "long_title": titles.get(code, f"Title {code}"),
        }
        for code, version in [*_CODES, ("LONGCODE", 9), ("LONGCODE", 10), ("#NEVER", 9)]
    ]


def _make_diagnoses(rng: _RandomGenerator, stay: dict) -> list[dict]:
    code_group = rng.choice([_CODES[:9], _CODES[:9], _CODES[9:19], _CODES[19:22], []])
    edge_cases = [
        (None, 9),
        ("C1", None),
        ("c1", 10),
        ("C1 ", 10),
        ("LONGCODE", 10),
        ("UNKNOWN", 9),
    ]
    codes = [code for code in code_group if rng.random() < 0.9]
    codes += rng.sample(
        _CODES[22:] + edge_cases + [(f"R{stay['hadm_id']}", 9)] * 20, rng.randrange(3)
    )
    ids = {name: stay[name] for name in ("subject_id", "hadm_id")}
    return [
        ids | {"seq_num": seq_num, "icd_code": code, "icd_version": version}
        for seq_num, (code, version) in enumerate(codes + codes[:1], 1)
    ]


def _make_omr_result(rng: _RandomGenerator, ids: dict, admit_time: datetime) -> dict:
    offset_days = rng.choice([-732, -731, -730, -729, -400, -30, -1, 0, 1, 2, 3])
    return {
        "subject_id": ids["subject_id"],
        "chartdate": admit_time.date() + timedelta(days=offset_days),
        "result_name": rng.choice(_RESULT_NAMES),
        "result_value": rng.choice(_RESULT_VALUES + _RESULT_VALUES[:4] * 3),
    }


def _make_icu_stay(
    rng: _RandomGenerator, stay_id: int, ids: dict, admit_time: datetime
) -> dict:
    in_time = rng.after(admit_time, 96)
    return ids | {
        "stay_id": stay_id,
        "first_careunit": rng.choice(["ICU", "icu", None]),
        "intime": rng.maybe(in_time),
        "outtime": rng.maybe(rng.after(in_time, 60, -3)),
    }


def _make_chart_event(rng: _RandomGenerator, ids: dict, admit_time: datetime) -> dict:
    return ids | {
        "stay_id": rng.randrange(75),
        "itemid": rng.rarely(SALINE, HEMOGLOBIN, 0.2),
        "charttime": rng.after(admit_time, 150, -30),
        "storetime": rng.maybe(rng.after(admit_time, 150)),
        "valuenum": rng.choice([5.5, 6.9, 7.0, 9.25, 999_999.0, None]),
    }


def _make_prescription(
    rng: _RandomGenerator, pharmacy_id: int, ids: dict, admit_time: datetime
) -> dict:
    start_time = rng.after(admit_time, 120)
    stop_time = rng.rarely(
        at("9999-12-31 23:59:59"), rng.after(start_time, 18, -3), 0.02
    )
    return ids | {
        "pharmacy_id": pharmacy_id,
        "medication": rng.choice(
            ["Drug 1 ", "DRUG 1", None, *(f"Drug {n}" for n in range(30))]
        ),
        "starttime": rng.maybe(start_time, 0.03),
        "stoptime": rng.maybe(stop_time, 0.03),
        "expirationdate": rng.maybe(rng.choice(_PLACEHOLDER_TIMES), 0.9),
    }


def _make_culture(
    rng: _RandomGenerator, microevent_id: int, ids: dict, admit_time: datetime
) -> dict:
    chart_time = rng.after(admit_time, 210)
    return ids | {
        "microevent_id": microevent_id,
        "hadm_id": rng.maybe(ids["hadm_id"]),
        "chartdate": chart_time.date(),
        "charttime": rng.maybe(chart_time, 0.3),
        "org_name": rng.choice([None, "germ 1", *(f"Germ {n}" for n in range(25))]),
        "comments": rng.choice([None, "", '"', "line\nbreak, " * 400]),
    }
