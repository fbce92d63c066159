"""A synthetic three-patient dataset, small enough to compute the expected warehouse by hand."""

from datetime import date

from tests.support.tables import at

_TIMESTAMP_COLUMNS = {"admittime", "dischtime", "deathtime", "starttime", "endtime"}


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [
        {
            name: at(value) if name in _TIMESTAMP_COLUMNS and value else value
            for name, value in zip(columns.split(), row, strict=True)
        }
        for row in rows
    ]


def make_small_tables() -> dict[str, list[dict]]:
    return {
        "patients": _make_rows("subject_id gender", (1, "F"), (2, "M"), (3, "F")),
        "admissions": _make_rows(
            "subject_id hadm_id admittime dischtime deathtime insurance marital_status",
            (1, 101, "2150-03-10 08:00", "2150-03-15 12:00", None, "Medicaid", None),
            (
                1,
                102,
                "2152-02-28 09:00",
                "2152-03-02 10:00",
                None,
                "Medicare",
                "MARRIED",
            ),
            (
                2,
                201,
                "2160-12-30 20:00",
                "2161-01-03 06:00",
                "2161-01-03 06:00",
                "Other",
                None,
            ),
            (2, 202, "2155-06-01 10:00", "2155-06-02 10:00", None, "Private", "SINGLE"),
        ),
        "transfers": _make_rows(
            "transfer_id subject_id hadm_id eventtype careunit",
            (1, 1, 101, "admit", "MICU"),
            (2, 1, 102, "admit", "SICU"),
            (3, 1, 102, "discharge", None),
            (4, 2, 201, "admit", "MICU"),
            (5, 2, 202, "admit", None),
        ),
        "d_items": _make_rows(
            "itemid label",
            (1, "Packed Red Blood Cells"),
            (2, "Platelets"),
            (3, "Saline"),
        ),
        "inputevents": _make_rows(
            "orderid subject_id hadm_id itemid ordercategoryname starttime endtime totalamount",
            (
                1,
                1,
                101,
                1,
                "Blood Products",
                "2150-03-11 10:00",
                "2150-03-11 11:30",
                350.0,
            ),
            (
                2,
                1,
                101,
                1,
                "Pre Admission",
                "2150-03-12 10:00",
                "2150-03-12 10:20",
                280.125,
            ),
            (3, 1, 102, 1, "BLOOD", "2152-02-28 23:00", "2152-02-29 01:00", 300.0),
            (
                4,
                2,
                201,
                1,
                "Blood Products",
                "2160-12-31 23:00",
                "2161-01-01 01:00",
                375.0,
            ),
            (5, 2, 201, 2, "Blood Products", "2161-01-02 08:00", None, 200.0),
            (6, 2, 202, 3, "Fluids", "2155-06-01 11:00", "2155-06-01 12:00", 1000.0),
        ),
        "d_icd_diagnoses": _make_rows(
            "icd_code icd_version long_title",
            ("D62", 10, "Title A"),
            ("V10", 9, "Title B"),
            ("V10", 10, "Title C"),
            ("I10", 10, "Title D"),
        ),
        "diagnoses_icd": _make_rows(
            "subject_id hadm_id seq_num icd_code icd_version",
            (1, 101, 1, "D62", 10),
            (2, 201, 1, "V10", 9),
            (2, 202, 1, "V10", 10),
            (2, 202, 2, "I10", 10),
        ),
        "omr": _make_rows(
            "subject_id chartdate result_name result_value",
            (1, date(2149, 1, 1), "Weight (Lbs)", "150"),
            (1, date(2150, 3, 15), "Weight (Lbs)", "152"),
            (1, date(2150, 3, 15), "Blood Pressure", "120/80"),
            (2, date(2153, 6, 1), "Weight (Lbs)", "180"),
            (2, date(2160, 1, 5), "Weight (Lbs)", "175"),
        ),
    }


def make_clean_tables() -> dict[str, list[dict]]:
    """Return the small dataset with its missing care unit filled in, so no rows are rejected."""
    tables = make_small_tables()
    tables["transfers"][-1]["careunit"] = "MICU"
    return tables
