"""Declared schemas of the source tables. Timestamps are in local time with second precision."""

ID = "bigint"
INT = "int"
TEXT = "string"
REAL = "double"
TIME = "timestamp_ntz"
DATE = "date"

SOURCE_TABLES: dict[str, dict[str, str]] = {
    "patients": {
        "subject_id": ID,
        "gender": TEXT,
        "anchor_age": INT,
        "anchor_year": INT,
        "anchor_year_group": TEXT,
    },
    "admissions": {
        "hadm_id": ID,
        "subject_id": ID,
        "admittime": TIME,
        "dischtime": TIME,
        "deathtime": TIME,
        "edregtime": TIME,
        "edouttime": TIME,
        "admission_type": TEXT,
        "admit_provider_id": TEXT,
        "admission_location": TEXT,
        "discharge_location": TEXT,
        "insurance": TEXT,
        "language": TEXT,
        "marital_status": TEXT,
        "ethnicity": TEXT,
    },
    "transfers": {
        "transfer_id": ID,
        "subject_id": ID,
        "hadm_id": ID,
        "eventtype": TEXT,
        "careunit": TEXT,
        "intime": TIME,
        "outtime": TIME,
    },
    "inputevents": {
        "orderid": ID,
        "subject_id": ID,
        "hadm_id": ID,
        "itemid": ID,
        "ordercategoryname": TEXT,
        "isopenbag": INT,
        "starttime": TIME,
        "endtime": TIME,
        "storetime": TIME,
        "totalamount": REAL,
        "rate": REAL,
        "amount": REAL,
        "originalamount": REAL,
        "originalrate": REAL,
        "patientweight": REAL,
    },
    "d_items": {
        "itemid": ID,
        "label": TEXT,
        "abbreviation": TEXT,
        "linksto": TEXT,
        "category": TEXT,
        "unitname": TEXT,
        "param_type": TEXT,
        "lownormalvalue": "smallint",
        "highnormalvalue": "float",
    },
    "diagnoses_icd": {
        "subject_id": ID,
        "hadm_id": ID,
        "seq_num": INT,
        "icd_code": TEXT,
        "icd_version": INT,
    },
    "d_icd_diagnoses": {"icd_code": TEXT, "icd_version": INT, "long_title": TEXT},
    "omr": {
        "subject_id": ID,
        "chartdate": DATE,
        "result_name": TEXT,
        "result_value": TEXT,
    },
    "icustays": {
        "stay_id": ID,
        "subject_id": ID,
        "hadm_id": ID,
        "first_careunit": TEXT,
        "last_careunit": TEXT,
        "intime": TIME,
        "outtime": TIME,
    },
    "chartevents": {
        "subject_id": ID,
        "hadm_id": ID,
        "stay_id": ID,
        "itemid": ID,
        "charttime": TIME,
        "storetime": TIME,
        "value": TEXT,
        "valuenum": REAL,
        "valueuom": TEXT,
    },
    "pharmacy": {
        "pharmacy_id": ID,
        "subject_id": ID,
        "hadm_id": ID,
        "medication": TEXT,
        "status": TEXT,
        "starttime": TIME,
        "stoptime": TIME,
        "entertime": TIME,
        "verifiedtime": TIME,
        "expirationdate": TIME,
    },
    "microbiologyevents": {
        "microevent_id": ID,
        "subject_id": ID,
        "hadm_id": ID,
        "chartdate": DATE,
        "charttime": TIME,
        "storedate": DATE,
        "storetime": TIME,
        "spec_type_desc": TEXT,
        "org_name": TEXT,
        "comments": TEXT,
    },
}

# The tables that every load reads. Others only feed the date dimension.
BUSINESS_TABLES = (
    "patients",
    "admissions",
    "transfers",
    "inputevents",
    "d_items",
    "diagnoses_icd",
    "d_icd_diagnoses",
    "omr",
)

# Additional tables that a source may include. Only their date and timestamp columns are read.
OPTIONAL_TABLES: dict[str, dict[str, str]] = {
    "datetimeevents": {"charttime": TIME, "storetime": TIME, "value": TIME},
    "emar": {"charttime": TIME, "scheduletime": TIME, "storetime": TIME},
    "hcpcsevents": {"chartdate": DATE},
    "labevents": {"charttime": TIME, "storetime": TIME},
    "outputevents": {"charttime": TIME, "storetime": TIME},
    "poe": {"ordertime": TIME},
    "prescriptions": {"starttime": TIME, "stoptime": TIME},
    "procedureevents": {"starttime": TIME, "endtime": TIME, "storetime": TIME},
    "procedures_icd": {"chartdate": DATE},
    "services": {"transfertime": TIME},
}


def declared_columns(table: str) -> dict[str, str]:
    """Return a table's column names and types in schema order."""
    columns = SOURCE_TABLES.get(table) or OPTIONAL_TABLES.get(table)
    if columns is None:
        raise KeyError(f"no source table is declared under the name {table!r}")
    return columns


def schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark's readers."""
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in declared_columns(table).items()
    )


def time_columns(table: str) -> tuple[str, ...]:
    return tuple(
        name for name, dtype in declared_columns(table).items() if dtype in (TIME, DATE)
    )
