"""The declared shape of the star: seven dimensions and one fact table.

Parquet enforces none of these rules, so :mod:`wardstar.star.constraints` checks them as jobs.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
AUDIT_TIME = TimestampType()
MEASURE = DecimalType(18, 5)

LOAD_TIME = "UPDATE_DATE"


@dataclass(frozen=True)
class Field:
    """A column and its rules. A row that breaks one is quarantined under ``reason``."""

    name: str
    type: DataType
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    required: bool = False
    references: "Table | None" = None
    reported_as: str | None = None

    @property
    def reason(self) -> str:
        return self.reported_as or self.name.lower()


@dataclass(frozen=True)
class Table:
    """A table of the star.

    Rows that share a primary key are all quarantined, unless they come with a ``precedence``
    column, whose lowest value then keeps the key.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    precedence: str | None = None

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]


ADMISSIONS = Table(
    "admissions_dim",
    (
        Field("subject_id", ID, required=True),
        Field("hadm_id", ID, required=True),
        Field("admittime", TIMESTAMP_NTZ),
        Field("dischtime", TIMESTAMP_NTZ),
        Field("deathtime", TIMESTAMP_NTZ),
        Field("admission_location", TEXT, 255),
        Field("discharge_location", TEXT, 255),
    ),
    primary_key="hadm_id",
)

PATIENTS = Table(
    "patients_dimension",
    (
        Field("subject_id", ID, required=True),
        Field("gender", TEXT, 255),
        Field("anchor_age", ShortType(), bounds=(0, 255)),
        Field("anchor_year", INT, bounds=(0, 65535)),
        Field("anchor_year_group", TEXT, 255),
        Field("ethnicity", TEXT, 255),
        Field("insurance", TEXT, 255),
        Field("language", TEXT, 255),
        Field("marital_status", TEXT, 255),
    ),
    primary_key="subject_id",
)

# The names are transliterated Hebrew: taarich_amiti is the real (rebased) time, followed by its
# year, month, day, hour, minute and weekday.
DATES = Table(
    "date_dimension",
    (
        Field("date_id", ID, required=True),
        Field("full_date", TIMESTAMP_NTZ),
        Field("corrected_date", TIMESTAMP_NTZ),
        Field("taarich_amiti", TIMESTAMP_NTZ),
        Field("shana", INT),
        Field("chodesh", INT),
        Field("yom", INT),
        Field("shaa", INT),
        Field("daka", INT),
        Field("yom_shavua", INT),
        Field("quarter", INT),
        Field("semester", INT),
    ),
    primary_key="date_id",
)

DIAGNOSES = Table(
    "diagnoses_dimension",
    (
        Field("diagnosis_cd", TEXT, 10, required=True),
        Field("icd_code", TEXT, 10),
        Field("icd_version", INT),
        Field("diagnosis_name", TEXT, 1000),
    ),
    primary_key="diagnosis_cd",
)

PROVIDERS = Table(
    "provider_dimension",
    (
        Field("provider_cd", ID, required=True),
        Field("eventtype", TEXT, 50),
        Field("careunit", TEXT, 1000),
    ),
    primary_key="provider_cd",
)

BLOOD_PRODUCTS = Table(
    "blood_product_dim",
    (
        Field("itemid", ID, required=True),
        Field("label", TEXT),
        Field("abbreviation", TEXT, 255),
        Field("linksto", TEXT, 255),
        Field("category", TEXT, 255),
        Field("unitname", TEXT, 255),
        Field("param_type", TEXT, 255),
        Field("lownormalvalue", ShortType()),
        Field("highnormalvalue", FloatType()),
    ),
    primary_key="itemid",
)

CONCEPTS = Table(
    "concept_dimension",
    (
        Field("CONCEPT_PATH", TEXT, 700, required=True),
        Field("CONCEPT_CD", TEXT, 50, required=True),
        Field("NAME_CHAR", TEXT, 2000),
        Field(LOAD_TIME, AUDIT_TIME),
        Field("DOWNLOAD_DATE", AUDIT_TIME),
        Field("IMPORT_DATE", AUDIT_TIME),
        Field("SOURCESYSTEM_CD", TEXT, 50),
        Field("UPLOAD_ID", INT),
    ),
    primary_key="CONCEPT_CD",
    precedence="vocabulary_rank",
)

FACTS = Table(
    "observation_fact",
    (
        Field(
            "ENCOUNTER_NUM",
            ID,
            required=True,
            references=ADMISSIONS,
            reported_as="encounter",
        ),
        Field(
            "PATIENT_NUM", ID, required=True, references=PATIENTS, reported_as="patient"
        ),
        Field(
            "CONCEPT_CD",
            TEXT,
            50,
            required=True,
            references=CONCEPTS,
            reported_as="concept",
        ),
        Field(
            "PROVIDER_ID",
            ID,
            required=True,
            references=PROVIDERS,
            reported_as="provider",
        ),
        Field("START_DATE", ID, required=True, references=DATES, reported_as="start"),
        Field("END_DATE", ID, references=DATES, reported_as="end"),
        Field("VALTYPE_CD", TEXT, 50, reported_as="text"),
        Field("TVAL_CHAR", TEXT, 255, reported_as="text"),
        Field("VALUEFLAG_CD", TEXT, 50, reported_as="text"),
        Field("QUANTITY_NUM", MEASURE, reported_as="measure"),
        Field("CONFIDENCE_NUM", MEASURE, reported_as="measure"),
        Field("RATE-NVAL_NUM", MEASURE, reported_as="measure"),
        Field("AMOUNT-NVAL_NUM", MEASURE, reported_as="measure"),
        Field("ORIGINALAMOUNT-NVAL_NUM", MEASURE, reported_as="measure"),
        Field("ORIGINALRATE-NVAL_NUM", MEASURE, reported_as="measure"),
        Field("PATIENTWEIGHT-NVAL_NUM", MEASURE, reported_as="measure"),
        Field(LOAD_TIME, AUDIT_TIME),
        Field("DOWNLOAD_DATE", AUDIT_TIME),
        Field("IMPORT_DATE", AUDIT_TIME),
        Field("SOURCESYSTEM_CD", TEXT, 50, reported_as="text"),
        Field("UPLOAD_ID", INT),
    ),
)

DIMENSIONS = (
    ADMISSIONS,
    PATIENTS,
    DATES,
    DIAGNOSES,
    PROVIDERS,
    BLOOD_PRODUCTS,
    CONCEPTS,
)
TABLES = (*DIMENSIONS, FACTS)

# The three loads that fill the fact table.
RESULT, DIAGNOSIS, TRANSFUSION = LOADS = ("result", "diagnosis", "transfusion")
