"""Configuration for a warehouse load."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

# Values used in the hospital's dictionary tables and source feeds.
RED_CELLS = "Packed Red Blood Cells"
PLATELETS = "Pooled Platelets"
HEMOGLOBIN = "Hemoglobin"
BLOOD_KEYWORD = "blood"
ADMIT_EVENT = "admit"


@dataclass(frozen=True)
class Rebasing:
    """Maps a privacy-shifted year onto a real one: ``floor(year / divisor) + offset``."""

    divisor: int = 25
    offset: int = 1927


@dataclass(frozen=True)
class LoadConfig:
    """Settings that determine which rows a load produces.

    Attributes:
        source_name: Source system name used in concept paths.
        staging_name: Staging layer name used in concept paths.
        blood_keyword: An item is a blood product if any of its order categories contains this.
        admit_event: Transfer event type that identifies a stay's admitting unit.
        lookback_years: Years before admission within which a test result is linked to the stay.
        rebasing: Mapping from privacy-shifted years to real years.
        time_columns: Source columns that populate the date dimension, by table. Defaults to every
            time column of every delivered table.
        provider_scope: Attribute a test result to every unit that ever admitted the ``patient``,
            or only to the admitting units of the ``stay``.
        cohort_scope: Load a diagnosis when its ``code`` occurs on any stay with a transfusion, or
            only when its own ``stay`` had a transfusion.
        unify_spellings: Normalize units, test names and diagnosis codes that differ only in case or
            trailing spaces to the dictionary spelling, falling back to the most common one.
    """

    source_name: str = "hospital"
    staging_name: str = "stage_area_1"
    blood_keyword: str = BLOOD_KEYWORD
    admit_event: str = ADMIT_EVENT
    lookback_years: int = 2
    rebasing: Rebasing = Rebasing()
    time_columns: Mapping[str, Sequence[str]] | None = None
    provider_scope: Literal["patient", "stay"] = "patient"
    cohort_scope: Literal["code", "stay"] = "code"
    unify_spellings: bool = False

    def __post_init__(self) -> None:
        if self.provider_scope not in ("patient", "stay"):
            raise ValueError(f"unknown provider scope {self.provider_scope!r}")
        if self.cohort_scope not in ("code", "stay"):
            raise ValueError(f"unknown cohort scope {self.cohort_scope!r}")
