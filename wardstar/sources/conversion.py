"""Lossless conversion from a source's standard database types to the declared column types."""

import re
from dataclasses import dataclass

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPE_PATTERN = re.compile(
    rf"{'|'.join(_INTEGER_TYPES)}|float|double|decimal\(.*\)"
)
_TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")
_TYPE_WIDENING_CHAINS = (_INTEGER_TYPES, ("float", "double"), ("date", "timestamp_ntz"))


@dataclass(frozen=True)
class ConversionPolicy:
    """Allows casts between numeric types and between temporal types.

    Attributes:
        zone: The hospital's time zone. Timezone-aware timestamps are converted to its local time.
    """

    zone: str = "UTC"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w/:+-]+", self.zone):
            raise ValueError(f"{self.zone!r} is not the name of a time zone")

    def allows(self, source_type: str, target_type: str) -> bool:
        dtypes = (source_type, target_type)
        return all(map(_NUMERIC_TYPE_PATTERN.fullmatch, dtypes)) or all(
            dtype in _TEMPORAL_TYPES for dtype in dtypes
        )

    def converted(self, column: str, source_type: str, target_type: str) -> str:
        """Return a SQL expression that casts the column to the target type."""
        expr, _ = self._unzoned(column, source_type)
        return f"TRY_CAST({expr} AS {target_type})"

    def changed(self, column: str, source_type: str, target_type: str) -> str | None:
        """Return a SQL predicate that detects a lossy cast, or None if it is always lossless."""
        expr, source_type = self._unzoned(column, source_type)
        widenings = (
            chain[chain.index(source_type) :]
            for chain in _TYPE_WIDENING_CHAINS
            if source_type in chain
        )
        if source_type == target_type or any(
            target_type in chain for chain in widenings
        ):
            return None
        return f"TRY_CAST(TRY_CAST({expr} AS {target_type}) AS {source_type}) IS DISTINCT FROM {expr}"

    def _unzoned(self, column: str, source_type: str) -> tuple[str, str]:
        if source_type != "timestamp":
            return f"`{column}`", source_type
        # Avoid a cast, which would depend on the session time zone.
        utc_expr = f"TIMESTAMP_NTZ '1970-01-01' + unix_micros(`{column}`) * INTERVAL 1 MICROSECOND"
        if self.zone == "UTC":
            return f"({utc_expr})", "timestamp_ntz"
        return f"convert_timezone('UTC', '{self.zone}', {utc_expr})", "timestamp_ntz"
