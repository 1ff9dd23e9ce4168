"""Normalize and validate the read API's ``estado`` parameter, as a single value or a column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, upper, when

from vitrine.errors import InvalidStateError

# The codes of Brazil's 26 states and its Federal District.
STATE_CODES = tuple(
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()
)

# The characters that have Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def state_code(estado: Column | str) -> Column:
    """Return the trimmed, uppercase state code, or null if it is invalid."""
    normalized = upper(btrim(estado, lit(WHITE_SPACE)))
    return when(normalized.isin(*STATE_CODES), normalized)


def require_state_code(estado: str) -> str:
    """Normalize a single value like ``state_code``, raising ``InvalidStateError`` if it is invalid."""
    normalized = estado.strip(WHITE_SPACE).upper()
    if normalized not in STATE_CODES:
        raise InvalidStateError(estado)
    return normalized
