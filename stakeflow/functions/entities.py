"""Identity rules for companies, persons and other entities.

A company id is a digit string other than ``0`` with fewer than 17
characters.  An entity id is a company id or an ASCII letters-and-digits
string of 17 or more characters; a person id has exactly 17 characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERSON_ID_LENGTH = 17


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_company_id(c) -> Column:
    c = _col(c)
    return c.isNotNull() & c.rlike("^[0-9]+$") & (c != "0") & (F.length(c) < PERSON_ID_LENGTH)


def is_entity_id(c) -> Column:
    c = _col(c)
    long_form = c.rlike("^[A-Za-z0-9]+$") & (F.length(c) >= PERSON_ID_LENGTH)
    return F.coalesce(is_company_id(c) | long_form, F.lit(False))


def is_person_id(c) -> Column:
    c = _col(c)
    return F.coalesce(F.length(c) == PERSON_ID_LENGTH, F.lit(False))


def is_valid_name(c) -> Column:
    """Not null, not only white space of any kind, and not the text ``null`` in any case."""
    return F.coalesce(~_col(c).rlike(r"(?iU)^\s*(null)?\s*$"), F.lit(False))


def as_company_key(c) -> Column:
    """The id as a bigint when it is a valid company id, else null."""
    c = _col(c)
    return F.when(is_company_id(c), c.try_cast("bigint"))
