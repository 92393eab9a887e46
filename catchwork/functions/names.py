"""Parse facility and worker names from free text, and derive report labels, usernames and passwords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catchwork.functions.text import WORD_CHARACTERS, or_default, strip

UNSPECIFIED_FACILITY = "Unspecified Facility"

# Forbidden characters and maximum label length for each report type.
FACILITY_LABEL_FORBIDDEN = "[]\\/*?"
FACILITY_LABEL_LENGTH = 30
WORKER_LABEL_FORBIDDEN = "[]:*?/"
WORKER_LABEL_LENGTH = 31


def facility_of(unit_name: Column | str) -> Column:
    """Extract the facility from a catchment name of the form 'Area (Facility)'."""
    open_paren_pos = F.instr(unit_name, "(")
    after_paren = F.substr(unit_name, open_paren_pos + 1)
    facility = strip(F.substring_index(after_paren, ")", 1))
    return F.when((open_paren_pos > 0) & after_paren.contains(")"), facility).otherwise(
        UNSPECIFIED_FACILITY
    )


def display_name(created_by: Column | str) -> Column:
    """Convert 'Surname, Given (login)' to 'Given Surname'."""
    without_login = strip(
        F.regexp_replace(created_by, rf"\([{WORD_CHARACTERS}]+\)", "")
    )
    return strip(F.array_join(F.reverse(F.split(without_login, ", ")), " "))


def login_of(created_by: Column) -> Column:
    """Extract the login from 'Surname, Given (login)'. Text in any other format is returned unchanged."""
    after_paren = F.substring_index(created_by, "(", -1)
    has_login = created_by.contains("(") & created_by.endswith(")")
    return F.when(has_login, F.left(after_paren, F.length(after_paren) - 1)).otherwise(
        created_by
    )


def normalize_card_number(head_id: Column | str) -> Column:
    """Trim and uppercase an identity card number, returning null if it is blank."""
    return F.nullif(F.upper(strip(head_id)), F.lit(""))


def normalize_registration_type(registration_type: Column | str) -> Column:
    """Trim and lowercase a registration type, returning 'unspecified' if it is null or blank."""
    return or_default(F.lower(strip(registration_type)), "unspecified")


def facility_label(facility: Column | str) -> Column:
    """Sanitize and truncate a facility name for use as a sheet name."""
    sanitized = F.translate(
        facility, FACILITY_LABEL_FORBIDDEN, "_" * len(FACILITY_LABEL_FORBIDDEN)
    )
    return or_default(strip(F.substring(sanitized, 1, FACILITY_LABEL_LENGTH)), "_")


def worker_label(worker: Column | str, catchments: Column | str) -> Column:
    """Combine a worker's name and catchments into a sanitized, truncated sheet name."""
    sanitized = F.translate(
        F.concat_ws(" - ", worker, catchments), WORKER_LABEL_FORBIDDEN, ""
    )
    return F.substring(sanitized, 1, WORKER_LABEL_LENGTH)


def initial(name: Column | str) -> Column:
    """Return the first character of a name."""
    return F.substring(name, 1, 1)


def name_columns(name_words: Column) -> dict[str, Column]:
    """Build `first_name` and `surname` columns from the words of a full name. A single word is used for both."""
    return {
        "first_name": F.get(name_words, 0),
        "surname": F.try_element_at(name_words, F.lit(-1)),
    }


def username_candidates(name_words: Column) -> Column:
    """Return candidate usernames for the lowercased words of a full name, in order of preference."""
    first = F.get(name_words, 0)
    middle = F.get(name_words, 1)
    last = F.try_element_at(name_words, F.lit(-1))
    shortest = F.concat(initial(first), last)
    with_middle = F.array(
        shortest,
        F.concat(initial(first), initial(middle), last),
        F.concat(first, middle, last),
    )
    return F.when(F.size(name_words) == 3, with_middle).otherwise(
        F.array(shortest, F.concat(first, last))
    )


def capped_username_candidates(
    first_name: Column | str, surname: Column | str
) -> Column:
    """Return three candidate usernames. The last is the fallback and is used even if it is already taken."""
    full_name = F.lower(F.concat(first_name, surname))
    return F.array(
        F.lower(F.concat(initial(first_name), surname)),
        full_name,
        F.concat(full_name, F.lit("1")),
    )


def derive_initial_password(
    first_name: Column | str, surname: Column | str, year: int
) -> Column:
    """Derive an initial password from the name and year. It is predictable to the account owner and to anyone else."""
    return F.concat(F.upper(initial(first_name)), F.lower(surname), F.lit(f"@{year}"))
