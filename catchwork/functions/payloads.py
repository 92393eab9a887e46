"""JSON request payloads for accounts, locations and concepts. Null fields are omitted unless noted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload keys that grant an account access to its org unit: data entry, data viewing and person search.
ENTRY_AND_VIEW_ACCESS = ("organisationUnits", "dataViewOrganisationUnits")
FULL_ACCESS = (*ENTRY_AND_VIEW_ACCESS, "teiSearchOrganisationUnits")

# Locale and name type for every imported concept.
CONCEPT_LOCALE = "en"
CONCEPT_NAME_TYPE = "FULLY_SPECIFIED"

DEFAULT_SOURCE_LABEL = "Org unit"


def _build_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(key) for key, value in fields.items()))


def _build_json(**fields: Column) -> Column:
    return F.to_json(_build_struct(**fields), {"ignoreNullFields": "true"})


def _id_list(column: str) -> Column:
    return F.when(F.isnotnull(column), F.array(_build_struct(id=F.col(column))))


def build_user_payload(password: Column, access_keys: Sequence[str]) -> Column:
    """Build the request payload for a user account.

    Reads `first_name`, `surname`, `username`, `email`, `phone`, `role_id`, `group_id` and `unit_id`.
    """
    return _build_json(
        firstName=F.col("first_name"),
        surname=F.col("surname"),
        username=F.col("username"),
        password=password,
        email=F.col("email"),
        phoneNumber=F.col("phone"),
        userRoles=_id_list("role_id"),
        userGroups=_id_list("group_id"),
        **dict.fromkeys(access_keys, _id_list("unit_id")),
    )


def build_location_payload(source_label: str = DEFAULT_SOURCE_LABEL) -> Column:
    """Build the request payload for a location from `location_name`, `unit_id` and `parent_uuid`."""
    return _build_json(
        name=F.col("location_name"),
        description=F.concat(F.lit(f"{source_label} ID: "), "unit_id"),
        parentLocation=F.nullif("parent_uuid", F.lit("")),
    )


def build_parent_update_payload() -> Column:
    """Build the payload that sets a location's parent to `parent_uuid`. Null is sent explicitly to clear the parent."""
    return F.to_json(
        _build_struct(parentLocation=F.col("parent_uuid")),
        {"ignoreNullFields": "false"},
    )


def build_concept_payload() -> Column:
    """Build the request payload for a concept from `concept_name`, `description`, `datatype` and `concept_class`."""
    locale = F.lit(CONCEPT_LOCALE)
    return _build_json(
        names=F.array(
            _build_struct(
                name=F.col("concept_name"),
                locale=locale,
                conceptNameType=F.lit(CONCEPT_NAME_TYPE),
            )
        ),
        descriptions=F.array(
            _build_struct(description=F.col("description"), locale=locale)
        ),
        datatype=F.col("datatype"),
        conceptClass=F.col("concept_class"),
    )
