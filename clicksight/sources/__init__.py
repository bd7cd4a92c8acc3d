"""Table scans and sinks."""

from clicksight.sources.tables import (
    ENROLMENTS_SCHEMA,
    FEATURE_NOTES_SCHEMA,
    SITE_VISITS_SCHEMA,
    SITES_SCHEMA,
    read_csv,
    read_enrolments,
    read_feature_notes,
    read_site_visits,
    read_sites,
    read_table,
)

__all__ = [
    "ENROLMENTS_SCHEMA",
    "FEATURE_NOTES_SCHEMA",
    "SITE_VISITS_SCHEMA",
    "SITES_SCHEMA",
    "read_csv",
    "read_enrolments",
    "read_feature_notes",
    "read_site_visits",
    "read_sites",
    "read_table",
]
