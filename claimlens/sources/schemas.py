"""Declared schemas of the patent source tables.

Each source is read under its declared ``StructType`` so that a producer changing a type is
caught at the scan instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


APPLICATIONS = _struct(
    ("appln_id", L),
    ("appln_auth", S),
    ("appln_nr", S),
    ("appln_kind", S),
    ("appln_filing_date", D),
    ("ipr_type", S),
    ("docdb_family_id", L),
    ("docdb_family_size", I),
)

PUBLICATIONS = _struct(
    ("pat_publn_id", L),
    ("publn_auth", S),
    ("publn_nr", S),
    ("publn_kind", S),
    ("appln_id", L),
    ("publn_lg", S),
    ("publn_date", D),
    ("publn_first_grant", I),
    ("publn_claims", I),
)

CLASSIFICATIONS = _struct(
    ("appln_id", L),
    ("ipc_class_symbol", S),
    ("ipc_class_level", S),
    ("ipc_version", D),
    ("ipc_value", S),
    ("ipc_position", S),
    ("ipc_gener_auth", S),
)

CITATIONS = _struct(
    ("pat_publn_id", L),
    ("citn_id", I),
    ("citn_origin", S),
    ("cited_pat_publn_id", L),
    ("cited_appln_id", L),
    ("pat_citn_seq_nr", I),
    ("npl_publn_id", L),
    ("npl_citn_seq_nr", I),
    ("citn_gener_auth", S),
)

PERSONS = _struct(
    ("person_id", L),
    ("person_name", S),
    ("person_address", S),
    ("person_ctry_code", S),
    ("doc_std_name_id", L),
    ("psn_sector", S),
)

PERSON_LINKS = _struct(
    ("person_id", L),
    ("pat_publn_id", L),
    ("applt_seq_nr", I),
    ("invt_seq_nr", I),
)

LEGAL_EVENTS = _struct(
    ("appln_id", L),
    ("prs_event_seq_nr", I),
    ("prs_gazette_date", D),
    ("prs_code", S),
    ("lec_id", I),
)

LEGAL_CODES = _struct(
    ("lec_id", I),
    ("event_auth", S),
    ("event_code", S),
    ("impact", S),
    ("event_descr", S),
    ("event_category_code", S),
)

LITIGATION = _struct(
    ("appln_id", L),
    ("publn_year", I),
    ("case_ref", S),
    ("court", S),
)

COUNTRY_CONTINENT = _struct(
    ("iso2", S),
    ("continent", S),
)

LITIGATION_CASES = _struct(
    ("case_id", L),
    ("appln_id", L),
    ("case_filing_date", D),
    ("court", S),
)

SOURCES: dict[str, T.StructType] = {
    "applications": APPLICATIONS,
    "publications": PUBLICATIONS,
    "classifications": CLASSIFICATIONS,
    "citations": CITATIONS,
    "persons": PERSONS,
    "person_links": PERSON_LINKS,
    "legal_events": LEGAL_EVENTS,
    "legal_codes": LEGAL_CODES,
    "litigation": LITIGATION,
    "country_continent": COUNTRY_CONTINENT,
}

#: Tables that only some studies need; a source folder may lack them.
FURTHER_SOURCES: dict[str, T.StructType] = {"litigation_cases": LITIGATION_CASES}
