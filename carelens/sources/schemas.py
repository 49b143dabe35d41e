"""Declared schemas of the feeds.

Reading with a declared schema avoids schema inference over thousands of
files and fails fast when a feed changes shape.
"""

from pyspark.sql import types as T

_ntz = T.TimestampNTZType()
_money = T.DecimalType(12, 2)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "offices": _struct(
        ("office_id", T.IntegerType()), ("office_name", T.StringType()),
        ("region", T.StringType()), ("opened_date", T.DateType())),
    "clinical_events": _struct(
        ("event_id", T.LongType()), ("patient_id", T.LongType()),
        ("event_type", T.StringType()), ("admit_date", T.DateType()),
        ("discharge_date", T.DateType()), ("office_id", T.IntegerType()),
        ("diagnosis", T.StringType()), ("cost", _money),
        ("attending_npi", T.StringType()), ("source_system", T.StringType()),
        ("note", T.StringType()), ("created_timestamp", _ntz)),
    "authorizations": _struct(
        ("authorization_id", T.LongType()), ("patient_id", T.LongType()),
        ("auth_type", T.StringType()), ("auth_start_date", T.DateType()),
        ("auth_end_date", T.DateType()), ("status", T.StringType()),
        ("requesting_npi", T.StringType()), ("updated_timestamp", _ntz)),
    "claims": _struct(
        ("claim_id", T.LongType()), ("patient_id", T.LongType()),
        ("service_date", T.DateType()), ("billing_npi", T.StringType()),
        ("office_id", T.IntegerType()), ("billed_amount", _money),
        ("claim_status", T.StringType()), ("received_timestamp", _ntz)),
    "hie_encounters": _struct(
        ("hie_encounter_id", T.LongType()), ("patient_id", T.LongType()),
        ("encounter_start", T.DateType()), ("encounter_end", T.DateType()),
        ("facility_name", T.StringType()), ("message_type", T.StringType()),
        ("notified_timestamp", _ntz)),
    "provider_registry": _struct(
        ("npi", T.StringType()), ("provider_name", T.StringType()),
        ("specialty", T.StringType()), ("status", T.StringType()),
        ("added_date", T.DateType()), ("last_claim_date", T.DateType())),
    "crm_providers": _struct(
        ("npi", T.StringType()), ("provider_name", T.StringType()),
        ("specialty", T.StringType()), ("updated_timestamp", _ntz)),
    "eligibility_npis": _struct(
        ("npi", T.StringType()), ("provider_name", T.StringType()),
        ("first_seen_date", T.DateType()), ("member_count", T.LongType()),
        ("file_date", T.DateType())),
    "payers": _struct(
        ("payer_id", T.LongType()), ("payer_name", T.StringType()),
        ("plan_type", T.StringType())),
    "payer_members": _struct(
        ("coverage_id", T.LongType()), ("payer_id", T.LongType()),
        ("patient_id", T.LongType()), ("coverage_start", T.DateType()),
        ("coverage_end", T.DateType()), ("pcp_npi", T.StringType())),
    "payer_claims": _struct(
        ("payer_claim_id", T.LongType()), ("payer_id", T.LongType()),
        ("claim_id", T.LongType()), ("payer_status", T.StringType()),
        ("paid_amount", _money), ("processed_timestamp", _ntz)),
}

# The column that identifies a row of each encounter feed, and the column
# that orders its versions.
RECORD_KEYS = {
    "clinical_events": ("event_id", "created_timestamp"),
    "authorizations": ("authorization_id", "updated_timestamp"),
    "claims": ("claim_id", "received_timestamp"),
    "hie_encounters": ("hie_encounter_id", "notified_timestamp"),
}

# The column that holds the first day of a record.
START_DATES = {
    "clinical_events": "admit_date",
    "authorizations": "auth_start_date",
    "hie_encounters": "encounter_start",
    "claims": "service_date",
    "payer_members": "coverage_start",
}
