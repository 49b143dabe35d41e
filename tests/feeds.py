"""Build small feed folders from hand-written rows for edge-case tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from carelens.sources.schemas import SCHEMAS


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> decimal.Decimal | None:
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def write_feeds(spark, tables: dict[str, list[dict]]) -> str:
    """Write each table (missing ones empty) as a parquet folder and return
    the base folder."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(tuples, schema).coalesce(1).write.parquet(
            os.path.join(base, f"{name}.parquet"))
    return base


def event(event_id, patient_id, admit, discharge=None, event_type="ADMISSION", office_id=100,
          cost=None, created="2024-01-01 00:00:00", **extra):
    row = dict(event_id=event_id, patient_id=patient_id, event_type=event_type,
               admit_date=d(admit) if admit else None,
               discharge_date=d(discharge) if discharge else None, office_id=office_id,
               diagnosis="I10", cost=money(cost), attending_npi=None, source_system="EHR_EAST",
               note=None, created_timestamp=ts(created))
    row.update(extra)
    return row


def auth(authorization_id, patient_id, start, end=None, auth_type="INPATIENT",
         status="APPROVED", updated="2024-01-01 00:00:00"):
    return dict(authorization_id=authorization_id, patient_id=patient_id, auth_type=auth_type,
                auth_start_date=d(start), auth_end_date=d(end) if end else None, status=status,
                requesting_npi=None, updated_timestamp=ts(updated))


def claim(claim_id, patient_id, service, npi="1234567890", office_id=100, amount=10,
          status="PAID", received="2024-01-01 00:00:00"):
    return dict(claim_id=claim_id, patient_id=patient_id, service_date=d(service),
                billing_npi=npi, office_id=office_id, billed_amount=money(amount),
                claim_status=status, received_timestamp=ts(received))


def hie(hid, patient_id, start, end=None, facility="F", message="ADMIT", notified=None):
    return dict(hie_encounter_id=hid, patient_id=patient_id, encounter_start=d(start),
                encounter_end=d(end) if end else None, facility_name=facility,
                message_type=message, notified_timestamp=ts(notified) if notified else None)


def office(office_id, name, region):
    return dict(office_id=office_id, office_name=name, region=region,
                opened_date=d("2020-01-01"))
