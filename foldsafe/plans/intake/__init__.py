"""Ingestion of delivered files and record updates into tables."""

from foldsafe.plans.intake.deliveries import (
    check_delivery_headers,
    ingest_manifest_files,
)
from foldsafe.plans.intake.updates import upsert_manifest

__all__ = [
    "check_delivery_headers",
    "ingest_manifest_files",
    "upsert_manifest",
]
