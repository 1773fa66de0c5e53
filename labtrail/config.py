"""Vocabulary and defaults shared by every report.

These are configuration values, not logic: event type names of the lab's
event log, the dilution assay, the run status that marks a finished run and
the study names that denote sequencing controls.
"""

from __future__ import annotations

from datetime import datetime

# The fixed evaluation time used when a caller does not pass one.
DEFAULT_AS_OF = datetime(2026, 1, 10, 12, 0, 0)

# History covered by every report, in calendar years before as_of.
LOOKBACK_YEARS = 2

# Lab stages: event type in the log, and the report column it becomes.
SAMPLE_STAGES: dict[str, str] = {
    "sample_manifest.updated": "manifest_uploaded",
    "labware.received": "labware_received",
    "order_made": "order_made",
    "library_start": "library_start",
    "library_complete": "library_complete",
    "sequencing_start": "sequencing_run_start",
    "sequencing_complete": "sequencing_qc_complete",
}

MANIFEST_CREATED = "sample_manifest.created"
MANIFEST_UPDATED = "sample_manifest.updated"
ORDER_MADE = "order_made"
LIBRARY_START = "library_start"
SEQUENCING_START = "sequencing_start"
SEQUENCING_COMPLETE = "sequencing_complete"

# Subject roles on events.
ROLE_SAMPLE = "sample"
ROLE_LABWARE = "labware"
ROLE_STUDY = "study"
ROLE_PROJECT = "project"

# Metadata keys on events.
KEY_LIBRARY_TYPE = "library_type"
KEY_RESULT = "result"

# The working-dilution QC assay whose times feed the reports.
DILUTION_ASSAY = "Working Dilution - Plate Reader v1.0"

# Run status description that marks a run as finished for billing.
QC_COMPLETE = "qc complete"

# Study names of sequencing controls; their rows are never billed.
CONTROL_STUDIES = ("Heron PhiX", "Illumina Controls", "Comp PhiX")

# Instrument models whose lanes are billed with their sequencing cycle kit.
CYCLE_KIT_MODELS = ("NovaSeq",)

# Separators of the distinct-value lists: tracking reports and billing.
TRACKING_SEP = "; "
BILLING_SEP = ";"
