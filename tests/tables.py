"""Small source tables built by the tests: rows as dicts, unspecified columns NULL."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime

from labtrail.sources.schemas import SOURCE_SCHEMAS


def data_dir(name: str) -> str:
    """A test table folder (sf0.001, sf0.01, sf0.1 or odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def uuid_of(kind: str, n: int) -> str:
    """A made-up, deterministic lower-case hyphenated UUID for a test entity."""
    h = hashlib.md5(f"{kind}-{n}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def uuid_bytes(kind: str, n: int) -> bytes:
    return bytes.fromhex(uuid_of(kind, n).replace("-", ""))


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every source table under ``folder`` (missing ones empty) and return the folder."""
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


class Events:
    """Builder of flat event-log rows: one event with several (role, subject) rows."""

    def __init__(self):
        self.rows: list[dict] = []
        self.next_id = 1

    def add(self, event_type: str, when: str, subjects: list[tuple[str, int, bytes | None, str | None]]) -> int:
        eid = self.next_id
        self.next_id += 1
        for role, sid, uuid, name in subjects:
            self.rows.append({
                "wh_event_id": eid, "event_uuid_bin": uuid_bytes("event", eid), "event_type": event_type,
                "occured_at": ts(when), "recorded_at": ts(when), "lims": "LIMS", "role_type": role,
                "subject_type": role, "subject_id": sid, "subject_uuid_bin": uuid or uuid_bytes(role, sid),
                "subject_friendly_name": name,
            })
        return eid
