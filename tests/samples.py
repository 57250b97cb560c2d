"""Test helpers for building sample rows and files and inspecting job output."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.sources.tables import SCHEMAS


def day(day_of_month: int) -> date:
    """Return the given date in April 2019."""
    return date(2019, 4, day_of_month)


def at(day_of_month: int = 8, **offset: float) -> datetime:
    """Return midnight on the given day in April 2019, plus `offset`."""
    return datetime(2019, 4, day_of_month) + timedelta(**offset)


def frame(schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or an input table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def fact(write_seq: int, ts: datetime | None, **overrides: object) -> dict:
    defaults = {
        "fact_id": write_seq,
        "updated_at": ts or at(),
        "account_id": 1,
        "fact_type": "sale",
        "amount": Decimal(1),
    }
    return {"write_seq": write_seq, "ts": ts, **defaults, **overrides}


def run(run_id: int, jobs: list | None = None, **cluster_spec: object) -> dict:
    timestamps = {"logical_ts": at(run_id), "started_at": at(run_id)}
    return {
        "run_id": run_id,
        "workflow_id": 1,
        **timestamps,
        "cluster_spec": cluster_spec,
        "jobs": jobs,
    }


def attempt(
    attempt_id: int,
    task_id: str,
    started_at: datetime,
    ended_at: datetime | None = None,
    state: str | None = "success",
    **overrides: object,
) -> dict:
    defaults = {
        "run_id": 1,
        "workflow_id": 1,
        "started_at": started_at,
        "ended_at": ended_at,
    }
    return {
        "attempt_id": attempt_id,
        "task_id": task_id,
        "state": state,
        **defaults,
        **overrides,
    }


def response(state: str | None, status_code: int = 200) -> str:
    return json.dumps(
        {
            "Step": {"Status": {"State": state}},
            "ResponseMetadata": {"HTTPStatusCode": status_code},
        }
    )


def poll(
    poll_id: int, ts: datetime, state: str | None = "RUNNING", **overrides: object
) -> dict:
    defaults = {
        "received_at": ts,
        "workflow_id": 1,
        "run_id": 1,
        "cluster_id": "c",
        "step_id": "s",
    }
    return {
        "poll_id": poll_id,
        "ts": ts,
        "response": response(state),
        **defaults,
        **overrides,
    }


def submission(
    result_id: int, written_at: datetime, step_id: str = "s", **overrides: object
) -> dict:
    defaults = {"run_id": 1, "task_id": "add_steps_0", "result_key": "return_value"}
    return {
        "result_id": result_id,
        "written_at": written_at,
        "result_values": ["copy", step_id],
        **defaults,
        **overrides,
    }


def upload(
    upload_id: int, keys: list | None, payloads: list | None, **overrides: object
) -> dict:
    defaults = {"ts": at(minutes=upload_id), "bucket": "b", "file_type": "str"}
    return {
        "upload_id": upload_id,
        "object_keys": keys,
        "payloads": payloads,
        **defaults,
        **overrides,
    }


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(content)
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


@contextmanager
def stopped_at(owner: type, method: str, after: bool = False) -> Iterator[None]:
    """Inject a failure before the first call to `method` (after it if `after` is set) and assert the block raises."""
    original = getattr(owner, method)

    def inject_failure(*args: object, **kwargs: object) -> None:
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
