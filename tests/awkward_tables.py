"""Small random tables covering ties, nulls, duplicates, hot keys and malformed text. All data is synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.sources.tables import SCHEMAS

TASKS = "create_cluster remove_cluster add_steps add_steps_0 add_steps_1 watch_step_0 watch_step_1 a A b_1 é 😀 ｚ".split()
FILES = [
    "jobs/a.py",
    "jobs/b.py",
    "_hidden/.rc",
    "odd [1]/50% {x}.txt",
    "記録.ini",
    "empty",
    "raw.gz",
    "crlf.sh",
]
JOB_KEYS = [
    "a.py",
    "x/a.py",
    "y/a.py",
    "/a.py",
    "x/",
    "",
    "../up.py",
    "x",
    "b.py",
    "B.py",
    "c.py",
    "d.py",
    None,
]
OBJECT_KEYS = [
    *(
        f"tasks/{key}"
        for key in ("a.py", "x/a.py", "x", "b.py", "é.py", "e\u0301.py", "x/", "/a.py")
    ),
    *(
        "/a.py",
        "",
        "a/./b",
        "a:b/c%20d",
        "deep/" * 12 + "end",
        "n" * 300,
        "bootstrap_scripts/by_hand.sh",
    ),
    *(
        f"bootstrap_scripts/{digest}.sh"
        for digest in ("da39a3ee5e6b4b0d3255bfef95601890afd80709", "0" * 40, "A" * 40)
    ),
]
EXTREME_TIMESTAMPS = [
    datetime.min,
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime.max,
]
CONTENTS = [
    b"",
    b"one",
    b"One",
    b"one\n",
    b"\xff\xfe\x00",
    b"#!/bin/sh\r\necho\rdone\r\n",
    "größe".encode(),
]
STATES = ["PENDING", "RUNNING", "CONTINUE", "CANCEL_PENDING"] * 6 + [
    *(
        "COMPLETED",
        "COMPLETED",
        "CANCELLED",
        "FAILED",
        "INTERRUPTED",
        "failed",
        "RUNNING ",
        "",
        None,
        7,
        {"x": 1},
    )
]
LOG_LINES = [
    "[2019-03-31 02:30:00,001] {runner.py:88} INFO - read 12 rows from a",
    "[2019-04-08 23:59:59,999] {{runner.py:007}} WARNING - größe ١٢ of 345 ",
    "[2019-04-09 00:00:00,000] {a b.py:1} ERROR - ",
    "[2019-04-09 00:00:00,000] {a.py:123456789} CRITICAL - a} b - {c:1} \rd\u2028e",
    "[2019-02-30 01:02:03,456] {a.py:1} INFO - no such day",
    "[2019-04-08 01:02:60,000] {a.py:1} INFO - no such second",
    "[0000-01-01 00:00:00,000] {a.py:1} INFO - no such year",
    "[2019-04-08 01:02:03,456] {{a.py:1} INFO - uneven braces",
    "[2019-04-08 01:02:03,456] {a.py:1234567890} INFO - long number",
    "[2019-04-08 01:02:03,456] {a.py:1} info - small letters",
    *(
        "",
        " ",
        "\r",
        "Traceback (most recent call last):",
        "  ValueError: indented",
        "Error: bare: twice",
    ),
    *(
        "pkg.sub_1.LoginException:  two spaces ",
        "KeyError:",
        "KeyError: ",
        "Errors: no",
        "10%\rOSError: after a CR",
    ),
]


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every input table. Tables missing from `tables` are empty, and columns missing from a row are null."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


class EdgeCaseTables(random.Random):
    """Test data generator with one method per table. Small value pools produce collisions and boundary cases."""

    def write(self, folder: Path) -> str:
        return write_tables(folder, {name: getattr(self, name)() for name in SCHEMAS})

    def pick(self, *values: object) -> object:
        return self.choice(values)

    def hot(self, count: int) -> int:
        """Return a skewed ID below `count`: the hot key 0 a third of the time, otherwise a uniform random ID."""
        return self.pick(0, self.randrange(count), self.randrange(count))

    def some(self, values: list, max_size: int = 3) -> list | None:
        return (
            None
            if self.random() < 0.15
            else self.choices(values, k=self.randint(0, max_size))
        )

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-5, count * 2), count)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def moment(self, *day_offsets: int) -> datetime:
        """Return a timestamp near midnight or 02:00. Day offset 11 (2019-03-31) covers the Central European DST gap."""
        start = datetime(2019, 3, 20) + timedelta(
            days=self.choice(day_offsets or range(-1, 31)), hours=self.pick(0, 0, 2)
        )
        return start + timedelta(
            minutes=5 * self.randint(-3, 6),
            microseconds=self.pick(0, 0, 0, 1, -1, 500_000),
        )

    def delay(self) -> timedelta:
        seconds = self.pick(
            0, 0, 1, 1, 90, 90, 300, 3600, 86_400, 25 * 3600, 48 * 3600, -60
        )
        return timedelta(seconds=seconds, microseconds=self.pick(0, 0, 1))

    def daily_facts(self) -> list[dict]:
        rows = []
        for write_seq in self.ids(400):
            ts = self.pick(self.moment(), self.moment(18, 19, 20, 27, 28))
            rows.append(
                {
                    "write_seq": write_seq,
                    "fact_id": self.hot(150),
                    "ts": self.pick(
                        *[ts] * 12,
                        None,
                        self.choice(EXTREME_TIMESTAMPS),
                        self.choice(EXTREME_TIMESTAMPS),
                    ),
                    "updated_at": ts + self.delay(),
                    "account_id": self.pick(self.hot(9), self.hot(9), -(2**40), None),
                    "fact_type": self.pick(
                        "sale", "sale", "Sale", "sale ", "", "  ", "\t", None
                    ),
                    "amount": self.pick(
                        *map(
                            Decimal, "0 0.01 250 500 -300.5 9999999999999999.99".split()
                        ),
                        None,
                    ),
                    "note": self.pick(None, "", 'it\'s\n"quoted"  ', "😀" * 3000),
                }
            )
        return self.with_copies(rows)

    def events(self) -> list[dict]:
        timestamps = [
            datetime(2024, 1, 8),
            datetime(2024, 1, 8, 23, 59, 59, 999_999),
            datetime(2024, 1, 9),
            None,
        ]
        values = [
            1.005,
            -2.675,
            0.125,
            3.0,
            1e16,
            -1e300,
            float("nan"),
            float("inf"),
            None,
        ]
        return [
            {
                "event_id": self.hot(9),
                "ts": self.choice(timestamps),
                "event_type": event_type,
                "value": self.choice(values),
            }
            for event_type in self.choices(["a", "A", "", None, *"bcdefgh"], k=80)
        ]

    def workflows(self) -> list[dict]:
        return [
            {
                "workflow_id": workflow_id,
                "name": f"{'_.w'[workflow_id % 3]}{workflow_id}",
                "owner": self.pick("data", "Data", "", None),
                "schedule": self.pick(
                    "@daily", "@daily", "@daily", "@Daily", "@once", None
                ),
                "start_date": self.pick(date(2015, 6, 1), self.moment().date()),
                "end_date": self.pick(None, date(9999, 12, 31), self.moment().date()),
                "catchup": self.pick(True, False, None),
                "is_paused": self.pick(True, False, False),
                "params": self.pick(
                    None,
                    {},
                    {"my_param": None},
                    {"My_param": "x"},
                    {"my_param": '{ds} $1 %s "\\'},
                ),
            }
            for workflow_id in range(22)
        ]

    def task_edges(self) -> list[dict]:
        rows = []
        for _ in range(110):
            workflow_id = self.randrange(8)
            endpoints = (
                self.choices(TASKS, k=2)
                if workflow_id % 2
                else sorted(self.sample(TASKS, 2))
            )
            rows.append(
                {
                    "workflow_id": workflow_id,
                    "src_task": endpoints[0],
                    "dst_task": endpoints[1],
                }
            )
        return self.with_copies(rows)

    def workflow_runs(self) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "workflow_id": self.pick(self.hot(8), self.hot(25)),
                "logical_ts": self.pick(
                    self.moment(11),
                    datetime(2019, 3, 20) + timedelta(days=self.randrange(31)),
                ),
                "started_at": self.moment(),
                "cluster_spec": self.pick(
                    None, *(self.cluster_spec() for _ in range(5))
                ),
                "jobs": self.some([None, *(self.job() for _ in range(8))], 4),
            }
            for run_id in range(90)
        ]

    def cluster_spec(self) -> dict:
        pins = [
            {"name": name, "version": version}
            for name in ("np", "NP", None)
            for version in ("1.0", "1", "", None)
        ]
        return {
            "network": self.pick("north", "south", "North", None),
            "subnet_id": self.pick(None, None, None, "", "given"),
            "subnet_index": self.pick(None, 0, 1, -1, -3, -4, 3, 2**31 - 1, -(2**31)),
            "instance_count": self.pick(None, 0, 1, 2, 64, -(2**31), 2**31 - 1),
            "master_type": self.pick(None, "m4.xlarge", "big", ""),
            "worker_type": self.pick(None, "m4.xlarge", "big"),
            "bucket": self.pick(
                None, "jobs-main", *(f"b{number}" for number in range(12)), ""
            ),
            "bootstrap_script": self.pick(None, None, "absent.sh", *FILES),
            "yum": self.some(["gcc", "", None]),
            "pinned": self.some([*pins, None], 5),
            "unpinned": self.some(["pandas", "{x}", None]),
        }

    def job(self) -> dict:
        year = self.pick("2019", "2019", "19", "0", "02019", "x", "2019\n", "")
        month = self.pick("3", "03", "2", "13")
        return {
            "local_file": self.pick(None, "absent.py", *FILES),
            "job_key": self.choice(JOB_KEYS),
            "args": self.pick(
                None,
                [],
                [year],
                *[[year, month, self.pick("31", "29", " 1", None), "--full"]] * 6,
            ),
            "action_on_failure": self.pick(None, "CONTINUE", ""),
        }

    def task_attempts(self) -> list[dict]:
        rows = []
        for attempt_id in self.ids(700):
            started_at = self.moment(11, 12, 12, 30)
            rows.append(
                {
                    "attempt_id": attempt_id,
                    "run_id": self.pick(self.hot(12), self.hot(95)),
                    "workflow_id": self.hot(4),
                    "task_id": self.choice(TASKS),
                    "started_at": started_at,
                    "ended_at": self.pick(None, *[started_at + self.delay()] * 6),
                    "state": self.pick(
                        *["success"] * 12,
                        "failed",
                        "failed",
                        "running",
                        "SUCCESS",
                        None,
                    ),
                    "retries": self.pick(None, 0, 3, 2**31 - 1),
                }
            )
        return rows

    def task_results(self) -> list[dict]:
        return [
            {
                "result_id": result_id,
                "run_id": self.pick(self.hot(12), self.hot(12), self.hot(95)),
                "task_id": self.choice(TASKS[:6]),
                "result_key": self.pick(*["return_value"] * 6, "Return_Value"),
                "result_values": self.some(["s0", "s1", "s2", "s3", "", None]),
                "written_at": self.moment(11, 12),
            }
            for result_id in self.ids(260)
        ]

    def step_polls(self) -> list[dict]:
        rows = []
        for poll_id in self.ids(900):
            ts = self.moment(11, 12, 13)
            rows.append(
                {
                    "poll_id": poll_id,
                    "ts": ts,
                    "received_at": ts
                    + self.pick(*[self.delay()] * 30, timedelta(days=-2)),
                    "workflow_id": self.pick(1, 1, 1, 2),
                    "run_id": self.hot(12),
                    "cluster_id": "c",
                    "step_id": f"s{self.hot(self.pick(6, 6, 6, 30))}",
                    "client_error": self.pick(*[None] * 40, "Throttled", ""),
                    "response": self.response(),
                }
            )
        return self.with_copies(rows)

    def response(self) -> str | None:
        details = self.pick(None, {"Reason": 'a "b"\n😀'}, {"Reason": 1})
        status = {"State": self.choice(STATES), "FailureDetails": details}
        metadata = {
            "HTTPStatusCode": self.pick(
                *[200] * 50, 503, "200", 200.5, 2**40, True, None
            ),
            "RequestId": self.pick("r", "", 5),
        }
        step = self.pick(
            *[{"Status": status}] * 40,
            {"status": status},
            {"Status": {}},
            [status],
            "text",
        )
        text = json.dumps(
            {"Step": step, "ResponseMetadata": metadata}, indent=self.pick(None, 1)
        )
        malformed = [
            text[:-1],
            f"{text} x",
            f"{text}]",
            f"{text},{text}",
            f"[{text}]",
            text.replace('"', "'"),
            "",
            None,
        ]
        return self.choice([text] * 100 + malformed)

    def task_logs(self) -> list[dict]:
        timestamps = [
            "2019-03-31T02:00:00",
            "2019-03-31T00:00:00",
            "2019-03-31T00:00:00.500000",
            "2019-02-30T00:00:00",
        ]
        paths = [
            f"_0/{task}/{ts}+00:00/{attempt}.log"
            for task in TASKS
            for ts in timestamps
            for attempt in (1, 2)
        ]
        invalid_paths = [
            "loose",
            "w2/a/2019-03-31T00:00:00/1.log",
            f"{paths[0]}.1",
            f"x/{paths[0]}",
            f"{paths[0]}\n",
        ]
        return [
            {
                "path": path,
                "content": "".join(
                    line + self.pick("\n", "\r\n")
                    for line in self.some(LOG_LINES, 12) or []
                )
                + self.pick("", "", self.choice(LOG_LINES)),
                "modified_at": self.moment(),
            }
            for path in self.sample(paths, 80) + invalid_paths
        ]

    def local_files(self) -> list[dict]:
        paths = [*FILES, "../outside", "jobs"]
        return [
            {
                "path": path,
                "content": self.choice(CONTENTS),
                "modified_at": self.moment(),
            }
            for path in paths
        ]

    def stored_objects(self) -> list[dict]:
        return [
            {
                "bucket": bucket,
                "object_key": key,
                "content": self.choice(CONTENTS),
                "modified_at": self.moment(),
            }
            for bucket in ("jobs-main", "b1", "..")
            for key in self.sample(OBJECT_KEYS, 13)
        ]

    def upload_requests(self) -> list[dict]:
        payloads = [*FILES, "absent", "one", "", "../outside", "jobs", None] + FILES[
            :2
        ] * 6
        rows = [
            {
                "upload_id": upload_id,
                "ts": self.moment(11, 12),
                "run_id": self.pick(None, self.hot(3), self.hot(3), self.hot(60)),
                "bucket": self.pick(
                    "jobs-main", "jobs-main", "b1", f"b{self.randrange(9)}"
                ),
                "object_keys": self.some(
                    [*OBJECT_KEYS, None] + OBJECT_KEYS[:1] * 15, 4
                ),
                "payloads": self.some(payloads, 4),
                "file_type": self.pick("str", "path", "STR", None),
                "replace_existing": self.pick(True, False, None),
            }
            for upload_id in self.ids(400)
        ]
        return self.with_copies(rows)

    def subnets(self) -> list[dict]:
        positions = [("north", 7), ("north", 2), ("north", 40), ("south", 1)]
        return [
            {"subnet_id": f"{network}-{pos}", "network": network, "list_pos": pos}
            for network, pos in positions
        ]
