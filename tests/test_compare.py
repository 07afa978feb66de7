"""Run metrics from event-log lines and the broadcast-versus-shuffle comparison."""

from __future__ import annotations

import json

import pytest
from contrail.sources.eventlog import parse_events, task_events


def _task(stage, launch, finish, attempt=0, peak=100, shuffle=10, written=1, failed=False):
    metrics = None if failed else {
        "Peak Execution Memory": peak, "Shuffle Write Metrics": {"Shuffle Bytes Written": shuffle},
        "Output Metrics": {"Records Written": written}}
    return {"Event": "SparkListenerTaskEnd", "Stage ID": stage,
            "Task End Reason": {"Reason": "ExceptionFailure" if failed else "Success"},
            "Task Info": {"Task ID": launch, "Attempt": attempt, "Launch Time": launch,
                          "Finish Time": finish, "Failed": failed},
            "Task Metrics": metrics}


def _job(stages, group=None):
    props = {"spark.sql.execution.id": "1"}
    if group:
        props["spark.jobGroup.id"] = group
    return {"Event": "SparkListenerJobStart", "Stage IDs": stages, "Properties": props}


def _log(spark, logs):
    """Made-up event logs: {log_path: [event dict or raw text line]}."""
    rows = []
    for path, events in logs.items():
        for i, e in enumerate(events, start=1):
            rows.append((path, i, e if isinstance(e, str) else json.dumps(e)))
    return parse_events(spark.createDataFrame(rows, "log_path string, line_no bigint, line string"))


@pytest.fixture(scope="module")
def parsed(spark):
    app = {"Event": "SparkListenerApplicationStart", "App ID": "app-1"}
    end = {"Event": "SparkListenerApplicationEnd"}
    return _log(spark, {
        "log-a": [app,
                  _task(1, 1000, 4000, peak=300),        # TaskEnd before its JobStart
                  _job([1, 2], "enrich/broadcast"),
                  _job([2], "enrich/broadcast"),          # stage 2 listed twice
                  _task(2, 2000, 3000, peak=100),
                  _task(2, 2500, 2600, failed=True),
                  _task(2, 2600, 5000, attempt=1, peak=200),
                  _job([3]),                              # untagged job
                  _task(3, 0, 99999),
                  end],
        "log-b": [{"Event": "SparkListenerApplicationStart", "App ID": "app-2"},
                  _job([0], "enrich/shuffle"),
                  _task(0, 0, 120000, peak=2 * 1024 ** 3),
                  '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Task'],   # cut off mid-line
    })


def test_task_events_skip_unparseable_lines(parsed):
    tasks = task_events(parsed).collect()
    assert len(tasks) == 6
    failed = [t for t in tasks if t["failed"]]
    assert len(failed) == 1 and failed[0]["peak_memory"] is None
