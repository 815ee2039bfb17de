"""Event logs become session, request, step and task tables."""

from __future__ import annotations

import json
import os
import tempfile

import zstandard

from tablewarden.sources.event_log import app_id_of, read_query_log

SQL = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecution"


def _events(app, ended):
    # made up for the test: a minimal listener-event sequence of one application
    ev = [{"Event": "SparkListenerApplicationStart", "App Name": "etl", "App ID": app,
           "Timestamp": 1_000, "User": "svc"},
          {"Event": SQL + "Start", "executionId": 0, "description": "daily load", "time": 2_000},
          {"Event": SQL + "Start", "executionId": 1, "description": "bad query", "time": 3_000},
          {"Event": SQL + "Start", "executionId": 2, "description": "long query", "time": 4_000},
          {"Event": "SparkListenerJobStart", "Job ID": 0, "Stage IDs": [0, 1],
           "Properties": {"spark.sql.execution.id": "0"}},
          {"Event": "SparkListenerJobStart", "Job ID": 1, "Stage IDs": [2],
           "Properties": {"spark.sql.execution.id": "2"}}]
    for sid, (s0, s1) in enumerate([(2_100, 2_600), (2_600, 2_900), (4_100, None)]):
        ev.append({"Event": "SparkListenerStageSubmitted",
                   "Stage Info": {"Stage ID": sid, "Stage Name": f"stage {sid}",
                                  "Submission Time": s0}})
        ev.append({"Event": "SparkListenerTaskStart", "Stage ID": sid,
                   "Task Info": {"Task ID": 10 + sid, "Index": 0, "Launch Time": s0}})
        if s1 is not None:
            ev.append({"Event": "SparkListenerTaskEnd", "Stage ID": sid,
                       "Task End Reason": {"Reason": "Success"},
                       "Task Info": {"Task ID": 10 + sid, "Index": 0, "Finish Time": s1},
                       "Task Metrics": {"Shuffle Write Metrics": {
                           "Shuffle Bytes Written": 100 if sid == 0 else 0,
                           "Shuffle Records Written": 7 if sid == 0 else 0}}})
            ev.append({"Event": "SparkListenerStageCompleted",
                       "Stage Info": {"Stage ID": sid, "Stage Name": f"stage {sid}",
                                      "Submission Time": s0, "Completion Time": s1}})
    ev += [{"Event": SQL + "End", "executionId": 0, "time": 3_000, "errorMessage": ""},
           {"Event": SQL + "End", "executionId": 1, "time": 3_500, "errorMessage": "boom"}]
    if ended:
        ev.append({"Event": "SparkListenerApplicationEnd", "Timestamp": 9_000})
    return "\n".join(json.dumps(e) for e in ev) + "\n"


def test_app_id_of():
    assert app_id_of("/l/eventlog_v2_app-1/events_3_app-1.zstd") == "app-1"
    assert app_id_of("/l/local-17.inprogress") == "local-17"


def test_read_query_log(spark):
    root = tempfile.mkdtemp(prefix="tw-ev-", dir="/tmp")
    with open(os.path.join(root, "local-1"), "w") as f:
        f.write(_events("local-1", ended=False))
    rolled = os.path.join(root, "eventlog_v2_app-2")
    os.makedirs(rolled)
    with open(os.path.join(rolled, "events_1_app-2.zstd"), "wb") as f:
        f.write(zstandard.ZstdCompressor().compress(_events("app-2", ended=True).encode()))
    log = read_query_log(spark, root)
    assert {r["session_id"] for r in log.sessions.collect()} == {"local-1", "app-2"}
    status = {r["request_id"]: r["status"] for r in log.requests.collect()}
    assert status == {"local-1:0": "Completed", "local-1:1": "Failed", "local-1:2": "Running",
                      "app-2:0": "Completed", "app-2:1": "Failed", "app-2:2": "Cancelled"}
    steps = {(r["request_id"], r["step_index"]): r for r in log.steps.collect()}
    assert steps[("local-1:0", 0)]["operation_type"] == "ShuffleMoveOperation"
    assert steps[("local-1:0", 0)]["total_elapsed_time"] == 500
    assert steps[("local-1:0", 1)]["operation_type"] == "OnOperation"
    assert steps[("local-1:2", 2)]["status"] == "Running"
    running = [r for r in log.tasks.collect() if r["status"] == "Running"]
    assert {r["request_id"] for r in running} == {"local-1:2", "app-2:2"}
