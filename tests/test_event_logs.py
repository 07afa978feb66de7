"""Run metrics read back from a real Spark event log of tagged enrichment runs."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap
from pathlib import Path
from contrail.sources.eventlog import parse_events

ROOT = Path(__file__).resolve().parents[1]


def test_validity_of_lines_is_that_of_json_alone(spark):
    lines = {'{"Event": "A", "Stage ID": 3}': True, '{"Event": "A", "Stage ID": "three"}': True,
             '{"Event": {"x": 1}}': True, '{"Event": "A"} stray': False, '{"Event": "A"': False,
             '{"Event": "A"},{"Event": "B"}': False, "": False, None: False}
    rows = parse_events(spark.createDataFrame([(t,) for t in lines], "line string")).collect()
    assert {r["line"]: r["parsed"] for r in rows} == lines
