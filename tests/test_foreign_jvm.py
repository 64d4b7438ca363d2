"""Tests that results are independent of the JVM's charset, locale and time zone."""

import json
import os
import subprocess
import sys
from pathlib import Path

DRIVER_SCRIPT = r"""
import json

from docferry.datasets import PURCHASES
from docferry.logs.diagnosis import verbosity
from docferry.session import build_session
from docferry.sinks.csv_files import csv_records
from tests.helpers import export, frame

spark = build_session({"spark.master": "local[1]", "spark.sql.session.timeZone": "Asia/Tokyo"})
line = '{"_id": "bön", "orderTotal": 1234.5, "createdAt": "2025-01-01 10:00"}'
log = frame(spark, "load_logs", [("a.log", 1, "INFO café")])
record = csv_records(PURCHASES.apply(export(spark, line))).first().csv_line
print(json.dumps([record, verbosity(log).first().info_lines]))
"""


def test_results_are_unchanged_with_ascii_charset_and_turkish_locale():
    jvm_options = "-Dfile.encoding=US-ASCII -Duser.language=tr -Duser.country=TR -Duser.timezone=Asia/Tokyo"
    output = subprocess.check_output(
        [sys.executable, "-c", DRIVER_SCRIPT],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"JAVA_TOOL_OPTIONS": jvm_options},
        timeout=600,
    )
    assert json.loads(output.splitlines()[-1]) == [
        '"bön",,1234.50,2025-01-01T10:00:00Z',
        1,
    ]
