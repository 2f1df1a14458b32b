"""Tables that one process publishes and others open by name."""

from __future__ import annotations

import os
import subprocess
import sys
from decimal import Decimal

import pytest
from bankmart.session import WAREHOUSE_CONF
from bankmart.sources.warehouse import named_location

# Reads the table in a process and a time zone of its own.
OTHER_PROCESS = """
import sys
from pyspark.sql import SparkSession
from bankmart.plans import bi
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.session.timeZone", "Asia/Kolkata").config(sys.argv[1], sys.argv[2]).getOrCreate())
for r in bi.bi_report_run(spark, sys.argv[3]).collect():
    print("ROW", *r)
"""


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def report_elsewhere(spark, source):
    got = subprocess.run([sys.executable, "-c", OTHER_PROCESS, WAREHOUSE_CONF, spark.conf.get(WAREHOUSE_CONF), source],
                         capture_output=True, text=True, timeout=300, check=True, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    rows = [line.split()[1:] for line in got.stdout.splitlines() if line.startswith("ROW")]
    return {item: (int(rows), int(txns), Decimal(amount)) for item, rows, txns, amount in rows}


def test_a_name_that_nobody_published(spark, tmp_path):
    with pytest.raises(ValueError, match="no table is published as silver.nothing"):
        named_location(spark, str(tmp_path), "silver", "nothing")
