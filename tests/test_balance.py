"""Check task skew by running a job as a separate Spark application and reading its event log."""

import json
import os
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import rowsmith
from tests.helpers import write_tables

ACCOUNT_COUNT = 90_000


def test_hot_email_key_does_not_cause_task_skew(tmp_path):
    accounts = [
        (
            n,
            f"name {n // 2}",
            f"{n // 5 if n % 3 else 'hot'}@example.org",
            [None, "Uk"][n % 4 < 2],
        )
        for n in range(ACCOUNT_COUNT)
    ]
    data_dir = write_tables(tmp_path / "data", {"shop_customers": accounts}, files=8)
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": tmp_path,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        # Coalesced partitions vary in size for reasons unrelated to key skew.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    options = " ".join(f"--conf {key}={value}" for key, value in spark_conf.items())
    job_args = [
        "link_duplicate_customers",
        "--data-dir",
        data_dir,
        "--save",
        str(tmp_path / "out"),
    ]
    subprocess.run(
        [sys.executable, "-m", "rowsmith", *job_args],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"{options} pyspark-shell"},
        cwd=Path(rowsmith.__file__).parent.parent,
        # Reading the output to EOF also waits for the JVM to exit and close the event log.
        capture_output=True,
        check=True,
        timeout=600,
    )

    task_reads_by_stage = defaultdict(list)
    [event_log] = tmp_path.glob("local-*")
    for event in map(json.loads, event_log.read_bytes().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd":
            records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            task_reads_by_stage[event["Stage ID"]].append(records_read)
    large_stages = [
        reads
        for reads in task_reads_by_stage.values()
        if sum(reads) > ACCOUNT_COUNT / 4
    ]
    assert (
        large_stages
        and [reads for reads in large_stages if max(reads) > 2 * sum(reads) / 8] == []
    )
