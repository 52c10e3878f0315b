from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import SparkSession

from faultline.sources import SCHEMAS

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers import the package too (grouped pandas functions, streams).
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    s = (SparkSession.builder.master("local[4]").appName("faultline-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", str(ckpt))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


T0 = 1_740_960_000.0  # 2025-03-03 00:00:00 UTC


def event(span_id, run_id="r1", *, batch_id=1, batch_pos=0, received_at=None, name="step",
          kind=None, status=None, start_time=T0, end_time=None, duration_ms=None, attributes=None,
          input=None, output=None, error=None, parent_id=None, batch_service="default",
          otel_trace_id=None, otel_span_id=None):
    """One raw span event; dict payloads are encoded as JSON text."""
    import datetime as dt

    def enc(v):
        return v if v is None or isinstance(v, str) else json.dumps(v)

    received = received_at if received_at is not None else dt.datetime(2025, 3, 3, 1, 0, tzinfo=dt.timezone.utc) \
        + dt.timedelta(seconds=batch_id)
    return {
        "batch_id": batch_id, "batch_pos": batch_pos, "received_at": received,
        "batch_service": batch_service, "span_id": span_id, "run_id": run_id, "parent_id": parent_id,
        "name": name, "kind": kind, "status": status, "start_time": start_time, "end_time": end_time,
        "duration_ms": duration_ms, "attributes": enc(attributes), "input": enc(input),
        "output": enc(output), "error": enc(error), "otel_trace_id": otel_trace_id,
        "otel_span_id": otel_span_id,
    }


def events_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["span_events"])
