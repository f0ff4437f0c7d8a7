"""Message files in a folder, read in batch and as a stream, and a single request run directly."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from regflow.operators import messages as msg


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def inbox():
    folder = tempfile.mkdtemp(prefix="inbox-", dir="/tmp")
    # Made-up request files: two dialects, a string payload, a cut-off file and an XML envelope.
    _write(folder, "a.json", json.dumps({"RTW": {"SENDER": "s", "TOPIC": "queryrequest", "PAYLOAD": {"request_name": "people", "filters": [], "template": ""}}}, indent=2))
    _write(folder, "b.json", json.dumps({"RTW": {"SENTFROM": "s", "TEMA": "queryrequest", "PAYLOAD": json.dumps({"topic": "buildings", "filters": [{"id": 1, "field": "listed", "values": ["1"], "type": "in"}], "template": "1"})}}))
    _write(folder, "c.json", '{"RTW": {"SENDER": "s", "PAYLOAD": {"request_name": "peo')
    _write(folder, "d.xml", "<RTW><TIMESTAMP>2024-01-01 10:00:00</TIMESTAMP><SENTFROM>a%C3%B8</SENTFROM><TEMA>status</TEMA><PAYLOAD><objektnr>007</objektnr></PAYLOAD></RTW>")
    return folder


def test_xml_folder(spark, inbox):
    from regflow.sources.messages import read_xml_messages

    x = msg.read_xml_envelopes(read_xml_messages(spark, inbox)).select("sender", "topic", "payload_map").first()
    assert (x.sender, x.topic, x.payload_map) == ("aø", "status", {"objektnr": "007"})


def test_folder_stream_runs_each_file_once(spark, inbox):
    from regflow.sources.messages import read_message_stream

    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stream = read_message_stream(spark, inbox)
    q = stream.writeStream.format("parquet").option("path", os.path.join(out, "rows")).option("checkpointLocation", os.path.join(out, "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    q = read_message_stream(spark, inbox).writeStream.format("parquet").option("path", os.path.join(out, "rows")).option("checkpointLocation", os.path.join(out, "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.parquet(os.path.join(out, "rows")).count() == 3
