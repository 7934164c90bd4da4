"""Copying stored messages to another topic."""

from __future__ import annotations

from collections import Counter

from footfall.plans import visitors


def test_copied_messages_come_back(spark, sf_dir):
    stored = spark.read.parquet(f"{sf_dir}/visitor_messages.parquet").where("topic = 'apache_access_logs'").collect()
    records = {(r.partition, r.offset): tuple(None if x is None else bytes(x).decode() for x in (r.key, r.value)) for r in stored}
    copied = visitors.visitor_topic_write(spark, sf_dir, to_topic="copy").collect()
    assert Counter((r.key, r.value) for r in copied) == Counter(records.values())
    assert len({(r.partition, r.offset) for r in copied}) == len(copied) and {r.topic for r in copied} == {"copy"}
