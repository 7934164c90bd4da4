"""Pseudonyms against Python's own HMAC, and records that hold them."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from footfall.functions.pseudonym import keyed_hash
from footfall.plans import logs, traffic


@pytest.mark.parametrize("secret", ["k", "made-up secret for this test", "é" * 70])
def test_equals_hmac(spark, secret):
    texts = ["", "10.0.0.1-curl", "naïve ☃", "x" * 1000]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", keyed_hash(F.col("t"), secret).alias("h")).collect()
    assert {r.t: r.h for r in rows} == {t: hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest() for t in texts}


def test_empty_secret_is_refused():
    with pytest.raises(ValueError, match="empty"):
        keyed_hash(F.lit("x"), "")


def test_records_tell_the_same_visitors_apart(spark, sf_dir):
    records = traffic.pseudonymous_access_records(spark, sf_dir, "made-up secret")
    assert not {"client_ip", "remote_user", "user_agent", "visitor_id"} & set(records.columns)
    ids = logs.visitor_id(spark, sf_dir).select("log_file", "line_no", "visitor_id").distinct()
    both = records.join(ids, ["log_file", "line_no"])
    pairs, left, right, n = both.agg(F.count_distinct("visitor", "visitor_id"), F.count_distinct("visitor"), F.count_distinct("visitor_id"), F.count("*")).first()
    assert pairs == left == right > 100 and n == records.count()
    one = lambda secret: {r.visitor for r in traffic.pseudonymous_access_records(spark, sf_dir, secret).select("visitor").limit(50).collect()}
    assert one("made-up secret") & {r.visitor for r in records.select("visitor").distinct().collect()}
    assert not one(None) & one(None)
