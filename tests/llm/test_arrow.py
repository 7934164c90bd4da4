import pyarrow as pa

from footfall.llm.arrow import BATCH_BYTES, map_batches

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_batches_of_long_texts_are_bounded(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    texts = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 100000) AS text")
    before = spark.conf.get(LIMIT, None)
    try:
        spark.conf.unset(LIMIT)
        found = [r.bytes for r in map_batches(texts, sizes, "bytes long").collect()]
        assert sum(found) > 20_000_000 and max(found) < BATCH_BYTES + 200_000
        spark.conf.set(LIMIT, "1m")
        assert max(r.bytes for r in map_batches(texts, sizes, "bytes long").collect()) < 1_300_000
    finally:
        spark.conf.unset(LIMIT)
        if before is not None:
            spark.conf.set(LIMIT, before)
