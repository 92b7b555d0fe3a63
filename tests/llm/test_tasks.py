import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadstone.llm import tasks


@pytest.mark.parametrize(("chosen", "megabytes"), [(None, 5), ("1m", 1)])
def test_arrow_batch_size_uses_default_limit_unless_session_overrides_it(
    spark, chosen, megabytes
):
    session = spark.newSession()
    if chosen:
        session.conf.set(tasks.BATCH_BYTES_SETTING, chosen)
    texts = session.range(0, 300, 1, 1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    tasks.configure_arrow_batch_size(session)
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    )
    assert max(row.n for row in batch_sizes.collect()) == pytest.approx(
        megabytes * 2**20, abs=200_000
    )
