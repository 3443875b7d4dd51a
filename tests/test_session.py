import os
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

import retainkit
from retainkit.operators.ranking import global_rank
from retainkit.session import ensure_checkpoint_dir, ship_package, table_checkpoint


def size_of(path: str) -> int:
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(path) for name in names)


def test_large_tables_take_little_disk_and_keep_their_values(spark):
    kept = ensure_checkpoint_dir(spark).removeprefix("file:")
    rows = spark.range(20_000).select("id", (F.col("id") % 7).cast("double").alias("Two words"), F.when(F.col("id") % 3 > 0, F.lit("month-to-month")).alias("plan"))
    rows = VectorAssembler(inputCols=["id", "Two words"], outputCol="features").transform(rows)
    before = size_of(kept)
    table = table_checkpoint(rows)
    ranked = global_rank(table, ["plan", "id"])
    # as rows, the two tables take more than 100 bytes for each of theirs
    assert size_of(kept) - before < 40_000 * 50
    assert table.dtypes == rows.dtypes and ranked.n == 20_000
    assert table.exceptAll(rows).isEmpty() and table.count() == 20_000
    assert ranked.frame.orderBy("rank").select("id").take(3) == [(0,), (3,), (6,)]


def test_concurrent_fits_ship_the_package_once():
    shipped = []
    context = SimpleNamespace(applicationId="made up for this test", addPyFile=lambda path: (time.sleep(0.2), shipped.append(path)))
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda _: ship_package(SimpleNamespace(sparkContext=context), retainkit), range(3)))
    assert len(shipped) == 1
