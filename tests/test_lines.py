"""Numbered lines of raw files and pairing them into a corpus."""

from pyspark.sql import functions as F
from babeltide.sources.lines import read_numbered_lines


def _write(folder, shard, content: str):
    d = folder / f"shard={shard}"
    d.mkdir(parents=True, exist_ok=True)
    (d / "part.txt").write_bytes(content.encode("utf-8"))


def test_numbers_exact_over_many_splits(spark, tmp_path):
    n = 200_000
    _write(tmp_path / "big", "s", "".join(f"{i}\n" for i in range(1, n + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_numbered_lines(spark, str(tmp_path / "big"))
        assert df.rdd.getNumPartitions() > 10
        bad = df.where(F.col("text").cast("long") != F.col("line_no")).count()
        assert bad == 0 and df.count() == n
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
