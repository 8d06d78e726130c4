"""Append-only published versions."""

import pytest

from babeltide.sources.versions import current, new_version, publish, read_parquet, write_parquet


def test_latest_published_version_wins(spark, tmp_path):
    root = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        read_parquet(spark, root)
    write_parquet(spark, spark.range(3), root)
    second = write_parquet(spark, spark.range(5), root)
    assert current(spark, root) == second
    assert read_parquet(spark, root).count() == 5


def test_unpublished_folder_is_never_read(spark, tmp_path):
    root = str(tmp_path / "t")
    write_parquet(spark, spark.range(2), root)
    # A run that stopped after writing but before publishing.
    spark.range(100).write.parquet(new_version(root))
    assert read_parquet(spark, root).count() == 2


def test_new_versions_never_collide(tmp_path):
    root = str(tmp_path / "t")
    assert len({new_version(root) for _ in range(100)}) == 100


def test_publish_appends(spark, tmp_path):
    root = str(tmp_path / "t")
    a = new_version(root)
    spark.range(1).write.parquet(a)
    publish(spark, root, a)
    b = new_version(root)
    spark.range(4).write.parquet(b)
    publish(spark, root, b)
    assert spark.read.parquet(root + "/_published").count() == 2
    assert current(spark, root) == b
