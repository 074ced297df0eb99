"""Test shared storage access from Spark tasks. All hosts and credentials are fake."""

import pytest

from longshore.task_io import Storage


@pytest.mark.parametrize("prefix", ["file:", "file://"])
def test_local_path_preserves_special_characters(prefix):
    assert Storage().open(f"{prefix}/a b/c%20d#e?f")[1] == "/a b/c%20d#e?f"


def test_s3_bucket_uses_session_hadoop_config(spark, monkeypatch, request):
    monkeypatch.setattr("pyarrow.fs.S3FileSystem", dict)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for key, value in {
        "fs.s3a.endpoint": "store.example",
        "fs.s3a.access.key": "name",
        "fs.s3a.secret.key": "hunter2",
        "fs.s3a.bucket.near.by.endpoint": "near.example:9000",
        "fs.s3a.bucket.near.by.connection.ssl.enabled": "false",
    }.items():
        hadoop_conf.set(key, value)
        request.addfinalizer(lambda key=key: hadoop_conf.unset(key))
    storage = Storage.of(spark)
    credentials = {"access_key": "name", "secret_key": "hunter2"}
    assert storage.open("s3a://far/a b") == (
        credentials | {"endpoint_override": "store.example", "scheme": "https"},
        "far/a b",
    )
    assert storage.open("s3a://near.by/c") == (
        credentials | {"endpoint_override": "near.example:9000", "scheme": "http"},
        "near.by/c",
    )
    assert "hunter2" not in repr(storage)


def test_hdfs_nameservice_config_is_passed_to_filesystem(monkeypatch):
    monkeypatch.setattr(
        "pyarrow.fs.HadoopFileSystem", lambda *args, extra_conf: (args, extra_conf)
    )
    settings = {"dfs.nameservices": "lake"}
    assert Storage(settings).open("hdfs://lake/a") == (
        (("hdfs://lake", 0), settings),
        "/a",
    )
