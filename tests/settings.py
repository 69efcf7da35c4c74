"""Temporarily override Spark SQL session configuration within a test."""

from contextlib import contextmanager


@contextmanager
def sql_settings(spark, changes: dict[str, str]):
    overrides = {f"spark.sql.{key}": value for key, value in changes.items()}
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
