"""COPY files read in byte ranges against the same files parsed in one piece."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from bulkframe.plans import products as P
from bulkframe.plans.copy_files import restore_exported_products
from bulkframe.sources.tables import read_table
from tests.conftest import data_dir, spark_rows
SCHEMA = "file_name string, target_schema string, content string"


@pytest.fixture
def small_ranges(spark):
    """Ranges of a few hundred bytes, so that small files have many."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum")
    old = {name: spark.conf.get(name, None) for name in names}
    for name, value in zip(names, ("300", "1", "1")):
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def made_file(rng, records, long_fields):
    """A made-up COPY file with quoted line breaks; some records are much longer than a range."""
    lines = []
    for n in range(records):
        text = "".join(rng.choice(["a", "é,", '""', "\n", "\\N", "\r\n"]) for _ in range(rng.choice([0, 3, 9, 900 if long_fields else 9])))
        lines.append(f'{n},"{text}"' if rng.random() < 0.6 else f"{n},plain")
    return "\n".join(lines) + rng.choice(["", "\n"])


def write_files(spark, folder, files):
    """Write each file as it is, below a folder that names its schema."""
    jvm = spark.sparkContext._jvm
    for name, schema, content in files:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/target_schema={schema}/{name}")
        out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(content.encode()))
        out.close()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_a_restored_store_is_the_exported_one(spark, folder):
    got = restore_exported_products(spark, data_dir(folder))
    assert spark_rows(got) == spark_rows(read_table(spark, data_dir(folder), "product_store").select("target_schema", *P.COPY_FIELDS))
