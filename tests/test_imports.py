"""Imported files: CSV records that span lines and file splits, splits that name their columns differently, and
both layouts of metric reports. All contents are made up for the tests."""

import csv
import json
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from textmod.sources import files

SCHEMA = StructType([StructField("id", IntegerType()), StructField("text", StringType()), StructField("note", StringType())])


def made_up_rows(n):
    draw = random.Random(1)
    pieces = ['"', "\n", "\r\n", "\r", ",", "\\", "\t", " ", "é", "plain words", "\n\n\n", '""', '",']
    texts = ["".join(draw.choices(pieces, k=draw.randrange(8))) for _ in range(n)]
    texts[n // 2] = 'a long one, "quoted"\n' * 400  # longer than a split of the file
    return [(i, t or None, draw.choice([None, "x", " y "])) for i, t in enumerate(texts)]


@pytest.fixture(params=["400", "5000", "134217728"])
def split_bytes(spark, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield int(request.param)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_table_that_cannot_be_read_is_not_missing(spark, tmp_path):
    assert files.read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        files.read_if_exists(spark, str(tmp_path / "empty"))
