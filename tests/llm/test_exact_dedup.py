"""Exact de-duplication against SQL and a brute-force grouping."""

import hashlib
import re
from collections import defaultdict

import pytest

from gardien.llm import exact_dedup
from tests.sql_compare import duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_equals_sql(spark, data_root, size):
    columns, got = rows_of_spark(exact_dedup.exact_copies(spark, str(data_root / size)))
    assert got == rows_of_sql(duck(data_root / size), exact_dedup.EXACT_COPIES_SQL, columns)


def test_odd_rows(spark):
    texts = ["a  b", "a b", "a\t\nb", " a b", "a b ", "A b", "", None, "  ", " ", "\n", "é b", "é b", "x" * 50_000, "x" * 50_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, " a b"), (None, "a b"), (None, "alone")] + [(100 + i, "hot") for i in range(500)]
    docs = spark.createDataFrame([(i, t, 1, "z") for i, t in rows], "doc_id long, text string, n long, digest string").repartition(7)
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = []
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        want += [(i, first, len(ids), i == first, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact_dedup.find_copies(docs, salts=3).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_dropping_keeps_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame([(1, "a", 5), (2, "a", 6), (None, "a", 7), (4, "b", 8)], "doc_id long, text string, keep_id int")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.keep_id for r in kept.collect()) == [5, 7, 8]


def test_empty_table(spark):
    assert exact_dedup.find_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
