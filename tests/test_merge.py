"""A keyed merge of one source, on small rows made up for these tests."""

import datetime as dt

from landmerge.operators.merge import merge_branches
from landmerge.schema import target_schema

THEN, NOW = dt.datetime(2024, 5, 1), dt.datetime(2025, 1, 2)


def row(key, product, loaded_at, source):
    return (key, product, 1, 2.5, dt.date(2024, 4, 30), None, "north", loaded_at, source)


def test_merge_replaces_adds_and_keeps_rows(spark):
    held = [row("A", "old", THEN, "f0"), row("A", "older", THEN, "f0"), row("B", "same", THEN, "f0"),
            row("b", "other case", THEN, None), row("C", "kept", None, "f0")]
    new = [row("A", None, NOW, "f1"), row("B", "same", NOW, "f1"), row("D", "twice", NOW, "f1"), row("D", "twice", NOW, "f1")]
    branches = merge_branches(spark.createDataFrame(held, target_schema()), spark.createDataFrame(new, target_schema()))

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    updated, inserted, untouched = [new[0], new[0], new[1]], new[2:], held[3:]
    assert rows(branches.updated) == sorted(updated, key=repr)
    assert rows(branches.inserted) == sorted(inserted, key=repr)
    assert rows(branches.untouched) == sorted(untouched, key=repr)
    assert rows(branches.result()) == sorted(updated + inserted + untouched, key=repr)
    assert rows(merge_branches(branches.kept.limit(0), branches.inserted).result()) == sorted(inserted, key=repr)
