"""Table comparison, column dependencies and look-up storage against plain Python."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from larder.operators.compare import table_differences
from larder.plans import dependencies as searched
from larder.plans.dependencies import dependencies
from larder.sources import lookups


def test_differences(spark):
    schema = "site string, code string, n int, who string, seen string"
    source = [("A", "1", 5, "x", "t"), ("A", None, 5, "x", "t"), ("B", "1", None, "x", "t"), ("B", "2", 0, None, "t"), ("C", "1", 1, "y", "t"), ("D", "1", 1, "y", "t"), ("E", "1", 1, "y", "t"), ("E", "1", 1, "y", "t")]
    copy = [("A", "1", 5, "x", "later"), ("A", None, 6, None, "t"), ("B", "1", 0, "x", "t"), ("B", "2", 0, None, "t"), ("C", "1", 1, "y", "t"), ("C", "1", 1, "y", "t"), (None, None, 1, "y", "t"), ("E", "1", 1, "y", "t")]
    found = table_differences(spark.createDataFrame(source, schema), spark.createDataFrame(copy, schema), ["site", "code"], ignore=["seen"])
    assert {tuple(r) for r in found.collect()} == {
        ("A", None, "changed", "n, who"), ("B", "1", "changed", "n"), ("C", "1", "extra", ""), ("D", "1", "missing", ""), (None, None, "extra", ""), ("E", "1", "missing", ""),
    }
    empty = spark.createDataFrame([], schema)
    assert table_differences(empty, empty, ["site", "code"]).count() == 0
    assert table_differences(spark.createDataFrame(source[:4], schema), empty, ["site", "code"]).where("difference = 'missing'").count() == 4


def test_a_value_that_moves_between_columns_is_a_change(spark):
    source, copy = (spark.createDataFrame([row], "k int, a string, b string") for row in ((1, "x", None), (1, None, "x")))
    assert [tuple(r) for r in table_differences(source, copy, ["k"]).collect()] == [(1, "changed", "a, b")]


def _dependencies(rows, columns, share):
    """All sets of columns tried one by one."""
    allowed, keys, determined, out = share * len(rows), [], defaultdict(list), set()
    for size in range(len(columns) + 1):
        for s in combinations(range(len(columns)), size):
            if any(set(k) < set(s) for k in keys):
                continue
            of = lambda r: tuple(r[i] for i in s)
            name = ", ".join(columns[i] for i in s)
            extra = len(rows) - len({of(r) for r in rows})
            if extra <= allowed:
                keys.append(s)
                out.add((name, "*", extra))
                continue
            for c in set(range(len(columns))) - set(s):
                values = defaultdict(Counter)
                for r in rows:
                    values[of(r)][r[c]] += 1
                extra = len(rows) - sum(max(v.values()) for v in values.values())
                if extra <= allowed and not any(set(d) < set(s) for d in determined[c]):
                    determined[c].append(s)
                    out.add((name, columns[c], extra))
    return out


def test_dependencies(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        a, b = rng.randrange(12), rng.randrange(30)
        rows.append((a, None if b % 7 == 0 else b, a % 4 if rng.random() > 0.03 else 9, 1, (a * b) % 50, None if i % 40 else i))
    columns = ["a", "b", "c", "d", "e", "f"]
    table = spark.createDataFrame(rows + rows[:5], ", ".join(f"{c} int" for c in columns))
    for share in (0.0, 0.05, 0.3):
        assert {tuple(r) for r in dependencies(table, columns, share).collect()} == _dependencies(rows + rows[:5], columns, share)
    assert dependencies(table.limit(0), columns).count() == 0


def test_dependencies_with_values_too_frequent_for_one_block(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(rng.randrange(3), "x" if i % 9 else None, rng.randrange(40), i // 2, str(i % 3)) for i in range(200)]
    columns = ["a", "b", "c", "d", "e"]
    table = spark.createDataFrame(rows, "a int, b string, c int, d int, e string")
    monkeypatch.setattr(searched, "BLOCK", 30)
    for coarse in (0, 20, 1000):
        monkeypatch.setattr(searched, "COARSE", coarse)
        assert {tuple(r) for r in dependencies(table, columns, 0.05).collect()} == _dependencies(rows, columns, 0.05)


def test_dependencies_store_rows_once_for_each_column_at_most(spark):
    """However many sets of columns are tried, what is stored is no multiple of their number."""
    stored = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:")) for f in files)
    rng = random.Random(5)
    columns = [f"c{i}" for i in range(7)]
    table = spark.createDataFrame([tuple(rng.randrange(5) for _ in columns) for _ in range(20_000)], ", ".join(f"{c} int" for c in columns))
    before = stored()
    dependencies(table, columns, 0.01)
    assert stored() - before < 2 * len(table.columns) ** 2 * 20_000


def test_look_ups_open_few_files_and_miss_nothing(spark):
    rng = random.Random(4)
    rows = [(None if i % 50 == 0 else f"p{int(rng.paretovariate(0.5)) % 500}", f"s{min(int(rng.expovariate(0.1)), 39)}", i // 2) for i in range(20_000)]
    folder = tempfile.mkdtemp(prefix="larder-lookups-") + "/table"
    lookups.store(spark.createDataFrame(rows, "product string, site string, n int"), ["site", "product"], folder)
    costs = lookups.costs(spark, folder)
    assert {(r.column_name, r.value): r.rows for r in costs.collect()} == Counter(("site", r[1]) for r in rows) + Counter(("product", r[0]) for r in rows if r[0])
    assert all(r[0] <= 0.25 for r in costs.groupBy("column_name").agg(F.avg(F.col("files_opened") / F.col("files_total"))).select(F.col("avg((files_opened / files_total))")).collect())
    assert sorted(map(tuple, lookups.look_up(spark, folder, "site", "s3").collect()), key=str) == sorted((r for r in rows if r[1] == "s3"), key=str)
    assert lookups.look_up(spark, folder, "product", "none").count() == 0
