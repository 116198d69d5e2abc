"""The tree over documents against hashes computed one by one."""

import hashlib

from pyspark.sql import functions as F

from moneyflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def climb(nodes):
    """The top of a tree, and each node's siblings on the way there as (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 16 * 16
            path.append((nodes[run:i], nodes[i + 1:run + 16]))
        nodes, at = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0], leaf(row, row[4]), leaf(row, row[5])))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    tops = [climb([x[1] for x in sorted(by_source[s])]) for s in order]
    root, above = climb([top for top, _ in tops])
    found = []
    for source, (subroot, paths), last in zip(order, tops, above):
        for (doc_id, own, now), path in zip(sorted(by_source[source]), paths):
            siblings = []
            for before, after in [*path, *last]:
                siblings += before + after
                now = sha(*before, now, *after)
            found.append((doc_id, own, subroot, root, sha(*siblings), now, now == root))
    return sorted(found)


def check(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(7)
    assert sorted(map(tuple, manifest.verify(spark, table).collect())) == expected(rows)


def test_all_proofs(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 60}", None if i % 7 == 0 else "de", i, f"Text é {i}", f"Text é {i}" if i % 5 else "other") for i in range(900)]
    rows += [(2000, None, None, None, None, ""), (2001, None, "en", 0, "", None), (2002, "Ä", "en", 9, "long " * 40_000, "long " * 40_000)]
    check(spark, rows + rows[:3])  # and repeated rows


def test_small_trees(spark):
    one = [(1, "a", "en", 1, "x", "y")]
    check(spark, one)
    check(spark, one + [(2, "b", "en", 1, "x", "x")])
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.verify(spark, empty).count() == 0
    same = spark.createDataFrame([(*one[0][:5], "x", "x")], SCHEMA)
    assert manifest.verify(spark, same.withColumn("part", F.lit(1))).first().verified
