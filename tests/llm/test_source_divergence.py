"""The source divergence report against SQL and small sums, on made-up rows."""

import random

import duckdb
import pandas as pd
import pytest

from tripgrid.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, share long"


def table(spark, rows):
    """Documents with columns whose names the operator uses internally, too."""
    return spark.createDataFrame([(i, *row, "x", i) for i, row in enumerate(rows)], SCHEMA)


def in_sql(rows):
    connection = duckdb.connect()
    connection.register("documents", pd.DataFrame([(i, *row) for i, row in enumerate(rows)], columns=["doc_id", "text", "lang", "source"]).astype(object))
    return sorted(connection.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def test_report_equals_sql(spark):
    draw = random.Random(5)
    words = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150)] + ["É", "é", "日本", "ÀB"]
    rows = []
    for i in range(500):
        text = " ".join(draw.choices(words, weights=[1 / (1 + k) for k in range(len(words))], k=draw.choice([1, 20, 80]))).title()
        rows.append((text + draw.choice(["", "!", "1", "'s"]), draw.choice(["en", "de", None]), draw.choice(["a", "b", "b", "b", "B", None])))
    rows += [(None, "en", "a"), ("", "en", "only empty"), ("12 . \x7f", "xx", "a"), ("rare", "xx", "b"), ("very long " * 60_000, "en", "a")] + [("same text", "de", "a")] * 40
    found = sorted(tuple(row) for row in source_divergence(table(spark, rows)).collect())
    assert found == in_sql(rows)
    assert ("xx", "a", "pair", "b", 0, 1) in found  # no term of this language is kept


def test_pairs_sum_the_differences_of_shares(spark):
    rows = [("a a b", "en", "one"), ("b c", "en", "two"), ("c", "en", "two")]
    found = {tuple(row)[1:5] for row in source_divergence(table(spark, rows), least_documents=1).collect()}

    def share(n, total):
        return 1 + 10**9 * (n + 5) // (total + 15)

    apart = sum(abs(share(x, 3) - share(y, 3)) for x, y in [(2, 0), (1, 1), (0, 2)])
    assert {("one", "pair", "two", apart), ("two", "pair", "one", apart), ("one", "term", "a", share(2, 3) - share(2, 6))} <= found


@pytest.mark.parametrize("most", [0, 2])
def test_only_the_first_terms_are_reported(spark, most):
    rows = [("a a b b c c d", "en", "one"), ("z z z z z z z", "en", "two")]
    found = source_divergence(table(spark, rows), least_documents=1, most_terms=most).where("source = 'one' AND part = 'term'").collect()
    assert [row["item"] for row in sorted(found, key=lambda row: row["rank"])] == ["a", "b"][:most]


def test_empty_table(spark):
    assert source_divergence(table(spark, [("x", "en", "a")]).limit(0)).count() == 0
