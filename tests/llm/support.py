"""Test helpers for the corpus operators. All text is synthetic."""

import random
import string
from pathlib import Path

import duckdb

from tests.support import assert_same_rows, make_df

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "doc",
    "row",
    "node",
    "root",
    "spans",
    "cleaned",
    "choice",
    "rate",
    "copies",
    "count",
    "odd.name",
)


def make_random_words(seed, n):
    """Return ``n`` random words. Different seeds give effectively disjoint words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))
        for _ in range(n)
    ]


def make_random_text(seed, n):
    """Return a single line of ``n`` random words."""
    return " ".join(make_random_words(seed, n))


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text, lang)`` tuples, adding ``CLASHING_COLUMNS``. ``lang`` is optional."""
    extra_fields = ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
    schema = f"{extra_fields}, n_chars bigint, doc_id bigint, text string, lang string"
    full_rows = [
        (*CLASHING_COLUMNS, None if row[1] is None else len(row[1]), *row)
        for row in rows
    ]
    return make_df(spark, schema, full_rows).repartition(3)


def assert_clashing_columns_preserved(rows):
    """Assert that collected rows derived from :func:`documents` retain their ``CLASHING_COLUMNS`` values."""
    assert {tuple(row[name] for name in CLASHING_COLUMNS) for row in rows} == {
        CLASHING_COLUMNS
    }


def assert_matches_corpus_sql(df, query, data_dir):
    """Assert that ``df`` matches the schema and rows of a DuckDB query over the corpus in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        expected = connection.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pandas(), expected.to_pandas())


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    edges = list(edges)
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
