"""Small document tables for tests. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from wordgrove.sources.small_tables import create_literal_table

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "key",
    "size",
    "data",
    "node",
    "match",
    "range",
    "rank",
    "salt",
    "a.b",
)
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "é日😀\0", "a\r\nb\vc\fd\x85e\xa0f"]


def prose(n_words, seed):
    """Generate seeded random words. Independent seeds are unlikely to share word sequences."""
    rng = random.Random(seed)
    sizes = (rng.randint(2, 8) for _ in range(n_words))
    return " ".join("".join(rng.choices("abcdefghijklmnopé", k=size)) for size in sizes)


def documents(spark, rows, clashing=False):
    """Create a multi-partition DataFrame from (id, text) rows.

    If ``clashing`` is true, also add ``CONFLICTING_COLUMNS``.
    """
    extra_cols = CONFLICTING_COLUMNS if clashing else ()
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_cols)]
    )
    return create_literal_table(
        spark, schema, [(*row, *extra_cols) for row in rows]
    ).repartition(3)


def edge_case_rows():
    """Return rows with edge-case texts, a very long text, a duplicate row and null or shared ids."""
    long_text = prose(30_000, "long")
    duplicate_text = prose(90, "repeated")
    bad_id_rows = [
        (None, prose(80, "a")),
        (None, prose(80, "b")),
        (103, prose(80, "c")),
        (103, "x"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, long_text),
        (101, duplicate_text),
        (101, duplicate_text),
        *bad_id_rows,
    ]


def assert_conflicting_columns_preserved(rows):
    assert {tuple(row[name] for name in CONFLICTING_COLUMNS) for row in rows} == {
        CONFLICTING_COLUMNS
    }


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
