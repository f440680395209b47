"""Small edge-case tables for tests. All rows, including malformed ones, are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from itertools import count, product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordgrove.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
WORDS = ["the", "garden", "night", "tax", "manual", "owl", "1984", "snake_case", "it"]
EDGE_CASE_TITLES = [
    None,
    "",
    "   ",
    "1984",
    "0042",
    "NULL",
    "NaN",
    "日本語",
    "Café Über NIGHT",
    "İT Kelvin",
    ' Say "hi", Bo ',
    '"',
    '""',
    "two\nlines",
    "tab\tand back\\slash\\",
    "#owl",
    "Owl's owl OWL, owl",
    "garden night " * 3000,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 1.0",
    "+1",
    "01",
    "1e0",
    "1.",
    "-0",
    ".5",
    "2",
    "-1",
    "yes",
    "True",
]
EDGE_CASE_NUMBERS += [
    "7,5",
    "NaN",
    "Infinity",
    "1d",
    "0x1",
    "1\n",
    "\t1",
    "١",
    "1 1",
    "e1",
    ".",
]

MODEL_DUMP = """Model: numTrees=3, numClasses=2
  Tree 0 (weight 1.0):
    If (feature 12 <= 0.5)
     If (feature 3 <= 1.5)
      Predict: 0.25
     Else (feature 3 > 1.5)
      Predict: 0.25
    Else (feature 12 > 0.5)
     If (feature 0 <= 2.50)
      Predict: -7.5E-4
     Else (feature 0 > 2.50)
      Predict: 1
  Tree 1 (weight 0.1):
    Predict: -0.0
  Tree 2 (weight 1.0E-4):
    If (feature 1 <= 0.5)
     Predict: 0.0
    Else (feature 1 > 0.5)
     Predict: 1.0
"""

HEADER = ",Book-Title,Book-Rating,Should-Read"
CSV_FILES = [
    "",
    HEADER,
    HEADER + "\r\n",
    HEADER
    + '\n0,Night Owl,9,1\n\n1,"Say ""hi"", Bo",1,0\n2,"two\nlines",3,0\n2,"two\nlines",3,0',
    HEADER
    + '\r\n0,"crlf\r\ninside",9,1\r\n\r\n1,back\\slash\\,7, 1.0\r\n,No Index,1,0\r\n',
    HEADER
    + '\n0,"",5,1\n1,,5,1\n2,Tax,,0\n3,Tax,x,0\n4,Tax,1,2\n5,Tax,1,yes\n6,NULL,NaN,1\n',
    HEADER
    + '\n0,Too,Many,1,1\n1,Too Few\n,\n""\n \n2, Tax ,1,"0"\n3,"""",1,1\n4,",",1,1\n',
    "Should-Read,Extra,Book-Title,\n1,true,1984,2147483648\n0,FALSE,0042,-9223372036854775808\n",
    'Book-Title,Should-Read,"a,b"\nGarden,1,9223372036854775808\nOwl,0,+7\nOwl,0,\n',
    ",book-title,Should-Read\n 1,Garden,1\n1.0,Tax,0\n",
    ",Book-Title\n0,Garden\n",
    HEADER + '\n0,"' + 'owl, ""night""\n' * 5000 + '",1,1\n',
]


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def write_table(path, table_name: str, rows) -> None:
    """Write tuples as one Parquet file with the table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)

    def generate_title():
        if rng.random() < 0.33:
            return "The Night Garden"
        if rng.random() < 0.15:
            return rng.choice(EDGE_CASE_TITLES)
        return " ".join(rng.choices(WORDS, k=rng.randint(1, 5))).title()

    def generate_row():
        text = generate_title()
        lower = (text or "").lower()
        positive_prob = (
            0.5
            + 0.2 * lower.count("garden")
            - 0.25 * ("tax" in lower)
            - 0.2 * ("manual" in lower)
        )
        rating = str(rng.randint(0, 10))
        label = str(int(rng.random() < positive_prob))
        return text, *[
            rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.1 else v
            for v in (rating, label)
        ]

    rows = [generate_row() for _ in range(1500)] + [
        (text, "5", "1") for text in EDGE_CASE_TITLES
    ]
    rows += [("Owl", number, "1") for number in EDGE_CASE_NUMBERS] + [
        ("Owl", "1", n) for n in EDGE_CASE_NUMBERS
    ]
    ratings = [
        (
            i,
            None if i % 97 == 5 else i,
            text,
            None if i % 89 == 7 else "Bo",
            rating,
            label,
        )
        for i, (text, rating, label) in enumerate(rows)
    ]
    test_rows = [
        (i % 4, None if i % 11 == 0 else i // 8, *generate_row()) for i in range(300)
    ]
    test_rows += [(-1, None, text, "x", "0") for text in EDGE_CASE_TITLES[:6]] * 2
    test_rows += [(9, 0, "Owl", None, "1")]
    requests = [
        (i, at(i / 4), rng.choice(["rf", "gbt"]), generate_title()) for i in range(300)
    ]
    return {
        "book_ratings": ratings,
        "test_rows": test_rows,
        "rating_files": [
            (i, f"f{i}.csv", at(0), text) for i, text in enumerate(CSV_FILES)
        ]
        + [
            (50, "f3.csv", at(0), CSV_FILES[4]),
            (51, "f4.csv", at(1), ""),
            (52, "f5.csv", at(-1), ""),
        ],
        "title_requests": requests + rng.choices(requests, k=40),
        "train_requests": _build_form_rows(),
        "label_pairs": _build_label_pairs(rng),
        "model_dumps": _build_truncated_dumps(),
        "stop_words": [("the",), ("The",), ("IT",), ("owl's",), (" tax",), ("",)],
        "documents": [(i, row[0]) for i, row in enumerate(rows[-400:])],
        "labels": [
            (i, 1, [None, 2, 0, 1][min(i % 9, 2 + i % 2)]) for i in range(50, 450)
        ],
        **_build_saved_models(rng),
    }


def _build_form_rows() -> list[tuple]:
    counts = [None, "", "0", " 3 ", "+2", "002", "2.0", "1e1", "2147483648", "ten"]
    forms = [("rf", n, "x", "2", "Gini", "x") for n in ["2147483647", *counts]]
    forms += [("gbt", "x", n, "2", "x", ".5") for n in counts]
    forms += [
        ("rf", "2", None, depth, impurity, None)
        for depth, impurity in product(["-1", "30", "31", "0"], [" gini", "ENTROPY"])
    ]
    forms += [
        ("gbt", None, "2", "1", None, step_size) for step_size in EDGE_CASE_NUMBERS
    ]
    rows = [(i, at(i // 2), *form) for i, form in enumerate(forms)]
    return rows + rows[:5]


def _build_label_pairs(rng) -> list[tuple]:
    values = [0.0, 1.0] * 4 + [None, float("nan"), 2.0, 0.5, -0.0]
    rows = [(i % 3, rng.choice(values), rng.choice(values)) for i in range(200)]
    return rows + [
        (3, 1.0, 1.0),
        (4, 0.0, 0.0),
        (5, 1.0, 0.0),
        (5, 0.0, 0.0),
        (6, None, 1.0),
    ]


def _build_truncated_dumps() -> list[tuple]:
    """Build model dumps truncated at every offset, with both LF and CRLF line endings."""
    texts = [
        dump[:n]
        for dump in (MODEL_DUMP, MODEL_DUMP.replace("\n", "\r\n"))
        for n in range(len(dump) + 1)
    ]
    rows = [(i, "gbt", text) for i, text in enumerate([None, *texts])]
    return rows + rows[-3:]


def _build_saved_models(rng) -> dict[str, list[tuple]]:
    """Build the saved-model tables.

    Covers single-leaf trees, degenerate trees of depth 30, tied votes, tied timestamps and a
    reduced vocabulary.
    """
    vocabularies = {1: WORDS, 2: WORDS[::-1], 3: WORDS[:3] + ["i", "kelvin"]}

    def never_split(path):
        return False

    def split_randomly(path):
        return len(path) < 4 and rng.random() < 0.8

    def split_one_side(direction):
        return lambda path: len(path) < 30 and set(path) <= {direction}

    model_specs = [
        (5, "rf", 1, 5, [never_split]),
        (1, "rf", 3, 30, [split_randomly] * 3),
        (
            4,
            "rf",
            2,
            30,
            [split_randomly, split_one_side("L"), never_split, split_randomly],
        ),
        (3, "gbt", 3, 10, [split_randomly, split_randomly]),
        (
            2,
            "gbt",
            1,
            73,
            [split_randomly, split_one_side("R"), never_split, split_randomly],
        ),
    ]
    models, nodes = [], []
    for model_id, kind, vocab_id, hour, split_rules in model_specs:
        weights = [1.0] + [1.0 if kind == "rf" else 0.25] * (len(split_rules) - 1)
        models.append((model_id, kind, vocab_id, at(hour), weights))
        for tree_no, should_split in enumerate(split_rules):
            tree = _build_tree(
                rng, kind, len(vocabularies[vocab_id]), should_split, count(), ""
            )
            nodes += [(model_id, tree_no, *node) for node in tree]
    rng.shuffle(nodes)
    terms = [
        (v, i, term)
        for v, words in vocabularies.items()
        for i, term in enumerate(words)
    ]
    return {"saved_models": models, "saved_nodes": nodes, "saved_terms": terms}


def _build_tree(rng, kind, n_terms, should_split, node_ids, path) -> list[tuple]:
    node_no = next(node_ids)
    if kind == "rf":
        n_positive = rng.randint(0, 4)
        prediction = float(n_positive > 2)
        statistics = [4.0 - n_positive, float(n_positive)]
    else:
        prediction = rng.choice(
            [-1.5, -0.5, -1e-9, 0.0, 0.0078125, -0.0078125, 0.5, 1234.5 / 1e3]
        )
        statistics = [4.0, 4 * prediction, 9.0]
    node_fields = (node_no, prediction, 0.1, statistics, rng.randint(1, 99))
    if not should_split(path):
        return [(*node_fields, -1.0, -1, -1, -1, [])]
    left, right = (
        _build_tree(rng, kind, n_terms, should_split, node_ids, path + side)
        for side in "LR"
    )
    split = (rng.randrange(n_terms), [rng.choice([0.5, 0.5, 0.5, 1.5, 2.5])])
    return [
        (*node_fields, rng.random(), left[0][0], right[0][0], *split),
        *left,
        *right,
    ]
