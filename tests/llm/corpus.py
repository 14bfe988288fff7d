"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import data_dir

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "ka": ("ka", "ri", "mo", "tsu", "ne", "shi", "yo", "wa", "ku", "ta"),
    "ör": ("ör", "sk", "ång", "lj", "ett", "vä", "gub", "fj", "ad", "rn"),
    "жи": ("жи", "ло", "вет", "да", "ст", "ру", "ка", "мы", "он", "ще"),
}
# Column names that the operators use internally, plus some that need special quoting.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "block",
    "bucket",
    "packed",
    "digest",
    "leader",
    "root",
    "place",
    "rank",
    "draw",
    "salt",
    "before",
    "expected",
    "fraction",
    "found",
    "hits",
    "token",
    "label",
    "vector",
    "carried_0",
    "_segment",
    "_cuts",
    "a.b",
    "with space",
)


def generate_prose(seed: int, n_words: int, lang: str = "ka") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with nulls in each column, empty/blank/long texts, and a duplicate row and id."""
    duplicate_row = (first_id + 6, generate_prose(90_006, 40), "ka", "web")
    return [
        (first_id, None, "ka", "web"),
        (first_id + 1, "", "ka", "web"),
        (first_id + 2, " \n\t ", "ka", "books"),
        (first_id + 3, generate_prose(90_003, 50_000), "ka", "books"),
        (first_id + 4, generate_prose(90_004, 30, "жи"), None, "web"),
        (first_id + 5, generate_prose(90_005, 30, "ör") + " 🙂\x00", "ör", None),
        duplicate_row,
        duplicate_row,
        (first_id + 6, generate_prose(90_007, 40), "ka", "web"),
        (None, generate_prose(90_008, 40), "ka", "web"),
        (None, duplicate_row[1], "ka", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add CONFLICTING_COLUMNS and the given output columns, each with its own name as its value."""
    return docs.select(
        "*",
        *[lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)],
    )


def assert_passed_through(
    actual: list[dict], input_rows: list[tuple], columns=None
) -> None:
    """Assert that the result has exactly the input rows, with conflicting columns unchanged."""
    columns = columns or [column.split()[0] for column in DOCS_SCHEMA.split(", ")]
    projected_rows = [tuple(row[name] for name in columns) for row in actual]
    assert sorted(projected_rows, key=repr) == sorted(input_rows, key=repr)
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


def read_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()
