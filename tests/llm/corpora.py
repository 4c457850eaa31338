"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

Document = tuple[int | None, str | None]

# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row start end length ids content shard rank ranks score label kept held_out fingerprint "
    "component_id lines runs spans new_text n_words edits tree count _kept _copy_no dotted.name"
).split()

_SYLLABLES = "ba ko ri men su tal é ven or di la nu ß zo pe ski".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two WORDS",
    "it's  we'll\n\n  they'd've 12,345.6 <|endoftext|>  ",
    "\x00nul\x00 \x1cfs\x85nel nbsp em​zero é ΣΑΣ İ ǅ",
    "ภาษาไทย 漢字。かな、😀👩‍👩‍👧 " * 30,
    "a" * 5000,
    "ab " * 700,
    "same line\r\n" * 9 + "\n\n",
    generate_text(1, 40_000),
    generate_text(2, 80),
    generate_text(2, 80),
]
# The texts above, plus a duplicate row, an id with two texts, a null id and boundary-value ids.
EDGE_CASE_ROWS: list[Document] = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_text(3, 70))] * 2,
    (51, generate_text(4, 60)),
    (51, generate_text(5, 60)),
    (51, None),
    (None, generate_text(6, 60)),
    (-(2**63), generate_text(7, 60)),
    (2**63 - 1, generate_text(7, 60)),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with a null ``lang`` and all ``CONFLICTING_COLUMNS`` added."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
        **{name: lit(name) for name in CONFLICTING_COLUMNS},
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def labels(spark: SparkSession, column: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), f"doc_id long, {column} int")


def texts_by_id(rows: Iterable[Document]) -> dict[int, str]:
    """Return one text per id, sorted by id, matching what the document comparison operators use."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
