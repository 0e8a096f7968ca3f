"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "\x00", "É É ß İ 😀  x", "z" * 70_000]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "digest",
    "document",
    "origin",
    "lot",
    "size",
    "count",
    "_route",
    "_word",
    "a.b",
]


def generate_text(rng: Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of random words, each 1 to 12 letters long."""
    word_ids = [rng.randrange(vocab_size) for _ in range(num_words)]
    return " ".join(
        str(word_id**3).translate(str.maketrans("0123456789", "aeiounrstl"))
        for word_id in word_ids
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new words."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def with_ids(texts: list[str | None]) -> list[tuple[int, str | None]]:
    """Pair each text with a sequential ID starting at 0."""
    return list(enumerate(texts))


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns.

    Each extra column contains its own name as its value.
    """
    extra_columns_ddl = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return table(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
        schema + extra_columns_ddl,
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with at most three partitions, using Arrow so that reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    """Tokenize text the same way as license scanning and decontamination."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def spaced_words(text: str | None) -> list[str]:
    """Tokenize text on ASCII whitespace, the same way as MinHash and mixing."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive relabelling."""
    component_by_node = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_by_node[src], component_by_node[dst]))
        if low != high:
            component_by_node = {
                node: low if label == high else label
                for node, label in component_by_node.items()
            }
    return component_by_node
