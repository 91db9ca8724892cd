"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Null, empty, blank and very short texts, whitespace variants, multibyte and control characters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 + 34 = 46",
    "no break and\u0085next　line \x1c\x1f",
    "nul\x00 bytes\x00\x00 inside",
    "𝒲ide 😀😀 characters, 漢字かな and é combining",
    "it's they'll we'd I'm you're I've don't 's ''s 'S '",
    "before<|endoftext|>after <|endoftext|> <|endoftext",
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """row row_key kept keep_id content place run node bucket block new_text log_weight
    sampling_key good path length offset ids score start count""".split()
)


def prose(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate random words, with little vocabulary overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows, **extra_columns: list) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs and optional extra string columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    base_arrays = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_arrays = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(base_arrays | extra_arrays))


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering the edge-case texts, a very long text, a duplicate row and null IDs."""
    duplicate_row = (900, prose(900, 60))
    null_id_rows = [(None, prose(901, 60)), (None, None)]
    return [
        *enumerate(EDGE_CASE_TEXTS, 800),
        (899, prose(899, 30_000)),
        duplicate_row,
        duplicate_row,
        *null_id_rows,
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal columns or require quoting."""
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, "a.b c"))
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a Parquet table from `data_dir` as dictionaries, without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
