"""Helpers and small synthetic corpora for the corpus tests."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row size count score lines line node label group copy digest kept lot position rank "
    "matches lang_pred removed_lines message payload _salt a.b"
).split()


def split_words(text):
    """Split text on ASCII whitespace, matching the tokenization used by all operators."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng, num_words, vocab_size=5000):
    """Generate random words from a skewed distribution in which a few are very common."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng, text, num_edits):
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_text(rng, rng.randrange(2)).split()
    return " ".join(words)


def edge_case_documents():
    """Return rows with nulls in every column, blank and very long texts, and duplicate IDs and rows."""
    rng = random.Random(0)
    long_line = random_text(rng, 120_000, 10**9)
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\n\x0b\x0c\r ", "en", None),
        (4, "one", "en", "web"),
        (
            5,
            "Déjà vu 東京 😀 é <|endoftext|> ΣΑΣ it's\x00 #1 & 50%\r\n\nend\n",
            "fr",
            "é",
        ),
        (6, long_line, "en", "books"),
        (7, f"{long_line} more", "en", "books"),
        (8, "a row that is here twice over\nwith two lines of its own", "en", "web"),
        (8, "a row that is here twice over\nwith two lines of its own", "en", "web"),
        (9, "one of two texts under the same id", "en", "Web"),
        (9, "the other text with that very id", "en", "Web"),
        (None, "one of two texts under the same id", "en", "web"),
        (None, None, None, None),
        (-3, "a row that is  here twice over\twith two lines of its own", "de", ""),
    ]


def to_arrow_table(rows, schema=DOCUMENTS_SCHEMA):
    """Convert tuples to an Arrow table, filling missing trailing values with null."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    """Create a DataFrame from tuples, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    df = spark.createDataFrame(to_arrow_table(rows, schema)).repartition(partitions)
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows, replaced=()):
    """Assert that the columns added by :func:`create_df` are unchanged, except those in ``replaced``."""
    assert rows
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def read_table_rows(data_dir, table):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def query_table(sql, data_dir, table):
    """Run a DuckDB query against a Parquet table and return the result rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).fetchall()


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
