"""Small test corpora. All texts are synthetic, including the malformed ones."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows
from wickline.sources.tables import table_path

Document = tuple[int | None, str | None]

# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMNS = """_hash _rank _salt _shares count document fingerprint ids key lang_pred length n_hits
    n_tokens n_words node row score spans start toxic window""".split()
OTHER_COLUMNS = ["with.dot", "tags"]


def random_text(
    seed: int, num_words: int, syllables: str = "ba de fi go hu ka le mi no pu ra se"
) -> str:
    random, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(random.choices(parts, k=random.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_DOCS: list[Document] = [
    (1, random_text(1, 40)),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c"),
    (5, "One"),
    (
        6,
        "ÄÖÜ İstanbul ǅ\xa0 naïve\u3000東京 🙂\x00\x1c end's 12,5 <|endoftext|>\n\n  x ",
    ),
    (7, random_text(7, 30)),
    (7, random_text(7, 30)),
    (8, random_text(8, 30)),
    (8, random_text(9, 30)),
    (None, random_text(10, 30)),
    (None, None),
    (-5, random_text(1, 40)),
    (2**62, "\n".join(random_text(seed, 300) for seed in range(100, 200))),
    (9, "x" * 5000),
]


def documents(spark, rows: Iterable[Document], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns: conflicting names, a dotted name, a map."""
    records = ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    extra_columns = [
        F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, "with.dot")
    ]
    tags = F.create_map(F.lit("a"), F.lit(1)).alias("tags")
    base_df = make_df(spark, records, "doc_id long, text string").repartition(
        partitions
    )
    return base_df.select("*", *extra_columns, tags)


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count rows by the given columns. Unlike sorting, this is null-safe."""
    return Counter(tuple(row.values()) for row in collect_rows(df.select(*columns)))


def assert_preserves_rows(result_df: DataFrame, *added_columns: str) -> None:
    """Assert that all edge-case rows and all columns that weren't overwritten are preserved."""
    assert count_rows_by(result_df, "doc_id", "text") == Counter(EDGE_CASE_DOCS)
    assert sorted(result_df.columns) == sorted(
        {"doc_id", "text", *CONFLICTING_COLUMNS, *OTHER_COLUMNS, *added_columns}
    )
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name not in added_columns
    ]
    assert set(count_rows_by(result_df, *passthrough_columns)) == {
        ("mine",) * len(passthrough_columns)
    }


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def query(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()
