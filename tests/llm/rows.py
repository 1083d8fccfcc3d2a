"""Small tables for the corpus operators. All texts are made up for the tests."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's we'll  THEY'RE 'tis.'s  x,y;z",
    "two  spaces \n\n\nand lines\r\n\tand tabs \x0b\x0c end\n\n",
    "before\n\n<|endoftext|>\n\nafter <|endoftext|><|endoftext|> <|endof",
    "no\u00a0break \u2003em\u3000wide \u2028line\x85next \x1c \u180e é \u200b",
    "漢字。かな、한글 👩\u200d👩\u200d👧 İstanbul ǅ \U0001e4d0\U00031350 ٣٤ e\u0301 \x00 \ufffd",
    "x" * 20_000,
    "the same words " * 8_000,
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "key KEY_ found lane ids rank score count root block cell fingerprint start".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a deterministic sequence of `n_words` pseudo-random words from `seed`."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n_words))


def edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, null ids, a duplicate id and a duplicate row."""
    duplicate_row = (90, generate_text(90, 70))
    extra_rows = [
        (None, generate_text(91, 60)),
        (None, None),
        (-4, "a"),
        (90, "another"),
        duplicate_row,
        duplicate_row,
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )


def stored_rows(data_dir, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def count_row_occurrences(df, *columns: str) -> Counter:
    """Count the occurrences of each row, converting lists to tuples so that rows are hashable."""
    rows = df.select(*columns or df.columns).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def reference_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find(src), find(dst)))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}
