"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.building import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Names that collide with the operators' intermediate and output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "doc variant row removed kept ids decoded n_words labels score size target taken weight copies copy_no n_rows"
    " fingerprint component_id line line_no n_lines kept_lines block page main_nodes rank vector is_trusted COUNT a.b"
    " `c"
).split()

_SYLLABLES = "ka lo mi zu ré ßa tin dor vel 語 pa shu".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_changes: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def distinct_docs_sorted_by_id(docs: Iterable[tuple]) -> list[tuple]:
    """Return the distinct (id, text) pairs sorted by id, nulls last."""
    return sorted({doc[:2] for doc in docs}, key=lambda doc: (doc[0] is None, doc[0]))


def make_edge_case_documents() -> list[tuple]:
    """Return ordinary documents mixed with nulls, blank and long texts, duplicate texts and duplicate rows."""
    shared_text = generate_text(1, 120)
    texts = [
        None,
        "",
        " \t\r\n\v\f\n",
        "one",
        "One TWO three",
        shared_text,
        shared_text,
        replace_random_words(shared_text, 2),
        f"{generate_text(3, 60)}\n\n{shared_text}\r\n \nHome\nHome",
        "again " * 200,
        "a" * 3000,
        "ΟΔΟΣ İstanbul é it's no space\x00\x1c 12.5% <|endoftext|> 🙂 #*$%&|<>",
        f"{generate_text(4, 70)}\nReleased under the MIT\nLicense. CC BY-NC, cc-by-nc",
        "\n".join(generate_text(100 + n, 300) for n in range(80)),
        *(
            f"{generate_text(n, 30 + n)}\nAll rights reserved.\n{generate_text(-n - 500, 25)}"
            for n in range(10, 50)
        ),
    ]
    sources = ["web", "web", "Books", None, "é", "web", ""]
    rows = [
        (n - 3, text, None, sources[n % 7], None if text is None else len(text))
        for n, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[5],
        rows[20],
        rows[20],
        (None, f"{shared_text}\n{generate_text(7, 80)}", "en", "rare", None),
    ]


def make_texts_df(spark: SparkSession, docs: Iterable[tuple]) -> DataFrame:
    return make_df(spark, docs, "doc_id bigint, text string")


def write_table(folder: Path, name: str, rows: Iterable[tuple], schema: str) -> None:
    """Write the rows as a Parquet corpus table with ``CONFLICTING_COLUMNS`` appended."""
    table = make_arrow_table(rows, schema)
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(column, pa.repeat("clash", len(table)))
    pq.write_table(table, folder / f"{name}.parquet")


def read_rows(folder: Path | str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
