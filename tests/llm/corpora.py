"""Small test corpora. All text is synthetic, including the toxic and low-quality samples."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyfold.llm.tables import DOCUMENTS
from tallyfold.small_tables import create_literal_table

SYLLABLES = {
    "north": "th er ing ly ou an re wh st ed".split(),
    "east": "sch ung ei ge ver ach keit zu pf ü".split(),
    "south": "ci ón os que ra ña do ll mi es".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " Two\twords ",
    "12345 !?",
    "no\u00a0break\u2003space\x1c\x85 here \u00a0 x\u3000 y",
    "É é İ ß 漢字 🌿\x00 end",
    "it's <|endoftext|> <s> a, b.c   d\r\n\r\n e ",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "x" * 20_000,
]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(id, text[, language[, source]])`` tuples."""
    return create_literal_table(
        spark, [(*row, None, None)[:4] + (None,) for row in rows], DOCUMENTS.ddl
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, a very long text, null IDs, and duplicate IDs and rows."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)], start=-3))
    return [
        *rows,
        (None, "one"),
        (None, None),
        (None, "no id"),
        (0, "other"),
        rows[3],
        rows[3],
    ]


def add_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one that needs quoting."""
    return df.withColumns({name: lit("mine") for name in [*names.split(), "a.b c"]})


def sort_rows(rows: Sequence) -> list[tuple]:
    """Sort rows that may contain nulls."""
    return sorted(map(tuple, rows), key=repr)
