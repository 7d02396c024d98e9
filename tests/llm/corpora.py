"""Small synthetic corpora for testing the corpus operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators themselves use.
CONFLICTING_COLUMN_NAMES = """block bucket spans size target offset row kind value start end node copies keep
    component_id token_ids decoded digest vector rank score is_good kept_id _range""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "É é \U0001f33e\x00 \x1c",
    "x" * 70_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in words_of(text)]


class TextGenerator:
    """Generate text from synthetic words, with short words repeating most often."""

    def __init__(self, seed: int, syllables: str = "ba ko mi ru te sa lo ne di fu"):
        self.random = random.Random(seed)
        self._syllables = syllables.split()

    def word(self) -> str:
        return "".join(
            self.random.choices(self._syllables, k=self.random.randint(1, 3))
        )

    def text(self, n_words: int) -> str:
        return " ".join(self.word() for _ in range(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            position = self.random.randrange(len(words))
            words[position : position + self.random.randint(0, 1)] = [self.word()]
        return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def create_documents_df(
    spark: SparkSession, texts, *, repeated: bool = False
) -> DataFrame:
    """Create a documents DataFrame, assigning sequential IDs unless ``texts`` is keyed by ID.

    ``repeated`` adds rows with duplicate and null IDs.
    """
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    if repeated:
        rows += [*rows[:3], (rows[-1][0], None), (None, rows[0][1])]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def find_connected_components(nodes, edges) -> dict:
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for root in sorted(nodes):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = root
                frontier += neighbours[node]
    return labels
