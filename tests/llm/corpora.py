"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "ti",
    "vo",
    "bé",
    "zü",
    "the",
    "an",
    "or",
    "ing",
)
# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMNS = """key row version salt hash content score label count rank start end line spans cut copy kept fingerprint
    component component_id payload ids digest lines high low n_lines n_dropped removed_words licence id vector"""

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "  Leading and trailing  ",
    "ÀÉÎ straße İstanbul ΣΟΦΟΣ café J̌ ́",
    "no break   wide　space   line\u0085next \x1c\x1f sep",
    "日本語のテキスト、空白なし。😀👩‍💻",
    "it's we'll I'M 1234567 3.14 <|endoftext|> a\x00b",
    "tabs\tand\r\nreturns\n\n\nblank   lines \n x",
    "a" * 3_000,
    "the same again " * 200,
]


def generate_text(seed: int, num_words: int, words_per_line: int = 0) -> str:
    """Generate text from random synthetic words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple[int, str | None]]:
    """Return the edge-case texts and one very long text, with sequential ids starting at `first_id`."""
    return list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(987_654, 150_000, 90)], first_id)
    )


def make_corpus_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with the given number of partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' columns. Each holds its own name as its value."""
    return df.withColumns(
        {name: lit(name) for name in [*COLLIDING_COLUMNS.split(), "odd.name"]}
    )
