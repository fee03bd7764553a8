"""Sample data and helpers for the corpus tests. All prose is generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.primitives.frames import create_local_df
from spendtrail.storage import materialize

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "Two words",
    "ÄÖÜ straße ΟΔΥΣΣΕΥΣ İstanbul जाँच 漢字、かな。 📦📦",
    "e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}x\x1cy\x85z\x00\N{ZERO WIDTH NO-BREAK SPACE}",
    "it's 12,345.6 -- they'll ''see'' <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "  many   spaces \n\n\tand lines  ",
    "a" * 20_001,
    "again and " * 10_000,
]
_SYLLABLES = "ba ko mi ne ru sa te vi lo da pe gu".split()


def generate_prose(
    rng: random.Random, n_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate random words of one to three syllables, about 10% of which end a sentence."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Materialize rows so that operators run in tasks instead of being folded by the optimizer."""
    return materialize(create_local_df(spark, schema, rows).coalesce(2))


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one that needs quoting."""
    return df.withColumns({name: F.lit("theirs") for name in [*names.split(), "a.b c"]})


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan sends no rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
