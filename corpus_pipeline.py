"""Preprocess raw documents into token IDs for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also contains the
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. All stages
except the last preserve the input columns, regardless of their names. Empty input produces empty
output. Null text is processed as an empty string but remains null in the output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm import queries
from spendtrail.llm.decontamination import drop_contaminated
from spendtrail.llm.pii import train_detector
from spendtrail.llm.pii_examples import generate_synthetic_examples
from spendtrail.llm.runtime import read_corpus_table, apply_corpus_defaults
from spendtrail.llm.simhash import drop_near_duplicates
from spendtrail.session import build_session
from spendtrail.storage import scratch_scope, make_work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored below 0.5 by a quality classifier trained on the labels in ``sf_dir``."""
    return queries.build_quality_model(apply_corpus_defaults(spark), sf_dir).accepted(
        docs
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the lowest ID."""
    apply_corpus_defaults(spark)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from the benchmark, or an entire shorter item."""
    benchmark = read_corpus_table(apply_corpus_defaults(spark), sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.WINDOW_WORDS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    redacted = train_detector(
        generate_synthetic_examples(apply_corpus_defaults(spark))
    ).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", F.coalesce(length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text`` and replace it with ``ids``, ``n_tokens`` and ``decoded_sha256``."""
    apply_corpus_defaults(spark)
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_redaction", redact_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage to Parquet for the next to read.

    Checkpoints go to ``output_dir`` or, by default, the shared directory, so completed stages
    survive executor loss. A stage's temporary tables are deleted as soon as its output is written.
    """
    checkpoint_dir = output_dir or make_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder, which gets one table for each stage"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.output)
