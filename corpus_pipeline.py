"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and reads
any other tables from the data directory ``sf_dir``. All stages except the last preserve the input
columns. Empty input produces empty output, texts are evaluated without truncation, and extra columns
are passed through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from griya.llm import mixing
from griya.llm.decontamination import drop_contaminated
from griya.llm.jaccard_join import drop_near_duplicates
from griya.llm.language_id import fit_language_model
from griya.llm.queries import SOURCE_WEIGHT_CYCLE
from griya.llm.secret_scan import fit_scanner
from griya.sources.scratch import store
from griya.sources.tables import read_with_inferred_schema


def filter_by_language_confidence(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language prediction is ambiguous or tied.

    Rows are evaluated independently, regardless of id. If no row has a ``lang`` label to train on, no
    language can be predicted, so only documents without letters (including null texts) are dropped.
    """
    model = fit_language_model(docs)
    return (
        model.drop_rejected(docs)
        if model.dictionaries
        else docs.filter(r"text RLIKE '\\p{L}'")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by 80% Jaccard similarity of 5-word shingles and keep the smallest id per cluster.

    Rows with a null id are dropped. Among rows with the same id, the one with the longest text is kept.
    Null or blank texts never match another document.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table.

    Rows with the same id are kept or dropped together. Rows with a missing id or text are kept.
    """
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` for modified texts.

    Rows are scanned independently, regardless of id, and none are dropped. Null texts remain null.
    """
    return fit_scanner(docs).redact(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, returning one row per sampled copy, numbered by ``copy_no``.

    Null is treated as its own source. Rows with no id or no words are never sampled. For rows with the
    same id, copy counts are summed and every copy uses the longest text.
    """
    sizes = mixing.measure(docs)
    return mixing.apply_mix_plan(
        docs,
        mixing.plan_mix(
            sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE)
        ),
    )


STAGES = [
    ("language_id", filter_by_language_confidence),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", drop_contaminated_documents),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
