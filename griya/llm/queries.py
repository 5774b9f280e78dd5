"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from griya.llm import mixing, url_filter, vector_search
from griya.llm.decontamination import flag_contaminated
from griya.llm.jaccard_join import jaccard_components
from griya.llm.language_id import fit_language_model
from griya.llm.licenses import scan_licenses
from griya.llm.secret_scan import fit_scanner
from griya.llm.substring_dedup import remove_repeated_passages
from griya.llm.suffix_dedup import remove_repeated_bytes
from griya.llm.token_alignment import align
from griya.llm.tokenizing import read_tokenizer
from griya.llm.toxicity import fit_toxicity
from griya.operators.frames import with_columns, project
from griya.sources.scratch import store
from griya.sources.tables import read_with_inferred_schema

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _in_fold(fold: int, num_folds: int) -> str:
    return f"crc32(string(doc_id)) % {num_folds} <=> {fold}"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at 90% Jaccard similarity of 3-word shingles."""
    return jaccard_components(
        read_with_inferred_schema(spark, data_dir, "documents"),
        shingle_words=3,
        min_percent=90,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    docs, benchmark = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    tiles_expr = "coalesce(array_join(transform(tiles, tile -> concat(tile.start, ':', tile.end)), ','), '')"
    return with_columns(flag_contaminated(docs, benchmark), tiles=tiles_expr)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    sizes = mixing.measure(read_with_inferred_schema(spark, data_dir, "documents"))
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, after quantizing to steps of 1/64."""
    vectors = vector_search.quantize(
        read_with_inferred_schema(spark, data_dir, "embeddings"), scale=64
    )
    return vector_search.top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using dictionaries fitted with a quarter of the documents held out."""
    docs = with_columns(
        read_with_inferred_schema(spark, data_dir, "documents"), held_out=_in_fold(2, 4)
    )
    return fit_language_model(docs.filter("NOT held_out")).identify(
        docs, keep=["doc_id", "held_out"]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word windows seen in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_with_inferred_schema(spark, data_dir, "documents"), window_words=50
    )
    return project(
        deduplicated, "doc_id", "n_words", "n_removed", kept_sha256="sha2(text, 256)"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their most restrictive category."""
    return project(
        scan_licenses(read_with_inferred_schema(spark, data_dir, "documents")),
        "doc_id",
        licenses="array_join(licenses, ',')",
        category="category",
        n_notices="size(notices)",
        containment="coalesce(array_max(notices.containment), 0)",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a classifier trained with a third of the labels held out."""
    docs, labels = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    scored = fit_toxicity(docs, labels.filter(f"NOT {_in_fold(1, 3)}")).score(docs)
    return project(
        scored,
        "doc_id",
        held_out=_in_fold(1, 3),
        score="score",
        predicted=f"int(score >= {TOXICITY_THRESHOLD}D)",
        n_restored="n_restored",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's full regex matches, plus all spans including the tagger's."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_with_inferred_schema(spark, data_dir, "documents")
    pattern_kinds = ("assign", "access", "hex")
    return project(
        fit_scanner(docs).scan(docs, whole_matches=True),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
            for kind in pattern_kinds
        },
        base_sha256=f"""sha2({serialize_spans("filter(spans, span -> span.kind != 'tagged')")}, 256)""",
        spans=serialize_spans("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to rules mined from policy-labelled URLs."""
    pages = read_with_inferred_schema(spark, data_dir, "pages")
    curated_rules = url_filter.create_rule_list(spark, URL_RULES)
    labelled = store(url_filter.label_by_policy(pages, curated_rules))
    # URLs blocked by a curated rule need no mined rule, but every allowed URL counts as evidence against a rule.
    to_cover = labelled.filter(f"rule IS NULL OR verdict = '{url_filter.ALLOW}'")
    mined_rules = url_filter.cover_rare_categories(
        url_filter.mine_rules(labelled), to_cover
    )
    return url_filter.filter_urls(
        pages,
        curated_rules,
        url_filter.specialize_blocking_rules(mined_rules, labelled),
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 200-byte substrings that also occur elsewhere, and hash the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_with_inferred_schema(spark, data_dir, "documents"), window_bytes=200
    )
    return with_columns(
        deduplicated, n_spans="bigint(size(removed))", kept_sha256="sha2(kept, 256)"
    ).drop("kept", "removed")


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how common its alignment links are."""
    byte_tokenizer, piece_tokenizer = (
        read_tokenizer(name, tokenizer_dir) for name in TOKENIZER_FILES
    )
    aligned = align(
        read_with_inferred_schema(spark, data_dir, "documents"),
        byte_tokenizer,
        piece_tokenizer,
    ).per_document()
    return with_columns(
        aligned, groups_sha256="if(n_groups = 0, '', sha2(groups, 256))"
    ).drop("groups")
