"""License notice detection using only built-in Spark functions.

MinHash signatures are computed over sliding windows of a document's word shingles, and LSH bands
retrieve candidate templates. A candidate is accepted if its window contains enough of the template's
shingles.

Templates are bucketed by length into scales, each with its own window size. A notice therefore covers
a known fraction of some window, which gives a lower bound on its Jaccard similarity. The number of
bands is derived from that bound and the target collision probability.

Shingles that occur in no template of a scale are filtered out of its windows. This can only increase
their similarity to the templates, and it keeps ordinary prose out of the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import any_of, array, literal
from griya.llm.chunks import select_docs_with_id
from griya.llm.license_templates import (
    CATEGORIES,
    FRAGMENTS,
    TEMPLATES,
    Fragment,
    Template,
)
from griya.operators.frames import with_columns, project, summarize
from griya.sources.scratch import store

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
# Templates are broadcast, so their total length is limited.
MAX_TEMPLATE_CHARS = 5_000_000

# A template of scale s has more than s / 2 and at most s shingles. Windows have size 3 s / 2 and
# stride s / 2, so one of them contains the whole notice, which covers over a third of it.
_STRIDES_PER_WINDOW = 3
_WORD_PATTERN = literal(r"[\p{L}\p{N}]+")


def compute_band_count(min_containment: float, collision_probability: float) -> int:
    """Return the minimum number of LSH bands for the weakest valid match to reach ``collision_probability``."""
    min_similarity = min_containment / (_STRIDES_PER_WINDOW + 1 - min_containment)
    return math.ceil(
        math.log1p(-collision_probability)
        / math.log1p(-(min_similarity**ROWS_PER_BAND))
    )


def find_notices(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    collision_probability: float = 0.999,
) -> DataFrame:
    """Find spans where a window contains at least ``min_containment`` of a template's distinct shingles.

    Returns ``doc_id``, ``license``, ``category``, ``containment``, the ``matched`` shingle count, and the
    zero-based word offsets ``start`` and ``end`` (exclusive). Words are lowercased runs of letters and
    digits. A text or template that is null or has fewer than three words matches nothing. Duplicate rows
    count once, and rows without an id are dropped.
    """
    if not (0 < min_containment <= 1 and 0 < collision_probability < 1):
        raise ValueError(
            "min_containment must lie in (0, 1], and collision_chance in (0, 1)."
        )
    if sum(len(template.text or "") for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates exceed {MAX_TEMPLATE_CHARS} characters; scan for them in several calls."
        )
    n_bands = compute_band_count(min_containment, collision_probability)
    threshold = literal(float(min_containment))
    catalog = store(_build_template_catalog(docs, templates))
    index = summarize(
        _explode_lsh_bands(catalog, "wanted", n_bands),
        ["band"],
        templates="collect_set(template)",
    )

    collisions = _explode_lsh_bands(
        _find_candidate_windows(docs, catalog, threshold), "held.shingle", n_bands
    ).join(F.broadcast(index), "band")
    candidates = project(
        collisions, "doc_id", "scale", "window", "held", template="explode(templates)"
    ).distinct()
    overlaps = with_columns(
        candidates.join(F.broadcast(catalog.drop("scale")), "template"),
        matched="size(array_intersect(wanted, held.shingle))",
        places="filter(held, one -> array_contains(wanted, one.shingle)).place",
    )
    verified = with_columns(overlaps, containment="matched / size(wanted)").filter(
        f"containment >= {threshold}"
    )
    return project(
        verified,
        *("doc_id", "license", "category", "containment", "matched"),
        start="array_min(places)",
        end=f"array_max(places) + {SHINGLE_WORDS}",
    ).distinct()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    collision_probability: float = 0.999,
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses``, the most restrictive ``category`` and ``notices`` per row with an id.

    Licenses often share wording, so a ``find_notices`` match is suppressed by an overlapping match with
    higher containment, or equal containment and more matched shingles; ties are all kept. Matches covered
    by ``FRAGMENTS`` are suppressed by a nearby license grant, e.g. "All rights reserved" in a copyright
    line. Documents without a notice get empty arrays and a null category.
    """
    matches = find_notices(docs, templates, min_containment, collision_probability)
    per_word = with_columns(
        matches,
        word="explode(sequence(start, end - 1))",
        merit="struct(containment, matched)",
    )
    with_best_score = with_columns(
        per_word.repartition("doc_id"),
        best="max(merit) OVER (PARTITION BY doc_id, word)",
    )
    best_matches = summarize(
        with_best_score, matches.columns, stands="bool_and(merit = best)"
    ).filter("stands")
    per_doc = summarize(
        with_columns(
            best_matches, is_fragment=any_of(map(_is_fragment, FRAGMENTS))
        ).filter("is_fragment IS NOT TRUE"),
        ["doc_id"],
        licenses="sort_array(collect_set(license))",
        category=f"max(struct(array_position({array(map(literal, CATEGORIES))}, category), category)).category",
        notices="sort_array(collect_set(struct(start, end, license, containment)))",
    )
    return project(
        select_docs_with_id(docs).join(per_doc, "doc_id", "left"),
        "doc_id",
        licenses="coalesce(licenses, array())",
        category="category",
        notices="coalesce(notices, array())",
    )


def _is_fragment(fragment: Fragment) -> str:
    license_literal = literal(fragment.license)
    is_parent = (
        f"license = {literal(fragment.of)}"
        if fragment.of
        else f"license <> {license_literal}"
    )
    next_start = f"min(if({is_parent}, start, NULL)) OVER (PARTITION BY doc_id ORDER BY start DESC)"
    prev_end = (
        f"max(if({is_parent}, end, NULL)) OVER (PARTITION BY doc_id ORDER BY start)"
    )
    return f"license = {license_literal} AND least({next_start} - end, start - {prev_end}) <= {fragment.within}"


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, an array of shingle hashes in text order."""
    tokens = with_columns(
        df, words=f"regexp_extract_all(lower(text), {_WORD_PATTERN}, 0)"
    ).drop("text")
    next_words = ", ".join(f"words[i + {offset}]" for offset in range(1, SHINGLE_WORDS))
    start_words = f"slice(words, 1, greatest(0, size(words) - {SHINGLE_WORDS - 1}))"
    return with_columns(
        tokens,
        shingles=f"transform({start_words}, (word, i) -> xxhash64(word, {next_words}))",
    ).drop("words")


def _build_template_catalog(
    docs: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    rows = array(
        f"struct({i}, {', '.join(map(literal, template))})"
        for i, template in enumerate(templates)
    )
    row_type = "struct<template: int, license: string, category: string, text: string>"
    shingled = _with_shingles(
        docs.sparkSession.range(1).selectExpr(
            f"inline(cast({rows} AS array<{row_type}>))"
        )
    )
    non_empty = with_columns(shingled, wanted="array_distinct(shingles)").filter(
        "size(wanted) > 0"
    )
    return with_columns(
        non_empty, scale="shiftleft(1, length(bin(size(shingles) - 1)))"
    ).drop("shingles")


def _find_candidate_windows(
    docs: DataFrame, catalog: DataFrame, threshold: str
) -> DataFrame:
    """Return the windows with enough template shingles (``held``) for a match at their scale."""
    with_min_size = with_columns(
        catalog, fewest="min(size(wanted)) OVER (PARTITION BY scale)"
    )
    vocabulary = project(
        with_min_size, "scale", "fewest", shingle="explode(wanted)"
    ).distinct()
    shingles = _with_shingles(select_docs_with_id(docs)).selectExpr(
        "doc_id", "posexplode_outer(shingles) AS (place, shingle)"
    )
    hits = with_columns(
        shingles.join(F.broadcast(vocabulary), "shingle"),
        stride="place div (scale div 2)",
    )
    windowed = with_columns(
        hits,
        window=f"explode(sequence(greatest(0, stride - {_STRIDES_PER_WINDOW - 1}), stride))",
    )
    windows = summarize(
        windowed,
        ["doc_id", "scale", "window"],
        held="collect_set(struct(place, shingle))",
        fewest="min(fewest)",
    )
    return windows.filter(f"size(held) / fewest >= {threshold}")


def _explode_lsh_bands(df: DataFrame, shingles: str, n_bands: int) -> DataFrame:
    """Return one row per LSH ``band`` of the MinHash signature of the ``shingles`` array."""
    minhashes = ", ".join(
        f"array_min(transform(members, one -> xxhash64(one, b, {i})))"
        for i in range(ROWS_PER_BAND)
    )
    keys = f"transform(array({shingles}), members -> transform(sequence(1, {n_bands}), b -> xxhash64(scale, {minhashes})))"
    return with_columns(df, band=f"explode({keys}[0])")
