"""Mix a corpus's sources to target weights using systematic sampling.

Within each source, the documents' expected copy counts are accumulated in a fixed order and shifted
by one random offset. A document is sampled once for each integer that the running total crosses at
its row, so it gets its expected count rounded up or down. Documents are ordered by size, so rounding
errors cancel and a source misses its target by at most the size of its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from griya.functions.sql import array, literal, quote_identifier
from griya.llm.chunks import deduplicate_by_id
from griya.operators.frames import with_columns, join_skewed, project, summarize
from griya.operators.ranking import number_rows, running_total
from griya.sources.scratch import store

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
# Fixed-point scale for expected copy counts, so that sums are exact regardless of partitioning.
_UNIT = 1 << 24
# Non-null source key that sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('0', source), '1')"
_BLOCK_ROWS = 200


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and word count (``size``) for rows with a non-null id, materialized for reuse."""
    sizes = project(
        docs,
        "doc_id",
        source="string(source)",
        size=f"bigint(coalesce(regexp_count(text, {_WORD_PATTERN}), 0))",
    )
    return store(sizes.filter("doc_id IS NOT NULL"))


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with null last."""
    sources = store(project(sizes, "source", source_key=_SOURCE_KEY).distinct())
    weights = array(literal(float(weight)) for weight in weight_cycle)
    numbered = number_rows(sources, "number", ["source_key"])
    return project(
        numbered, "source", weight=f"{weights}[int((number - 1) % {len(weight_cycle)})]"
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, ``copies`` and sampled words (``taken``) to ``measure``'s output.

    A budget of ``share`` times the corpus word count is allocated by ``weights``, a table of ``source`` and
    ``weight``. Each target is capped at ``max_repeats`` times its source's size, and the excess is
    redistributed by weight. The plan is deterministic for a given input and ``seed``, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight and documents without words
    are not sampled. Ties on size are broken by a hash of the id, and duplicate rows are counted
    separately.
    """
    if share < 0 or max_repeats <= 0:
        raise ValueError(
            "share must not be negative, and max_repeats must be positive."
        )
    keyed = with_columns(sizes, source_key=_SOURCE_KEY)
    expected = with_columns(
        join_skewed(
            keyed, _allocate_targets(keyed, weights, share, max_repeats), ["source_key"]
        ),
        expected=f"if(size > 0, bigint(round(target / source_size * {_UNIT})), 0)",
    )
    order = ["size", f"xxhash64({seed}, doc_id)"]
    cumulative = running_total(
        store(expected),
        "reached",
        "expected",
        order,
        ["source_key"],
        block_rows=_BLOCK_ROWS,
    )
    shifted = with_columns(
        cumulative, reached=f"reached + pmod(xxhash64({seed}, source_key), {_UNIT})"
    )
    with_copies = with_columns(
        shifted, copies=f"reached div {_UNIT} - (reached - expected) div {_UNIT}"
    )
    return project(
        with_copies,
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        taken="copies * size",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, keeping all columns and adding a one-based ``copy_no``.

    An existing ``copy_no`` column is replaced. For duplicate ids, copy counts are summed and the longest text is used.
    """
    copy_counts = summarize(
        plan.filter("copies > 0"), ["doc_id"], copy_no="sum(copies)"
    )
    docs = docs.drop("copy_no")
    sampled = deduplicate_by_id(docs.join(copy_counts, "doc_id"))
    return project(
        sampled,
        *map(quote_identifier, docs.columns),
        copy_no="explode(sequence(1, int(copy_no)))",
    )


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    totals = summarize(sizes, ["source_key"], source_size="sum(size)")
    source_weights = summarize(
        with_columns(weights, source_key=_SOURCE_KEY),
        ["source_key"],
        weight="double(max(weight))",
    )
    cap = f"source_size * {literal(float(max_repeats))}"
    sources = store(
        with_columns(
            totals.join(source_weights, "source_key", "left"),
            weight="greatest(weight, 0D)",
            most=cap,
        )
    )
    level = 0.0
    while True:
        is_capped = f"weight * {literal(level)} > most"
        remaining_budget = f"sum(source_size) * {literal(float(share))} - sum(if({is_capped}, most, 0))"
        next_level = (
            summarize(
                sources,
                [],
                level=f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))",
            )
            .first()
            .level
        )
        if next_level is None or next_level <= level:
            return project(
                sources,
                "source_key",
                "source_size",
                target=f"least(most, weight * {literal(level)})",
            )
        level = next_level
