"""Detect documents that leak benchmark items, even when the passages are reordered.

A seed is an n-gram of ``min_match`` tokens. Documents and items are joined on their seeds, and each
candidate pair is matched with greedy string tiling. An item has leaked if its coverage meets the threshold.

Full documents are never shuffled. A Bloom filter of the benchmark's seeds first reduces each document
to an excerpt containing only the tokens that a tile could cover. The filter size is capped, so a very
large benchmark causes more false positives and longer excerpts, but does not change the results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from griya.llm.chunks import annotate, select_docs_with_id, build_list_array, map_chunks
from griya.llm.texts import TextBuffer, Tokens, lowercase_code_point, rolling_hashes
from griya.llm.tiling import greedy_string_tiling
from griya.operators.frames import with_columns, join_skewed, project, summarize
from griya.sources.scratch import store

# Minimum and maximum Bloom filter size in 64-bit words (up to 16 MB). Each seed sets three bits in one word.
_FILTER_WORDS = (1 << 16, 1 << 21)
_FILTER_SHIFTS = (40, 46, 52)
# Scripts from this code point up are mostly written without spaces, so each character is a token.
_FIRST_IDEOGRAPH = "⺀"
# Placeholder for tokens omitted from an excerpt.
_GAP_TOKEN = 0
_EXCERPT_KEY = ["doc_id", "variant"]
_LEAK_SCHEMA = (
    "doc_id bigint, item bigint, item_id bigint, coverage double, "
    "tiles array<struct<start: int, end: int, item_token: int, n_tokens: int>>"
)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return one row per document and leaked item, with ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.

    ``benchmark`` needs an integer ``item_id`` column and a ``text`` column. Tokens are lowercased alphanumeric
    runs. A tile is a match of at least ``min_match`` tokens, and ``coverage`` is the fraction of the item's tokens
    covered by tiles. Each tile records its character span in the document and its token offset in the item.

    Null texts and items shorter than ``min_match`` never match. Duplicate rows in either table count once.
    Items with a null id are still reported, but documents with a null id are skipped. Different texts with
    the same id are tiled separately, and the one with the highest coverage is reported for each item.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )
    items = store(_tokenize_items(benchmark, min_match))
    item_seeds = items.selectExpr(
        "item", "size(item_tokens) AS size", "posexplode(seeds) AS (place, seed)"
    )
    excerpts = _extract_excerpts(
        select_docs_with_id(docs), _build_seed_filter(item_seeds), min_match
    )
    excerpts = store(
        with_columns(excerpts, variant="xxhash64(tokens, starts, ends)").dropDuplicates(
            _EXCERPT_KEY
        )
    )
    doc_seeds = project(excerpts, *_EXCERPT_KEY, seed="explode(array_distinct(seeds))")
    probe_seeds = _prune_common_seeds(item_seeds, doc_seeds, min_match, min_coverage)
    candidates = (
        join_skewed(doc_seeds, probe_seeds, ["seed"])
        .select(*_EXCERPT_KEY, "item")
        .distinct()
    )
    pairs = join_skewed(
        join_skewed(candidates, items.drop("seeds"), ["item"]),
        excerpts.drop("seeds"),
        _EXCERPT_KEY,
    )
    leaks = _tile_pairs(pairs, min_match, min_coverage)
    best_matches = summarize(
        leaks, ["doc_id", "item", "item_id"], leak="max(struct(coverage, tiles))"
    )
    return best_matches.select("doc_id", "item_id", "leak.*")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``find_leaks`` match for each row with an id.

    The best match has the highest ``coverage``, with ties broken by the smallest ``item_id``. Clean documents
    have a coverage of 0 and null ``item_id`` and ``tiles``.
    """
    leaks = summarize(
        find_leaks(docs, benchmark, min_match, min_coverage),
        ["doc_id"],
        n_items="count(*)",
        best="min(struct(-coverage, item_id, coverage, tiles))",
    )
    return project(
        select_docs_with_id(docs).join(leaks, "doc_id", "left"),
        "doc_id",
        contaminated="n_items IS NOT NULL",
        n_items="coalesce(n_items, 0)",
        coverage="coalesce(best.coverage, 0)",
        item_id="best.item_id",
        tiles="best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the documents reported by ``find_leaks``, preserving all columns."""
    contaminated_ids = store(
        find_leaks(docs, benchmark, min_match, min_coverage).select("doc_id")
    )
    return docs.join(contaminated_ids, "doc_id", "left_anti")


def _tokenize(
    texts: TextBuffer, min_match: int
) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens, token hashes, seed start positions and seed hashes."""
    tokens = texts.tokens(
        texts.map(str.isalnum),
        texts.map(lambda char: char >= _FIRST_IDEOGRAPH and char.isalnum()),
    )
    hashes = tokens.hashes(texts.map(lowercase_code_point, np.int64))
    starts = tokens.sequence_starts(min_match)
    return tokens, hashes, starts, rolling_hashes(hashes, min_match)[starts]


def _tokenize_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize(texts: TextBuffer) -> list:
        tokens, hashes, starts, seeds = _tokenize(texts, min_match)
        return [
            build_list_array(hashes, tokens.bounds),
            build_list_array(seeds, np.searchsorted(starts, tokens.bounds)),
        ]

    items = project(
        benchmark, "text", item_id="bigint(item_id)", item="xxhash64(item_id, text)"
    ).distinct()
    return annotate(
        items,
        tokenize,
        "item_tokens array<bigint>, seeds array<bigint>",
        keep=["item", "item_id"],
    )


def _build_seed_filter(item_seeds: DataFrame) -> np.ndarray:
    bloom_filter = np.zeros(
        np.clip(1 << item_seeds.count().bit_length(), *_FILTER_WORDS), np.int64
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    nonzero_words = summarize(
        with_columns(item_seeds, word=f"seed & {len(bloom_filter) - 1}"),
        ["word"],
        bits=f"bit_or({bitmask})",
    ).toArrow()
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _extract_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """For each document with a Bloom filter hit, return the matching seeds, their tokens and character offsets."""

    def extract_from_chunk(chunk: pa.RecordBatch) -> list:
        texts = TextBuffer.of(chunk)
        tokens, hashes, starts, seeds = _tokenize(texts, min_match)
        bitmasks = np.bitwise_or.reduce(
            [1 << (seeds >> shift & 63) for shift in _FILTER_SHIFTS]
        )
        in_filter = bloom_filter[seeds & len(bloom_filter) - 1] & bitmasks == bitmasks
        is_covered = np.zeros(len(hashes), bool)
        is_covered[starts[in_filter, None] + np.arange(min_match)] = True
        token_idx = np.flatnonzero(is_covered | np.roll(is_covered, 1))
        doc_starts = texts.bounds[tokens.text_no[token_idx]]
        offsets = np.searchsorted(token_idx, tokens.bounds)
        return [
            chunk["doc_id"],
            build_list_array(
                seeds[in_filter], np.searchsorted(starts[in_filter], tokens.bounds)
            ),
            build_list_array(
                np.where(is_covered[token_idx], hashes[token_idx], _GAP_TOKEN), offsets
            ),
            build_list_array(
                (tokens.starts[token_idx] - doc_starts).astype(np.int32), offsets
            ),
            build_list_array(
                (tokens.ends[token_idx] - doc_starts).astype(np.int32), offsets
            ),
        ]

    schema = "doc_id bigint, seeds array<bigint>, tokens array<bigint>, starts array<int>, ends array<int>"
    return map_chunks(docs, extract_from_chunk, schema).where("size(seeds) > 0")


def _prune_common_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Drop each item's seeds with the highest document frequency, as long as they cannot reach ``min_coverage`` alone.

    Every leak must contain one of the remaining seeds, so none are missed, and boilerplate phrases
    no longer cause a many-to-many join explosion between items and documents.
    """
    with_doc_freq = join_skewed(
        item_seeds, summarize(doc_seeds, ["seed"], holders="count(*)"), ["seed"]
    )
    ranked = with_columns(
        with_doc_freq,
        rank="row_number() OVER (PARTITION BY item ORDER BY holders DESC, place)",
    )
    seed_tokens = with_columns(
        ranked, token=f"explode(sequence(place, place + {min_match - 1}))"
    )
    flagged = with_columns(
        seed_tokens, is_new="rank = min(rank) OVER (PARTITION BY item, token)"
    )
    cumulative_coverage = with_columns(
        flagged, covered="count_if(is_new) OVER (PARTITION BY item ORDER BY rank)"
    )
    return (
        cumulative_coverage.where(f"covered / size >= {min_coverage!r}D")
        .select("item", "seed")
        .distinct()
    )


def _tile_pairs(pairs: DataFrame, min_match: int, min_coverage: float) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_LEAK_SCHEMA))

    def iter_leaks(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_idx in range(batch.num_rows):
            [pair] = batch.slice(row_idx, 1).to_pylist()
            tiles = greedy_string_tiling(pair["item_tokens"], pair["tokens"], min_match)
            coverage = sum(tile.length for tile in tiles) / len(pair["item_tokens"])
            if coverage >= min_coverage:
                spans = sorted(
                    (
                        pair["starts"][doc_pos],
                        pair["ends"][doc_pos + length - 1],
                        item_pos,
                        length,
                    )
                    for item_pos, doc_pos, length in tiles
                )
                ids = {name: pair[name] for name in ("doc_id", "item", "item_id")}
                yield {**ids, "coverage": coverage, "tiles": spans}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(list(iter_leaks(batch)), schema)

    return pairs.mapInArrow(process_partition, _LEAK_SCHEMA)
