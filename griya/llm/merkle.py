"""A Merkle manifest of a table: a single root digest and an inclusion proof for each row.

Rows are hashed into leaves. The leaves of each shard, ordered by id, form a tree with a subroot,
and the subroots form a top-level tree with the root. The manifest stores the trees as a
content-addressed graph: each record maps a digest to its children and holds no position.

Proofs are built top-down. The digits of a leaf's rank select the child to follow at each node, the
siblings are collected, and the resulting path is reversed. Records are grouped into packs of several
levels, so one join traverses all of those levels. Requests that share a rank prefix are deduplicated,
so the root is looked up once rather than once per leaf. Only built-in Spark functions are used.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from griya.functions.sql import array, let, literal, quote_identifier, struct
from griya.operators.frames import (
    with_columns,
    join_skewed,
    project,
    create_small_df,
    union_by_name,
    summarize,
)
from griya.operators.ranking import balanced_block_rows, number_rows
from griya.sources.scratch import store
from griya.sources.store import TableStore

# Each pack has the minimum number of levels needed to span this many nodes.
PACK_WIDTH = 64

_TABLES = ("settings", "leaves", "shards", "shard_packs", "top", "top_packs")
_PROOF_TYPE = "array<struct<earlier: array<string>, later: array<string>>>"
_RECORDS_TYPE = "array<struct<digest: string, children: array<string>>>"


def leaf_digest(fields: Sequence[str]) -> str:
    """Return a SQL expression for the SHA-256 of the fields, each encoded as '<byte length>:<text>', or '-' if null."""
    string_exprs = (f"string({quote_identifier(name)})" for name in fields)
    length_prefixed = (
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    )
    return f"sha2(concat({', '.join(length_prefixed)}), 256)"


def root_from_proof(leaf: str, proof: str) -> str:
    """Return a SQL expression that recomputes the root from only a leaf and its proof."""
    return f"aggregate({proof}, {leaf}, (below, step) -> sha2(concat_ws('', step.earlier, below, step.later), 256))"


def proof_siblings(proof: str) -> str:
    """Return a SQL expression for a proof's sibling digests, ordered bottom-up and left to right."""
    return f"flatten(transform({proof}, step -> concat(step.earlier, step.later)))"


def _tree_height(leaf_count: int, fan_out: int) -> int:
    return next(height for height in count() if fan_out**height >= leaf_count)


@dataclass(frozen=True)
class _Trees:
    """One tree per ``shard``. ``tops`` holds each root's ``digest`` and ``height``; ``packs`` holds the node records."""

    tops: DataFrame
    packs: DataFrame
    fan_out: int
    pack_levels: int
    tiers: int

    @classmethod
    def over(
        cls, nodes: DataFrame, node_count: int, fan_out: int, pack_width: int
    ) -> "_Trees":
        """Build trees from ``nodes`` (``shard``, ``rank`` within the shard, ``digest``), with one shuffle per tier."""
        levels = _tree_height(pack_width, fan_out)
        nodes, tiers = with_columns(nodes, height="0"), []
        for _ in range(max(1, _tree_height(node_count, fan_out**levels))):
            grouped = summarize(
                with_columns(nodes, run=f"rank div {fan_out**levels}"),
                ["shard", "run"],
                digests="sort_array(collect_list(struct(rank, digest))).digest",
                height="max(height)",
            )
            packed = project(
                grouped, "shard", rank="run", pack=_build_pack_expr(fan_out, levels)
            )
            nodes = store(
                project(
                    packed,
                    "shard",
                    "rank",
                    "pack.height",
                    "pack.records",
                    digest="pack.level[0]",
                )
            )
            tiers.append(nodes.filter("size(records) > 0").select("digest", "records"))
        return cls(
            nodes.select("shard", "digest", "height"),
            union_by_name(tiers),
            fan_out,
            levels,
            len(tiers),
        )

    def descend(self, roots: DataFrame, requests: DataFrame) -> DataFrame:
        """Return each ``request`` with the ``digest`` at its ``shard`` and ``rank``, its root (``top``) and ``path``.

        ``roots`` holds each shard's ``digest``, ``height`` and the ``path`` leading to it. Requests
        for an unknown shard get nulls.
        """
        width = self.fan_out**self.pack_levels
        packs = summarize(
            self.packs, ["digest"], children="map_from_entries(first(records))"
        )
        frontier = project(
            roots, "shard", "digest", "height", "path", top="digest", rank="0L"
        )
        for tier in reversed(range(self.tiers)):
            targets = (
                project(requests, "shard", rank=f"rank div {width**tier}").distinct()
                if tier
                else requests
            )
            parents = join_skewed(
                frontier.withColumnRenamed("rank", "above"), packs, ["digest"], "left"
            )
            joined = join_skewed(
                with_columns(targets, above=f"rank div {width}"),
                parents,
                ["shard", "above"],
                "left",
            )
            traversed = project(
                joined, *targets.columns, "height", "top", at=self._walk(tier)
            )
            frontier = traversed.selectExpr("* EXCEPT (at)", "at.*")
        return frontier

    def _walk(self, tier: int) -> str:
        """Return a SQL expression for the digest and extended path after following ``rank``'s digits through a pack."""
        levels = array(
            struct(
                level=str(tier * self.pack_levels + level),
                stride=f"{self.fan_out**level}L",
            )
            for level in reversed(range(self.pack_levels))
        )
        index = f"int(rank div stair.stride % {self.fan_out})"
        siblings = struct(
            earlier=f"slice(run, 1, {index})",
            later=f"slice(run, {index} + 2, {self.fan_out})",
        )
        child = let(
            "run",
            "children[at.digest]",
            struct(digest=f"run[{index}]", path=f"at.path || array({siblings})"),
        )
        return f"aggregate({levels}, struct(digest, path), (at, stair) -> if(stair.level < height, {child}, at))"


def _build_pack_expr(fan_out: int, levels: int) -> str:
    """Return a SQL expression for the pack over ``digests``. Only a tree's first run may stop early, at one node."""
    starts = f"sequence(1, size(pack.level), {fan_out})"
    record = struct(digest="sha2(array_join(children, ''), 256)", children="children")
    parents = f"transform(transform({starts}, start -> slice(pack.level, start, {fan_out})), children -> {record})"
    next_state = struct(
        level="made.digest",
        height="pack.height + 1",
        records="array_union(made, pack.records)",
    )
    step = (
        f"if(size(pack.level) > 1 OR run > 0, {let('made', parents, next_state)}, pack)"
    )
    initial_state = f"cast(struct(digests, height, array()) AS struct<level: array<string>, height: int, records: {_RECORDS_TYPE}>)"
    return f"aggregate(sequence(1, {levels}), {initial_state}, (pack, turn) -> {step})"


@dataclass(frozen=True)
class Manifest:
    """The materialized result of ``build_manifest``. ``leaves`` holds each row's ``id``, ``leaf``, ``shard`` and ``rank``."""

    fields: tuple[str, ...]
    id_column: str
    root: str | None
    leaves: DataFrame
    _shards: DataFrame
    _lower: _Trees
    _upper: _Trees

    @property
    def records(self) -> DataFrame:
        """The ``digest`` and ``children`` of every internal node. Identical subtrees are deduplicated."""
        return (
            union_by_name([self._upper.packs, self._lower.packs])
            .selectExpr("inline(records)")
            .distinct()
        )

    def save(self, path: str) -> None:
        """Publish the manifest atomically so that it persists beyond the Spark application."""
        spark = self.leaves.sparkSession
        lower = self._lower
        upper = self._upper
        tree_params = [
            (trees.fan_out, trees.pack_levels, trees.tiers) for trees in (lower, upper)
        ]
        settings = [
            {"json": json.dumps([self.fields, self.id_column, self.root, *tree_params])}
        ]
        tables = (
            create_small_df(spark, settings, "json string"),
            self.leaves,
            self._shards,
        )
        TableStore(spark, path).publish(
            dict(zip(_TABLES, (*tables, lower.packs, upper.tops, upper.packs)))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the latest manifest saved to ``path``. The source table is not required."""
        settings, leaves, shards, shard_packs, top, top_packs = TableStore(
            spark, path
        ).read_together(*_TABLES)
        fields, id_column, root, lower_params, upper_params = json.loads(
            settings.first().json
        )
        trees = _Trees(shards, shard_packs, *lower_params), _Trees(
            top, top_packs, *upper_params
        )
        return cls(tuple(fields), id_column, root, leaves, shards, *trees)

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add ``leaf``, ``subroot``, ``root`` and ``proof`` to rows that reference ``leaves`` by ``shard`` and ``rank``.

        A proof has one step per level, from the leaf up, holding the left (``earlier``) and right
        (``later``) siblings. Only packs on the paths to the requested leaves are traversed.
        """
        root_node = with_columns(
            self._upper.tops, path=f"cast(array() AS {_PROOF_TYPE})"
        )
        subroot_requests = project(
            self._shards, request="struct(shard, height)", shard="''", rank="position"
        )
        subroots = self._upper.descend(root_node, subroot_requests).select(
            "request.*", "digest", "path"
        )
        leaf_requests = requests.drop("leaf", "subroot", "root", "proof")
        return project(
            self._lower.descend(
                subroots, project(leaf_requests, "shard", "rank", request="struct(*)")
            ),
            "request.*",
            leaf="digest",
            subroot="top",
            root=f"string({literal(self.root)})",
            proof="reverse(path)",
        )

    def verify(self, received: DataFrame) -> DataFrame:
        """Verify each row of another copy of the table against the manifest.

        Returns each row's id, its ``received_leaf``, the columns added by ``prove``, the ``folded_root``
        recomputed from the received leaf and the recorded proof, and whether it matches the root (``verified``).
        If several leaves share the row's id, the first with a matching digest is used, falling back to the first.
        A row whose id is not in the manifest has no proof and fails verification.
        """
        recorded = with_columns(self.leaves, key="struct(id)", received_leaf="leaf")
        first_position = "min(struct(shard, rank))"
        df = project(
            received,
            key=struct(id=quote_identifier(self.id_column)),
            received_leaf=leaf_digest(self.fields),
        )
        for column, join_keys in {
            "equal": ["key", "received_leaf"],
            "namesake": ["key"],
        }.items():
            df = join_skewed(
                df,
                summarize(recorded, join_keys, **{column: first_position}),
                join_keys,
                "left",
            )
        requests = store(
            project(df, "key.id", "received_leaf", place="coalesce(equal, namesake)")
        )
        proofs = self.prove(requests.select("id", "received_leaf", "place.*")).drop(
            "shard", "rank"
        )
        recomputed = with_columns(
            proofs, folded_root=root_from_proof("received_leaf", "proof")
        )
        return with_columns(
            recomputed, verified="(folded_root = root) IS TRUE"
        ).withColumnRenamed("id", self.id_column)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    shard_by: str,
    id_column: str = "doc_id",
    fan_out: int = 2,
    *,
    pack_width: int = PACK_WIDTH,
) -> Manifest:
    """Build a manifest over the ``fields`` of ``df``. The input is read once, and only digests are shuffled.

    Each value of ``shard_by`` defines a shard of any size, with leaves sorted ascending by the integer or
    string ``id_column``. Each group of ``fan_out`` consecutive nodes, including a final partial group, is
    replaced by the SHA-256 of its hex digests until one node remains. Subroots are sorted bytewise by shard
    and combined into the root in the same way. ``pack_width`` only affects performance.

    Null shards and ids sort first, and null fields hash differently from empty ones. Every row is a leaf,
    including duplicates, and ties on id are broken by digest. A shard's only leaf is also its subroot.
    Strings are hashed in full, other columns are not read, and an empty table has no root.
    """
    if min(fan_out, pack_width) < 2:
        raise ValueError("fan_out and pack_width must be at least 2.")
    shard_key = f"coalesce(concat('=', string({quote_identifier(shard_by)})), '')"
    hashed = store(
        project(
            df,
            id=quote_identifier(id_column),
            leaf=leaf_digest(fields),
            shard=shard_key,
            copy="monotonically_increasing_id()",
        )
    )
    order = [
        "id IS NOT NULL",
        f"coalesce(id, cast(0 AS {dict(hashed.dtypes)['id']}))",
        "leaf",
        "copy",
    ]
    leaves, leaf_count = _rank_within_groups(hashed, "rank", order, ["shard"])
    lower = _Trees.over(
        project(leaves, "shard", "rank", digest="leaf"), leaf_count, fan_out, pack_width
    )
    shards, shard_count = _rank_within_groups(lower.tops, "position", ["shard"], [])
    upper = _Trees.over(
        project(shards, "digest", shard="''", rank="position"),
        shard_count,
        fan_out,
        pack_width,
    )
    root = upper.tops.first().digest if leaf_count else None
    return Manifest(
        tuple(fields), id_column, root, leaves.drop("copy"), shards, lower, upper
    )


def _rank_within_groups(
    df: DataFrame, rank_column: str, order: Sequence[str], partition_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return ``df`` materialized with a zero-based rank within each group, and its total row count."""
    row_count = df.count()
    numbered = number_rows(
        df,
        rank_column,
        order,
        partition_by,
        row_count=row_count,
        block_rows=balanced_block_rows(df, row_count),
    )
    return (
        store(with_columns(numbered, **{rank_column: f"{rank_column} - 1"})),
        row_count,
    )
