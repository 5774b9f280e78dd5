"""URL allow/block filtering, using only built-in Spark functions.

A curated list of host and path rules takes precedence. The remaining URLs are classified by association rules:
FP-growth mines labelled URLs for token sets associated with a verdict, these are extended while more tokens
can raise their confidence, and an inverted index from tokens to rules finds the matches for each URL.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from griya.functions.sql import array, literal, quote_identifier
from griya.operators.frames import with_columns, join_skewed, project, summarize
from griya.sources.scratch import store

ALLOW, BLOCK = "allow", "block"

# Hostname keywords for commonly blocked site categories.
CATEGORY_WORDS = (
    *("casino", "poker", "bet", "bets", "betting", "slots"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "cialis"),
    *("ads", "adserver", "spam", "malware", "phishing", "warez"),
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS = literal(r"://([^/?#]*)([^?#]*)([^#]*)")
_TOKEN = literal(r"[\p{L}\p{N}]+")
_VERDICTS = array(map(literal, (ALLOW, BLOCK)))
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "mined_rule", "confidence")
_GROUP_ITEMS = 3
# FP-growth finds premises of up to this many items; longer ones are built by extending them.
_SEED_ITEMS = 3
_MIN_SUPPORT_URLS = 2


def create_rule_list(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rule list DataFrame from ``(verdict, host, path)`` tuples."""
    rows = array(f"struct({', '.join(map(literal, rule))})" for rule in rules)
    row_type = "struct<verdict: string, host: string, path: string>"
    return spark.range(1).selectExpr(f"inline(cast({rows} AS array<{row_type}>))")


def apply_rule_list(pages: DataFrame, rule_list: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its ``host``, ``path``, ``tokens``, and matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    continues up to ``?`` or ``#``. A null URL is treated as empty, and without ``://`` both parts are empty.

    ``rule_list`` has ``verdict``, ``host`` and ``path``, and may be of any size. A rule matches its host and
    all subdomains by path prefix. The longest rule wins, with ties going to ``block``. Rules containing a null
    are ignored. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    urls = _parse_urls(project(pages, url="coalesce(string(url), '')").distinct())
    rules = (
        project(rule_list, "verdict", domain=_ascii_lower("host"), prefix="path")
        .dropna()
        .distinct()
    )
    depth = (
        summarize(rules, [], depth=r"max(size(split(domain, '\\.')))").first().depth
        or 1
    )
    domains = f"array_distinct(transform(sequence(1, {depth}), labels -> substring_index(host, '.', -labels)))"
    host_matches = join_skewed(
        project(urls, "url", "path", domain=f"explode({domains})"), rules, ["domain"]
    )
    matches = with_columns(
        host_matches.filter("startswith(path, prefix)"), rule="concat(domain, prefix)"
    )
    best_matches = summarize(
        matches, ["url"], best="max(struct(length(rule), verdict, rule))"
    )
    return project(
        urls.join(best_matches, "url", "left"),
        *urls.columns,
        rule="best.rule",
        verdict="best.verdict",
    )


def label_by_policy(
    pages: DataFrame,
    rule_list: DataFrame,
    blocked_words: Sequence[str] = CATEGORY_WORDS,
) -> DataFrame:
    """Assign a weak label to every distinct ``url``, for training when no manual labels exist.

    The ``verdict`` is ``block`` if a host token is in ``blocked_words``, else the rule list's verdict, else ``allow``.
    ``rule`` is the matching rule from ``rule_list``, or null.
    """
    blocked_tokens = f"cast({array(literal(f'host:{word}') for word in blocked_words)} AS array<string>)"
    verdict = f"if(arrays_overlap(tokens, {blocked_tokens}), '{BLOCK}', coalesce(verdict, '{ALLOW}'))"
    return project(
        apply_rule_list(pages, rule_list), "url", verdict=verdict, rule="rule"
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    *,
    max_rule_tokens: int | None = None,
) -> DataFrame:
    """Mine association rules from the ``url`` and ``verdict`` columns of ``labelled``.

    Each rule has ``tokens`` (rarest first), ``verdict``, ``support`` and ``confidence``. It must meet both
    thresholds and be supported by at least two URLs, and is pruned if a subset of its tokens is at least as
    confident. The search is exhaustive, and the metrics count all tokens of all URLs. Duplicate rows count
    once, and unknown or null verdicts are ignored. Rule length is unbounded unless ``max_rule_tokens`` is set.

    Tokens that occur in exactly the same URLs are mined as one item, since no rule needs two of them.
    """
    max_size = math.inf if max_rule_tokens is None else max_rule_tokens
    if not 0 < min_support <= 1 or max_size < 1:
        raise ValueError(
            "min_support must lie in (0, 1], and max_rule_tokens be positive."
        )
    examples = _prepare_examples(labelled)
    total = examples.count()
    if total < _MIN_SUPPORT_URLS:
        return project(
            examples.limit(0), "tokens", "verdict", support="0D", confidence="0D"
        )
    return _mine_pruned_rules(
        examples,
        "true",
        max(_MIN_SUPPORT_URLS, min_support * total),
        total,
        min_confidence,
        max_size,
    )


def cover_rare_categories(
    mined_rules: DataFrame,
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Extend ``mined_rules`` with blocking rules for categories too rare to reach the global support threshold.

    Uses sequential covering: blocked URLs that match no blocking rule are mined again, with ``min_support``
    relative to those URLs only, until a pass finds no rule. Every allowed URL still counts against a rule,
    and a rule still needs two URLs. The metrics of an added rule exclude the blocked URLs covered by
    earlier rules, so they are lower bounds. ``labelled`` is interpreted as in ``mine_rules``.
    """
    examples = _prepare_examples(labelled)
    total = examples.count()
    allowed, uncovered = (
        examples.filter(f"verdict = '{verdict}'") for verdict in (ALLOW, BLOCK)
    )
    new_rules = mined_rules
    while True:
        uncovered = store(
            uncovered.join(
                _match_blocking_rules(new_rules, uncovered).select("url"),
                "url",
                "left_anti",
            )
        )
        if (n_uncovered := uncovered.count()) < _MIN_SUPPORT_URLS:
            return mined_rules
        min_count = max(_MIN_SUPPORT_URLS, min_support * n_uncovered)
        new_rules = _mine_pruned_rules(
            allowed.unionByName(uncovered),
            f"verdict = '{BLOCK}'",
            min_count,
            total,
            min_confidence,
            math.inf,
        )
        if new_rules.isEmpty():
            return mined_rules
        mined_rules = mined_rules.unionByName(new_rules)


def specialize_blocking_rules(mined_rules: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return ``mined_rules`` with each blocking rule extended by the tokens common to all its blocked examples.

    A word that only ever co-occurs with a predictive one, such as "free" in "free-bets", then blocks nothing by
    itself. A rule still matches the same blocked examples, so its support is unchanged and its confidence cannot drop.
    """
    examples = _parse_urls(
        project(
            labelled.filter(f"verdict = '{BLOCK}'"), url="coalesce(string(url), '')"
        ).distinct()
    )
    cooccurrences = with_columns(
        _match_blocking_rules(mined_rules, examples), token="explode(held)"
    )
    token_counts = summarize(
        cooccurrences, [*mined_rules.columns, "token"], n="count(*)"
    )
    common_tokens = with_columns(
        token_counts, place="rank() OVER (PARTITION BY tokens ORDER BY n DESC)"
    ).filter("place = 1")
    closures = summarize(
        common_tokens,
        mined_rules.columns,
        closure="array_union(tokens, sort_array(collect_list(token)))",
    )
    specialized = with_columns(closures, tokens="closure").drop("closure")
    return store(mined_rules.filter(f"verdict <> '{BLOCK}'").unionByName(specialized))


def filter_urls(
    pages: DataFrame,
    rule_list: DataFrame,
    mined_rules: DataFrame,
    keep: Sequence[str] = ("page_id",),
    default: str = ALLOW,
) -> DataFrame:
    """Return each row's ``keep`` columns, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    The verdict comes from ``apply_rule_list``, else from the best mined rule whose tokens are all in the URL,
    else ``default``. Mined rules rank by confidence, then ``block`` over ``allow``, then support, and are
    reported only when they decide the verdict. An output column replaces a ``keep`` column of the same name.
    """
    urls = store(apply_rule_list(pages, rule_list))
    rule_index = project(
        mined_rules,
        token="tokens[0]",
        candidate="struct(confidence, verdict, support, tokens)",
    )
    unmatched = project(
        urls.filter("rule IS NULL"), "url", "tokens", token="explode(tokens)"
    )
    postings = join_skewed(unmatched, rule_index, ["token"])
    matches = postings.filter("size(array_except(candidate.tokens, tokens)) = 0")
    classified = with_columns(
        urls.join(summarize(matches, ["url"], best="max(candidate)"), "url", "left"),
        verdict=f"coalesce(verdict, best.verdict, {literal(default)})",
        mined_rule="array_join(best.tokens, ' & ')",
        confidence="best.confidence",
    )
    passthrough_cols = [
        F.col(quote_identifier(name))
        for name in keep
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    rows = pages.select(
        F.struct(*passthrough_cols).alias("row"),
        F.expr("coalesce(string(url), '') AS url"),
    )
    return join_skewed(
        rows, classified.select("url", *_OUTPUT_COLUMNS), ["url"]
    ).select("row.*", *_OUTPUT_COLUMNS)


def _prepare_examples(labelled: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``url`` and valid ``verdict``, with their ``tokens``."""
    valid = labelled.filter(f"array_contains({_VERDICTS}, verdict)")
    examples = project(valid, "verdict", url="coalesce(string(url), '')")
    return store(_parse_urls(examples.distinct()).select("url", "verdict", "tokens"))


def _match_blocking_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Join each blocking rule to every ``url`` it matches. The URL's tokens are in the ``held`` column."""
    blocking_rules = with_columns(
        rules.filter(f"verdict = '{BLOCK}'"), token="tokens[0]"
    )
    postings = join_skewed(
        project(urls, "url", held="tokens", token="explode(tokens)"),
        blocking_rules,
        ["token"],
    )
    return postings.filter("size(array_except(tokens, held)) = 0")


def _mine_pruned_rules(
    examples: DataFrame,
    verdict_filter: str,
    min_count: float,
    total: int,
    min_confidence: float,
    max_size: float,
) -> DataFrame:
    """Mine non-redundant rules with at least ``min_count`` supporting examples, for verdicts matching ``verdict_filter``."""
    tokens = project(examples, "url", "verdict", token="explode(tokens)")
    token_counts = summarize(
        tokens,
        ["token"],
        n="count(*)",
        n_sought=f"count_if({verdict_filter})",
        holders="bit_xor(xxhash64(url, verdict))",
    )
    frequent_tokens = store(
        with_columns(
            token_counts.filter(f"n_sought >= {min_count}"),
            item="format_string('%019d/%x', n, holders)",
        )
    )
    url_items = join_skewed(tokens, frequent_tokens, ["token"])
    urls = store(
        summarize(
            url_items, ["url", "verdict"], items="sort_array(collect_set(item))"
        ).drop("url")
    )
    rules = project(
        _search_premises(urls, verdict_filter, min_count, max_size),
        *("premise", "verdict"),
        support=f"agreeing / {total}",
        confidence="agreeing / fitting",
    )
    confident_rules = store(
        rules.filter(f"confidence >= {literal(float(min_confidence))}")
    )
    largest_size = (
        summarize(confident_rules, [], places="max(size(premise))").first().places
    )
    if largest_size is None:
        return confident_rules.withColumnRenamed("premise", "tokens")
    return store(
        _expand_items_to_tokens(
            _drop_redundant_rules(confident_rules, largest_size),
            frequent_tokens,
            largest_size,
        )
    )


def _search_premises(
    urls: DataFrame, verdict_filter: str, min_count: float, max_size: float
) -> DataFrame:
    """Return a superset of the frequent, non-redundant premises of up to ``max_size`` items, with their counts.

    A premise is extended only if it has counter-examples, and fewer than each of its subsets. Otherwise one
    item of any extension excludes no counter-example, and the rule without it is at least as confident.
    """
    size = min(max_size, _SEED_ITEMS)
    seeds = _frequent_premises(urls.filter(verdict_filter), min_count, size)
    premises = store(_count_matches(seeds, urls).filter(f"agreeing >= {min_count}"))
    frontier = _prune_by_subsets(
        premises.filter(f"size(premise) = {size}"), premises
    ).filter("fitting - agreeing < fewest_against")
    while (
        size < max_size
        and not (
            candidates := store(
                _extend_premises(frontier.filter("fitting > agreeing"), size)
            )
        ).isEmpty()
    ):
        match_counts = _count_matches(candidates, urls)
        frontier = store(
            match_counts.filter(
                f"agreeing >= {min_count} AND fitting - agreeing < fewest_against"
            )
        )
        premises = premises.unionByName(frontier.drop("fewest_against"))
        size = size + 1
    return premises


def _extend_premises(premises: DataFrame, size: int) -> DataFrame:
    """Generate Apriori candidates one item longer, whose ``size``-item subsets are all in ``premises`` with the same verdict."""
    prefixes = project(
        premises,
        "verdict",
        stem=f"slice(premise, 1, {size - 1})",
        last=f"get(premise, {size - 1})",
    )
    pairs = join_skewed(
        prefixes, prefixes.withColumnRenamed("last", "added"), ["verdict", "stem"]
    ).filter("last < added")
    return _prune_by_subsets(
        project(pairs, "verdict", premise="concat(stem, array(last, added))"), premises
    )


def _prune_by_subsets(premises: DataFrame, shorter_premises: DataFrame) -> DataFrame:
    """Keep the premises for which every subset with one item removed is in ``shorter_premises``.

    Adds ``fewest_against``, the minimum number of counter-examples among those subsets.
    """
    subsets = with_columns(
        premises,
        part="explode(transform(premise, item -> array_remove(premise, item)))",
    )
    subset_counts = project(
        shorter_premises, "verdict", part="premise", against="fitting - agreeing"
    )
    matched = join_skewed(subsets, subset_counts, ["part", "verdict"])
    premise_stats = summarize(
        matched, premises.columns, parts="count(*)", fewest_against="min(against)"
    )
    return premise_stats.filter("parts = size(premise)").drop("parts")


def _frequent_premises(urls: DataFrame, min_count: float, max_size: int) -> DataFrame:
    """Use FP-growth to find a superset of the premises of up to ``max_size`` items with a verdict in ``min_count`` URLs.

    FP-growth enumerates all subsets of a frequent basket, which is exponential in its size. So a URL's items are
    split into groups, and every combination of ``max_size`` groups is a basket; a typical URL yields just one.
    Each premise that matches a URL appears in at least one of its baskets, so counts can only be overestimated.
    """
    n_groups = f"greatest({max_size}, int(ceil(size(items) / {_GROUP_ITEMS})))"
    combinations = with_columns(urls, last_group="0", basket="array(verdict)")
    for n_remaining in reversed(range(max_size)):
        combinations = with_columns(
            combinations,
            last_group=f"explode(sequence(last_group + 1, {n_groups} - {n_remaining}))",
        )
        group = f"slice(items, (last_group - 1) * {_GROUP_ITEMS} + 1, {_GROUP_ITEMS})"
        combinations = with_columns(combinations, basket=f"concat(basket, {group})")
    baskets = store(project(combinations, items="basket"))
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / max(min_count, baskets.count()))
        .fit(baskets)
        .freqItemsets
    )
    return store(
        project(
            itemsets.filter(
                f"freq >= {min_count} AND size(items) BETWEEN 2 AND {max_size + 1}"
            ),
            premise=f"sort_array(array_except(items, {_VERDICTS}))",
            verdict=f"get(array_intersect(items, {_VERDICTS}), 0)",
        ).filter("verdict IS NOT NULL")
    )


def _count_matches(candidates: DataFrame, urls: DataFrame) -> DataFrame:
    """Count the URLs that match each premise (``fitting``) and those that also share its verdict (``agreeing``).

    Items are sorted rarest first, so each premise is indexed by its most selective item.
    """
    itemset_counts = summarize(
        urls.withColumnRenamed("verdict", "label"), ["items", "label"], n="count(*)"
    )
    postings = join_skewed(
        with_columns(itemset_counts, item="explode(items)"),
        with_columns(candidates, item="premise[0]"),
        ["item"],
    )
    matches = postings.filter("size(array_except(premise, items)) = 0")
    return summarize(
        matches,
        candidates.columns,
        fitting="sum(n)",
        agreeing="sum(if(label = verdict, n, 0))",
    )


def _drop_redundant_rules(rules: DataFrame, max_size: int) -> DataFrame:
    """Drop a rule if one with the same verdict and a proper subset of its premise is at least as confident."""
    subsets = with_columns(rules, part="premise")
    for position in range(max_size):
        without_item = f"array_except(part, slice(premise, {position + 1}, 1))"
        subsets = with_columns(
            subsets, part=f"explode(array_distinct(array(part, {without_item})))"
        )
    subsets = subsets.filter("size(part) BETWEEN 1 AND size(premise) - 1")
    general_rules = project(
        rules, "verdict", part="premise", part_confidence="confidence"
    )
    redundant = subsets.join(general_rules, ["part", "verdict"]).filter(
        "part_confidence >= confidence"
    )
    return rules.join(
        redundant.select("premise", "verdict"), ["premise", "verdict"], "left_anti"
    )


def _expand_items_to_tokens(
    rules: DataFrame, frequent_tokens: DataFrame, max_size: int
) -> DataFrame:
    """Expand each rule into one row per token combination, taking one token from each item of its premise."""
    item_tokens = project(frequent_tokens, "item", choice="struct(n, token)")
    for position in range(max_size):
        expanded = join_skewed(
            with_columns(rules, item=f"get(premise, {position})"),
            item_tokens,
            ["item"],
            "left",
        )
        rules = expanded.withColumnRenamed("choice", f"choice_{position}")
    tokens = f"sort_array(array_compact({array(f'choice_{position}' for position in range(max_size))})).token"
    return project(
        rules,
        tokens=tokens,
        verdict="verdict",
        support="support",
        confidence="confidence",
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{_UPPER}', '{_LOWER}')"


def _parse_urls(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``tokens``. Each token is prefixed with its URL component, as in ``path:de``."""
    host, path, query = (
        f"regexp_extract(url, {_URL_PARTS}, {group})" for group in (1, 2, 3)
    )
    parsed = with_columns(urls, host=_ascii_lower(host), path=path, query=query)
    tokens = ", ".join(
        f"transform(regexp_extract_all(lower({part}), {_TOKEN}, 0), token -> concat('{part}:', token))"
        for part in ("host", "path", "query")
    )
    return with_columns(parsed, tokens=f"array_distinct(concat({tokens}))").drop(
        "query"
    )
