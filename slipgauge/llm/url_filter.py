"""Filter URLs with explicit host/path rules and with association rules mined from labelled URLs.

FP-growth finds the URL token itemsets that are frequent among blocked URLs. Those with enough support and confidence
become blocking rules. The rules are stored in an inverted index keyed by their rarest token, so each URL is checked
only against candidate rules. Classification needs no shuffle, so it is unaffected by host skew.

FP-growth enumerates every subset of a frequent itemset, which is too expensive for long URLs. Itemsets made of tokens
that occur in long URLs are therefore counted level-wise instead, and are pruned once they can no longer become a rule.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.llm.support.expressions import (
    NON_ALPHANUMERIC,
    ascii_lower,
    json_literal,
    let,
    split_words,
)
from slipgauge.runtime.session import get_shuffle_partitions
from slipgauge.runtime.workspace import materialize, release_materialized, supersede

ALLOW, BLOCK = "allow", "block"

# Sentinel item that represents the blocked label in a transaction. Token IDs start at 0.
_BLOCKED_ITEM = -1
_MAX_FREQUENT_TOKENS = 200_000


class ListedRule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, matching paths prefixed by ``path``."""

    verdict: str
    host: str
    path: str


class MinedRule(NamedTuple):
    """An association rule that blocks URLs containing all of ``tokens``. The rarest token comes first."""

    tokens: tuple[str, ...]
    # Support is blocked matches / all labelled URLs; confidence is blocked matches / all matches.
    support: float
    confidence: float


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct lowercase host, path and query tokens, prefixed by URL part, as in ``host:example``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = split_words(
            ascii_lower(_extract_url_part(url, group)), NON_ALPHANUMERIC
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(
    labelled_df: DataFrame,
    url_col: str = "url",
    blocked_col: str = "blocked",
    *,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    min_examples: int = 10,
    max_url_tokens: int = 14,
) -> list[MinedRule]:
    """Mine blocking rules from URLs with a boolean label, sorted by descending confidence.

    A rule must meet ``min_support`` and ``min_confidence`` and match at least ``min_examples`` blocked URLs. It is
    dropped if a subset of its tokens is already a rule. Rule length is unbounded. Every token of every URL is counted,
    so support and confidence are exact. URLs with more than ``max_url_tokens`` frequent tokens bypass FP-growth; that
    setting only selects the counting algorithm and never changes the result.

    Rows with a null label are ignored, and duplicate rows are all counted. Returns no rules if no URL is blocked.
    """
    if not (0 < min_support <= 1 and 0 <= min_confidence <= 1):
        raise ParameterError("support must be in (0, 1] and confidence in [0, 1]")
    examples = labelled_df.select(
        tokenize_url(F.col(url_col)).alias("tokens"),
        F.col(blocked_col).alias("blocked"),
    )
    examples = materialize(examples.filter("blocked IS NOT NULL"))
    num_urls = examples.count()
    min_count = max(min_examples, math.ceil(min_support * num_urls), 1)
    rule_rows = []
    if tokens := _find_frequent_tokens(examples, min_count):
        token_index = _LiteralIndex(
            {token: token_id for token_id, token in enumerate(tokens)}, "int"
        )
        items = F.sort_array(token_index.found(F.col("tokens")))
        examples = supersede(examples, examples.select(items.alias("items"), "blocked"))
        long_url_items = _collect_distinct_items(
            examples.filter(F.size("items") > max_url_tokens)
        )
        is_confident = F.col("blocked") / F.col("urls") >= min_confidence
        rule_rows = _mine_rules_levelwise(
            examples, long_url_items, min_count, is_confident
        )
        counts = _count_frequent_itemsets(
            examples, (min_count - 0.5) / num_urls, max_url_tokens
        )
        # The remaining itemsets contain a token that occurs in no long URL, so their short-URL counts are complete.
        short_url_itemsets = counts.filter(
            ~F.forall("items", _membership_predicate(long_url_items))
        )
        rule_rows += _find_minimal_itemsets(
            short_url_itemsets.filter(is_confident), rule_rows
        )
    release_materialized(examples)
    rules = [
        MinedRule(
            tuple(tokens[item] for item in row["items"]),
            row.blocked / num_urls,
            row.blocked / row.urls,
        )
        for row in rule_rows
    ]
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def classify_urls(
    pages: DataFrame,
    listed: Sequence[ListedRule] = (),
    mined: Sequence[MinedRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` columns, overwriting any that already exist.

    ``rule`` holds the host and path of the longest matching listed rule, which determines the verdict. Block rules win
    ties. ``mined_rule`` holds the tokens of the first matching mined rule. If no listed rule matches, the URL is
    blocked when a mined rule matches and allowed otherwise. A null or malformed URL has an empty host and path and no
    tokens, so it is allowed. Rows are classified independently, so duplicates and nulls in other columns are fine.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in listed):
        raise ParameterError(f"a verdict must be {ALLOW} or {BLOCK}")
    url = F.col(url_col).cast("string")
    match_columns = {
        "row": F.struct("*"),
        "host": extract_host(url),
        "path": extract_path(url),
        "listed": _longest_listed_match(extract_host(url), extract_path(url), listed),
        "mined": F.array_min(
            _match_mined_rules(tokenize_url(url), [rule.tokens for rule in mined])
        ),
    }
    matches_df = pages.select(
        *[column.alias(name) for name, column in match_columns.items()]
    )
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.concat("listed.host", "listed.path"),
        "verdict": F.coalesce(
            "listed.verdict", F.when(F.isnotnull("mined"), BLOCK).otherwise(ALLOW)
        ),
        "mined_rule": F.array_join("mined.tokens", " "),
    }
    row = F.col("row")
    for name, column in output_columns.items():
        row = row.withField(name, column)
    return matches_df.select(row.alias("row")).select("row.*")


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group
    )


class _LiteralIndex:
    """A literal lookup table with string keys, split into hash buckets because Spark map lookups are linear scans."""

    def __init__(self, entries: dict[str, object], value_type: str):
        self._size = len(entries) // 4 + 1
        buckets: list[dict[str, object]] = [{} for _ in range(self._size)]
        for key, value in entries.items():
            buckets[zlib.crc32(key.encode()) % self._size][key] = value
        self._buckets = json_literal(buckets, f"array<map<string, {value_type}>>")

    def found(self, keys: Column) -> Column:
        """Look up an array of keys and return their values, skipping missing keys."""
        values = F.transform(
            keys,
            lambda key: self._buckets[F.crc32(key.cast("binary")) % self._size][key],
        )
        return F.filter(values, F.isnotnull)


def _longest_listed_match(
    host: Column, path: Column, rules: Sequence[ListedRule]
) -> Column:
    """Return the highest-priority matching listed rule, looking up the host and its parent domains."""
    rules_by_host = defaultdict(list)
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    for priority, rule in enumerate(sorted_rules):
        rules_by_host[rule.host].append({"order": priority, **rule._asdict()})
    index = _LiteralIndex(
        rules_by_host,
        "array<struct<order: int, verdict: string, host: string, path: string>>",
    )
    depths = sorted({1} | {rule.host.count(".") + 1 for rule in rules})
    domains = let(
        host,
        lambda hostname: F.array(
            *[F.substring_index(hostname, ".", -depth) for depth in depths]
        ),
    )
    candidates = F.flatten(index.found(domains))
    return let(
        path,
        lambda url_path: F.array_min(
            F.filter(candidates, lambda rule: url_path.startswith(rule["path"]))
        ),
    )


def _match_mined_rules(tokens: Column, rules: Sequence[tuple[str, ...]]) -> Column:
    """Return ``order`` and ``tokens`` of every matching rule, using an inverted index on each rule's first token."""
    rules_by_token = defaultdict(list)
    for priority, rule_tokens in enumerate(rules):
        rules_by_token[rule_tokens[0]].append(
            {"order": priority, "tokens": rule_tokens}
        )
    index = _LiteralIndex(
        rules_by_token, "array<struct<order: int, tokens: array<string>>>"
    )

    def find_matches(url_tokens: Column) -> Column:
        return F.filter(
            F.flatten(index.found(url_tokens)),
            lambda rule: F.size(F.array_except(rule["tokens"], url_tokens)) == 0,
        )

    return let(tokens, find_matches)


def _find_frequent_tokens(examples: DataFrame, min_count: int) -> list[str]:
    """Return the tokens that occur in at least ``min_count`` blocked URLs, rarest first."""
    by_token = examples.select(F.explode("tokens").alias("token"), "blocked").groupBy(
        "token"
    )
    counts = by_token.agg(
        F.count("*").alias("urls"), F.count_if("blocked").alias("blocked")
    )
    frequent_rows = counts.filter(F.col("blocked") >= min_count).take(
        _MAX_FREQUENT_TOKENS + 1
    )
    if len(frequent_rows) > _MAX_FREQUENT_TOKENS:
        raise ParameterError(
            f"over {_MAX_FREQUENT_TOKENS} tokens are frequent; ask for more support"
        )
    return [
        row.token
        for row in sorted(frequent_rows, key=lambda row: (row.urls, row.token))
    ]


def _collect_distinct_items(itemsets: DataFrame) -> set[int]:
    return {
        item for (item,) in itemsets.select(F.explode("items")).distinct().collect()
    }


def _membership_predicate(items: set[int]) -> Callable[[Column], Column]:
    mask = json_literal(
        [item in items for item in range(max(items, default=0) + 1)], "array<boolean>"
    )
    return lambda item: F.get(mask, item).eqNullSafe(True)


def _mine_rules_levelwise(
    examples: DataFrame, active_items: set[int], min_count: int, is_confident: Column
) -> list[Row]:
    """Return ``items``, ``urls`` and ``blocked`` for the rules made only of ``active_items``, counted over all URLs.

    Each level extends the previous level's itemsets that are not yet rules by one token. URLs with the same active
    tokens are first aggregated into one weighted row, so many URLs from one template cost no more than a single URL.
    """
    rules, levels = [], []
    transactions = examples.select(
        "items", F.lit(1).alias("urls"), F.col("blocked").cast("int")
    )
    while active_items:
        transactions = supersede(
            transactions,
            _sum_itemset_counts(
                transactions.withColumn(
                    "items", F.filter("items", _membership_predicate(active_items))
                )
            ),
        )
        # Repartition explicitly: the rows are few but expensive, so partitioning by size would give too few tasks.
        repartitioned = transactions.repartition(
            get_shuffle_partitions(examples.sparkSession)
        ).withColumnRenamed("items", "own")
        itemsets = _extend_itemsets(
            repartitioned.withColumns(
                {"items": F.array().cast("array<int>"), "passed": F.lit(0)}
            )
        )
        for level in levels:
            itemsets = _extend_itemsets(
                itemsets.join(level.filter(~is_confident), "items", "left_semi")
            )
        frequent = _sum_itemset_counts(itemsets).filter(F.col("blocked") >= min_count)
        levels.append(
            materialize(
                _prune_redundant_itemsets(frequent, levels[-1].filter(~is_confident))
                if levels
                else frequent
            )
        )
        rules += levels[-1].filter(is_confident).collect()
        active_items = _collect_distinct_items(levels[-1].filter(~is_confident))
    release_materialized(transactions, *levels)
    return rules


def _sum_itemset_counts(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy("items").agg(
        F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked")
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Emit one row per token ID in ``own`` after the offset ``passed``, with that ID appended to ``items``."""
    next_items = F.posexplode(F.slice("own", F.col("passed") + 1, F.size("own"))).alias(
        "skipped", "item"
    )
    updates = {
        "items": F.array_append("items", F.col("item")),
        "passed": F.col("passed") + F.col("skipped") + 1,
    }
    return itemsets.select("*", next_items).withColumns(updates).drop("skipped", "item")


def _prune_redundant_itemsets(
    itemsets: DataFrame, parent_itemsets: DataFrame
) -> DataFrame:
    """Keep the itemsets whose immediate subsets are all in ``parent_itemsets`` and all match more allowed URLs.

    A token that excludes no allowed URL from an itemset excludes none from its supersets either. Such an itemset is at
    least as confident without the token, so it can never be a rule.
    """
    allowed_count = F.col("urls") - F.col("blocked")
    subsets = itemsets.withColumn(
        "part",
        F.explode(F.transform("items", lambda item: F.array_remove("items", item))),
    )
    parent_counts = parent_itemsets.select(
        F.col("items").alias("part"), allowed_count.alias("allowed_by_part")
    )
    subset_counts = (
        subsets.join(parent_counts, "part")
        .filter(allowed_count < F.col("allowed_by_part"))
        .groupBy(*itemsets.columns)
        .count()
    )
    return subset_counts.filter(F.col("count") == F.size("items")).drop("count")


def _count_frequent_itemsets(
    examples: DataFrame, min_support: float, max_url_tokens: int
) -> DataFrame:
    """Return ``items``, ``urls`` and ``blocked`` for every frequent itemset, counted over short URLs only."""
    label = F.array_repeat(F.lit(_BLOCKED_ITEM), F.col("blocked").cast("int"))
    # Keep long URLs as empty transactions, because support is a fraction of all URLs.
    items = F.when(
        F.size("items") <= max_url_tokens, F.concat("items", label)
    ).otherwise(F.array())
    transactions = examples.select(items.alias("items"))
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support)
        .fit(transactions)
        .freqItemsets
    )
    counts = itemsets.select(
        F.sort_array(F.array_remove("items", _BLOCKED_ITEM)).alias("items"),
        F.when(~F.array_contains("items", _BLOCKED_ITEM), F.col("freq")).alias("urls"),
        F.when(F.array_contains("items", _BLOCKED_ITEM), F.col("freq")).alias(
            "blocked"
        ),
    )
    return _sum_itemset_counts(counts).filter(
        F.isnotnull("blocked") & (F.size("items") > 0)
    )


def _find_minimal_itemsets(
    confident_itemsets: DataFrame, existing_rules: list[Row]
) -> list[Row]:
    """Return the confident itemsets that contain no other one and no existing rule.

    Itemsets are processed by size, because the shortest remaining ones are always minimal.
    """
    rules = []
    remaining = materialize(
        _filter_unmatched_itemsets(confident_itemsets, existing_rules)
    )
    while min_size := remaining.agg(F.min(F.size("items"))).first()[0]:
        shortest = remaining.filter(F.size("items") == min_size).collect()
        rules += shortest
        remaining = supersede(
            remaining,
            _filter_unmatched_itemsets(
                remaining.filter(F.size("items") > min_size), shortest
            ),
        )
    release_materialized(remaining)
    return rules


def _filter_unmatched_itemsets(itemsets: DataFrame, rules: list[Row]) -> DataFrame:
    rule_items = [tuple(map(str, rule["items"])) for rule in rules]
    return itemsets.filter(
        F.size(_match_mined_rules(F.col("items").cast("array<string>"), rule_items))
        == 0
    )
