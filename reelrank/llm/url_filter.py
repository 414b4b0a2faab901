"""Classify URLs with explicit rules, falling back to a per-host tree of learned path templates.

The tree is built one level at a time. Under each node, numbers and ids are replaced with wildcards
up front, high-cardinality rare segments collapse to ``*``, and siblings with statistically equal
bad-page rates merge into one branch ``{first..last}``, whose children are pooled at the next level.
A template is blocked if its smoothed bad-page rate is high.

Every step is a count aggregation or a lookup join, so even a host with a third of all URLs causes
no task skew, and no tree is ever collected on a single machine.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.joins import lookup_join
from reelrank.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Outlier siblings are merged when their bad-page rates fall in the same equal-width bin.
PURITY_BANDS = 5

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LONG_ID = r"(?i)\b(?:[0-9a-f]{16,}+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})\b"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
_NODE_KEY = ["host", "template"]


@dataclass(frozen=True)
class UrlRules:
    """Rules such as ``example.com/en/``, each matching a host, its subdomains and a path prefix.

    The longest matching rule takes precedence. Block rules win ties.
    """

    allow: Sequence[str] = ()
    block: Sequence[str] = ()

    def __post_init__(self) -> None:
        if invalid := [
            rule for rule in (*self.allow, *self.block) if rule.find("/") < 1
        ]:
            raise ValueError(
                f"A rule is a host and a path that starts with a slash: {invalid}"
            )

    def best_fit(self, host: Column, path: Column) -> Column:
        """Return the best matching ``rule`` and its ``verdict``, or null if no rule matches."""
        rules = [(rule, BLOCK) for rule in self.block] + [
            (rule, ALLOW) for rule in self.allow
        ]
        matches = []
        for rule, verdict in sorted(rules, key=lambda entry: -len(entry[0])):
            domain, _, prefix = rule.partition("/")
            in_domain = F.concat(F.lit("."), host).endswith(f".{domain.lower()}")
            result = F.struct(
                F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")
            )
            matches.append(F.when(in_domain & path.startswith(f"/{prefix}"), result))
        return F.coalesce(
            *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
        )


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and classifying path templates.

    The tree has at most ``max_depth`` levels; the last holds the remainder of any deeper path. A
    segment with fewer than ``min_support`` URLs is rare, and ``min_variety`` or more rare siblings
    collapse to a wildcard. A branch needs ``min_support`` labels to be merged, and is an outlier
    among its siblings if its z-score exceeds ``max_z_score``. A template's bad-page rate is smoothed
    towards the corpus-wide rate with ``prior_weight`` pseudo-counts, and the template is blocked if
    the result is at least ``block_purity``.
    """

    max_depth: int = 6
    min_support: int = 5
    min_variety: int = 8
    max_z_score: float = 3.0
    prior_weight: float = 4.0
    block_purity: float = 0.75


def classify_urls(
    pages: DataFrame,
    rules: UrlRules = UrlRules(),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row of ``page_id``, ``url`` and ``is_bad`` (null if unlabelled).

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` or null, the ``verdict``, and the
    ``template`` with its ``n_labelled`` and smoothed ``purity``. A rule's verdict also serves as
    the label of the URLs it matches. Templates without labels are allowed.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path from there to ``?`` or ``#``, with no length limit. Both are empty for a null URL or one
    without ``://``. Duplicate rows are all counted and returned. Other columns are ignored, and
    empty input produces empty output.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    urls = (
        pages.select("page_id", "is_bad", host.alias("host"), path.alias("path"))
        .withColumn("fit", rules.best_fit(F.col("host"), F.col("path")))
        .withColumn("is_bad", F.coalesce(F.col("fit.verdict") == BLOCK, "is_bad"))
        .withColumn("shape", _normalise_path(F.col("path")))
    )
    is_blocked = (F.col("n_labelled") > 0) & (F.col("purity") >= settings.block_purity)
    verdict = F.coalesce(
        "fit.verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    scored = lookup_join(
        urls, _learn_templates(urls, settings), ["host", "shape"], "left"
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict,
        "template",
        "n_labelled",
        "purity",
    )


def _normalise_path(path: Column) -> Column:
    """Drop empty segments, and replace hexadecimal ids with ``{id}`` and numbers with ``{n}``."""
    sanitised = F.translate(path, "*{}", "___")
    masked = F.regexp_replace(
        F.regexp_replace(sanitised, _LONG_ID, "{id}"), "[0-9]+", "{n}"
    )
    return F.array_join(F.array_remove(F.split(masked, "/"), ""), "/")


def _learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template``, ``n_labelled`` and ``purity`` for each ``host`` and ``shape``."""
    paths = urls.groupBy("host", "shape").agg(
        F.count("*").alias("n_urls"),
        F.count("is_bad").alias("n_labelled"),
        F.count_if("is_bad").alias("n_bad"),
    )
    paths = materialize(paths.withColumn("template", F.lit("")))
    segments = F.split("shape", "/", settings.max_depth)
    depth, prior = paths.agg(
        F.max(F.size(segments)), F.try_divide(F.sum("n_bad"), F.sum("n_labelled"))
    ).first()
    for level in range(depth or 0):
        with_segment = paths.withColumn("segment", F.get(segments, level))
        branches = _merge_branches(
            with_segment.filter(F.col("segment").isNotNull()), settings
        )
        with_branch = lookup_join(
            with_segment, branches, [*_NODE_KEY, "segment"], "left"
        )
        extended = with_branch.withColumn(
            "template", F.concat_ws("/", "template", "branch")
        )
        paths = materialize(extended.select(paths.columns))

    weight = settings.prior_weight
    purity = F.try_divide(
        F.col("n_bad") + weight * (prior or 0.0), F.col("n_labelled") + weight
    )
    leaves = _sum_counts(paths, _NODE_KEY).select(
        *_NODE_KEY, "n_labelled", purity.alias("purity")
    )
    return lookup_join(paths.drop(*_COUNT_COLUMNS), leaves, _NODE_KEY)


def _merge_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each child ``segment`` of each node to its merged ``branch``."""
    children = _sum_counts(paths, [*_NODE_KEY, "segment"])
    is_rare = (F.col("n_urls") < settings.min_support) & (F.col("segment") != "")
    parents = children.groupBy(_NODE_KEY).agg(
        F.count_if(is_rare).alias("n_rare"),
        F.sum("n_labelled").alias("all_labelled"),
        F.sum("n_bad").alias("all_bad"),
    )
    # A two-proportion z-test of each child against the rest of its siblings.
    n_labelled = F.col("n_labelled")
    n_bad = F.col("n_bad")
    bad_rate = F.try_divide("all_bad", "all_labelled")
    variance = (
        n_labelled
        * bad_rate
        * (1 - bad_rate)
        * (1 - F.try_divide(n_labelled, "all_labelled"))
    )
    deviation = F.abs(n_bad - n_labelled * bad_rate)
    is_outlier = (variance > 0) & (deviation > settings.max_z_score * F.sqrt(variance))
    band = F.least(
        F.floor(F.try_divide(n_bad * PURITY_BANDS, n_labelled)), F.lit(PURITY_BANDS - 1)
    )
    group_key = (
        F.when(is_rare & (F.col("n_rare") >= settings.min_variety), "variable")
        .when(n_labelled < settings.min_support, F.concat(F.lit("alone:"), "segment"))
        .when(is_outlier, F.concat(F.lit("band:"), band))
        .otherwise("usual")
    )
    segment_groups = materialize(
        lookup_join(children, parents, _NODE_KEY).select(
            *_NODE_KEY, "segment", group_key.alias("family")
        )
    )

    first, last = F.min("segment"), F.max("segment")
    branch_name = (
        F.when(F.col("family") == "variable", "*")
        .when(first == last, first)
        .otherwise(F.format_string("{%s..%s}", first, last))
    )
    branch_names = segment_groups.groupBy(*_NODE_KEY, "family").agg(
        branch_name.alias("branch")
    )
    return lookup_join(segment_groups, branch_names, [*_NODE_KEY, "family"]).drop(
        "family"
    )


def _sum_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
