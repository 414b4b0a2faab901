"""Scan texts for credentials and use ownership counts to separate live secrets from examples.

A string shared by many unrelated owners is assumed to come from documentation. A random-looking
string with a single owner is probably real, however many of that owner's repositories contain it.
The scan uses only Spark SQL expressions, and only digests of the secrets are shuffled or stored.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.joins import lookup_join
from reelrank.storage.scratch import materialize


class SecretKind(NamedTuple):
    """A detection rule for secrets of at least ``min_length`` characters.

    Capture group ``group`` holds the secret and must end where the ``pattern`` match ends.
    """

    name: str
    pattern: str
    group: int
    min_length: int


_KEYWORD = "password|passwd|secret|token|api_?key"
_VALUE = "[A-Za-z0-9+/_.=-]+"
_BASE64_LINES = r"[A-Za-z0-9+/=\s]*[A-Za-z0-9+/=]"

# Kinds that are always reported.
BASE_KINDS = (
    SecretKind(
        "assign", rf"""(?i)({_KEYWORD})["']?\x20*[:=]\x20*["']?({_VALUE})""", 2, 8
    ),
    SecretKind("access", "AKIA[A-Z0-9]+", 0, 16),
    SecretKind("hex", "[0-9a-f]{32,}", 0, 32),
)

# Additional kinds, reported only when their verdict is ``live``.
OWNERSHIP_KINDS = (
    SecretKind("vendor", r"(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_|AIza)[\w-]+", 0, 24),
    SecretKind(
        "pem", rf"-----BEGIN [A-Z ]{{0,16}}PRIVATE KEY-----\s*+({_BASE64_LINES})", 1, 48
    ),
    SecretKind("jwt", r"eyJ(?<![\w-]eyJ)[\w-]++\.eyJ[\w-]++\.[\w-]++", 0, 32),
    SecretKind("bearer", rf"Bearer\x20+({_VALUE})", 1, 16),
    SecretKind("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 8),
    SecretKind("opaque", "[A-Za-z0-9]{24,}", 0, 24),
)

KIND_NAMES = [kind.name for kind in (*BASE_KINDS, *OWNERSHIP_KINDS)]

# Substrings that indicate a placeholder rather than a real secret.
_PLACEHOLDER = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx|12345678"
)


@dataclass(frozen=True)
class OwnershipSettings:
    """Thresholds for classifying a secret as an example.

    An example has at least ``example_owners`` owners, or multiple owners and at least
    ``example_repositories`` repositories.
    """

    example_owners: int = 3
    example_repositories: int = 10


def scan_secrets(
    docs: DataFrame,
    settings: OwnershipSettings = OwnershipSettings(),
    whole_matches: bool = False,
) -> DataFrame:
    """Return one row per secret in ``docs`` (``doc_id``, ``text``, ``owner``, ``repository``).

    The output has ``doc_id``, ``kind``, ``start`` and ``end`` in code points, the secret's
    ``digest``, corpus-wide ``n_owners`` and ``n_repositories``, and a ``verdict``: ``example``
    (widely copied), ``placeholder`` (does not look random), ``shared`` (a few owners) or ``live``
    (one owner).

    Matches of one kind are leftmost and non-overlapping; different kinds may overlap. An
    ``OWNERSHIP_KINDS`` match is dropped if it is nested in another secret or has the same span as
    an earlier kind. Trailing full stops are excluded from the digest. Texts are scanned in full,
    and null or empty texts have no matches. Null owners count as a single owner, and an owner's
    null repositories as a single repository. Input rows are deduplicated, other columns are
    ignored, and empty input returns no rows.

    By default, a span covers only the secret. With ``whole_matches``, spans of ``BASE_KINDS`` cover
    the full regex match, so an assignment starts at its keyword. Digests and verdicts are
    unaffected.
    """
    candidates = materialize(_extract_candidates(docs))
    if whole_matches:
        start = F.when(F.col("is_base"), F.col("end") - F.col("match_length"))
        candidates = candidates.withColumn("start", start.otherwise(F.col("start")))
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_example = (n_owners >= settings.example_owners) | (
        (n_owners > 1) & (n_repositories >= settings.example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_random"), "placeholder")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
    return (
        lookup_join(candidates, _compute_ownership_counts(candidates), "digest")
        .withColumns(
            {"verdict": verdict, "kind": F.lit(KIND_NAMES)[F.col("kind_number")]}
        )
        .filter(
            F.col("is_base") | (F.col("is_outermost") & (F.col("verdict") == "live"))
        )
        .select(
            "doc_id",
            "kind",
            "start",
            "end",
            "digest",
            "n_owners",
            "n_repositories",
            "verdict",
        )
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Extract matches that meet ``min_length``, with ``end`` as the running sum of ``step``."""
    kinds = (*BASE_KINDS, *OWNERSHIP_KINDS)
    doc_keys = ["doc_id", "owner", "repository", "text_hash"]
    texts = docs.select(*doc_keys[:-1], F.xxhash64("text").alias("text_hash"), "text")
    matches = F.concat(
        *(_extract_matches(index, kind) for index, kind in enumerate(kinds))
    )
    raw_matches = texts.select(*doc_keys, F.inline(matches)).filter(
        F.col("secret").isNotNull()
    )
    hashed_matches = raw_matches.select(
        *doc_keys,
        "kind_number",
        "match_number",
        "step",
        "match_length",
        F.length("secret").alias("length"),
        F.sha2(F.rtrim("secret", F.lit(".")), 256).alias("digest"),
        _looks_random(F.col("secret")).alias("looks_random"),
    )
    offset_window = Window.partitionBy(*doc_keys, "kind_number").orderBy("match_number")
    span_window = Window.partitionBy(doc_keys).orderBy(
        "start", F.desc("end"), "kind_number"
    )
    covering_end = F.when(F.col("is_base") | F.col("looks_random"), F.col("end"))
    max_prior_end = F.max(covering_end).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    min_length = F.lit([kind.min_length for kind in kinds])[F.col("kind_number")]
    return (
        hashed_matches.distinct()
        .repartition(*doc_keys)
        .withColumn("end", F.sum("step").over(offset_window))
        .filter(F.col("length") >= min_length)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("is_base", F.col("kind_number") < len(BASE_KINDS))
        .withColumn("is_outermost", F.col("end") > F.coalesce(max_prior_end, F.lit(0)))
        .drop("text_hash", "match_number", "step", "length")
    )


def _extract_matches(kind_number: int, kind: SecretKind) -> Column:
    """Extract one kind's matches, with ``step`` as the distance between consecutive match ends."""
    text, pattern = F.col("text"), F.lit(kind.pattern)
    segments = F.arrays_zip(
        F.split(text, kind.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, kind.group).alias("secret"),
    )
    matches = F.transform(
        segments,
        lambda segment, index: F.struct(
            F.lit(kind_number).alias("kind_number"),
            index.alias("match_number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("step"),
            F.length(segment["match"]).alias("match_length"),
            segment["secret"].alias("secret"),
        ),
    )
    return F.when(text.rlike(kind.pattern), matches).otherwise(F.array())


def _looks_random(secret: Column) -> Column:
    """Check for both letters and digits, enough distinct characters and no placeholder text."""
    n_distinct_chars = F.size(F.array_distinct(F.split(secret, "")))
    has_diverse_chars = n_distinct_chars >= F.least(F.length(secret) / 2, F.lit(8))
    has_letters_and_digits = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
    return has_letters_and_digits & has_diverse_chars & ~secret.rlike(_PLACEHOLDER)


def _compute_ownership_counts(candidates: DataFrame) -> DataFrame:
    """Count the distinct owners and repositories for each digest.

    Each stage partially aggregates before its shuffle, so common secrets do not cause skew.
    """
    locations = candidates.select("digest", "owner", "repository").distinct()
    repository_counts = locations.groupBy("digest", "owner").count()
    return repository_counts.groupBy("digest").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
