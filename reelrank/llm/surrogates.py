"""Pseudonymise personal data with surrogate values of the same kind, script, gender and format.

Surrogates are derived from a secret key. Within a corpus, all mentions of an entity share one
surrogate, different entities get different surrogates, and no surrogate collides with a real value.
Given names are exempt from the last rule: each maps to another real name of the same script and
gender.

Only Spark SQL expressions are used, and texts without personal data are never shuffled. The key
appears in query plans and the real values are stored in intermediate tables, so event logs and
the checkpoint directory need the same protection as the corpus itself.
"""

import hmac
import logging
from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.joins import lookup_join
from reelrank.llm.check_digits import build_iban, with_luhn_digit
from reelrank.llm.personal_data import (
    GIVEN_NAMES,
    STREET_WORDS,
    has_personal_data,
    normalise_mention,
    ignores_separators,
    classify_mention,
    build_mention_pattern,
    extract_name_words,
    split_country_code,
)
from reelrank.storage.scratch import iterate, materialize

log = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.reelrank.surrogate.secret"
INSECURE_DEMO_KEY = "for trial runs only"

# After this many collisions a format counts as exhausted, and the surrogate grows by a character.
ATTEMPTS_PER_LENGTH = 16
MAX_PASSES = 10

# Replacement alphabet for each lower-case character class. Other characters are left unchanged.
_ALPHABETS = {
    "[0-9]": "0123456789",
    "[aeiouy]": "aeiou",
    "[à-æè-ïò-öø-ü]": "áéíóúäöü",
    "[аеёиоуыэюя]": "аеиоу",
    "[αεηιουω]": "αεηιο",
    "[άέήίόύώ]": "άέήίό",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{L}": "bcdfghklmnprstvz",
}
_HEX_LETTERS = {"[a-f]": "abcdef"}

# For numbers that must not have a leading zero.
_NONZERO_DIGITS = {"[0-9]": "123456789"}

# Name suffixes that indicate gender, such as those of Slavic and Greek surnames.
_NAME_ENDING = (
    "(?<=..)(?:(?:ов|ев|ин)а?|ск(?:ий|ая)|[οηα]ς|ου|sk[ia]|ov[aá]?|[aeoаяαη])$"
)

_ENTITY_KEY = ["kind", "identity"]
_REPLACEMENTS_TYPE = "array<struct<kind: string, surrogate: string>>"


def get_session_key(spark: SparkSession) -> str:
    """Return the key set in ``SECRET_CONFIG_KEY``, or a public fallback for trial runs only."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SECRET_CONFIG_KEY,
        )
    return key or INSECURE_DEMO_KEY


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymise each ``text`` and list its ``replacements`` (``kind``, ``surrogate``) in order.

    Covers names; email, street, IPv4 and IPv6 addresses; and phone, payment card, bank account and
    social security numbers. Surrogates preserve separators, letter case, country codes, top-level
    domains, street types and card networks, and have valid check digits. A number with an invalid
    check digit is treated as a typo and replaced if it matches an IBAN or major card format;
    otherwise it is left unchanged.

    All rows and columns are preserved, except that an existing ``replacements`` column is
    overwritten. Texts are scanned in full. Null texts, empty texts and texts without personal data
    are unchanged. Duplicate rows are rewritten identically, and empty input returns no rows.
    """
    if not key:
        raise ValueError("Surrogates need a key")
    text = F.col("text")
    pii_docs = docs.filter(has_personal_data(text)).select(
        F.monotonically_increasing_id().alias("row_number"),
        F.struct("*").alias("row"),
        extract_name_words(text).alias("names"),
    )
    pattern = build_mention_pattern(F.col("row.text"), F.col("names"))
    pii_docs = materialize(pii_docs.withColumn("pattern", pattern))
    mentions = materialize(_extract_mentions(pii_docs))
    surrogates = assign_surrogates(
        mentions.select(_ENTITY_KEY).dropna().distinct(), key
    )
    mapped_mentions = lookup_join(mentions, surrogates, _ENTITY_KEY, "left")
    replacement = F.struct("kind", _apply_mention_format().alias("surrogate")).alias(
        "replacement"
    )
    sorted_replacements = F.sort_array(F.collect_list(F.struct("place", replacement)))[
        "replacement"
    ]
    doc_replacements = mapped_mentions.groupBy("row_number").agg(
        sorted_replacements.alias("replacements")
    )

    # A detected name may consist only of titles, so a flagged text can have no mentions.
    empty_array = F.array().cast(_REPLACEMENTS_TYPE)
    replacements = F.coalesce("replacements", empty_array)
    rewritten_text = _interleave(
        F.split("row.text", F.col("pattern")), replacements["surrogate"]
    )
    applied_replacements = F.filter(
        replacements, lambda replacement: replacement["kind"].isNotNull()
    )
    row = (
        F.col("row")
        .withField("text", rewritten_text)
        .withField("replacements", applied_replacements)
    )
    rewritten_docs = (
        pii_docs.join(doc_replacements, "row_number", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
    return (
        docs.filter(~has_personal_data(text))
        .withColumn("replacements", empty_array)
        .union(rewritten_docs)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a unique ``surrogate`` to each distinct (``kind``, ``identity``) row.

    Each pass generates twice as many candidates per unassigned entity as the previous one.
    Candidates that collide with a real value or an assigned surrogate are dropped. When several
    entities generate the same candidate, ties are broken by lowest attempt, then lowest identity.
    """
    given_names = _given_name_surrogates(key)
    with_candidate = _build_candidate_transform(key)
    is_given_name = F.col("candidate").isin(*given_names)
    pass_counter = count()

    def run_assignment_pass(state: DataFrame) -> DataFrame:
        pass_number = next(pass_counter)
        if pass_number == MAX_PASSES:
            raise RuntimeError(
                "The corpus leaves too few unused values for distinct surrogates"
            )
        attempts = F.sequence(
            F.lit(2**pass_number - 1), F.lit(2 ** (pass_number + 1) - 2)
        )
        candidates = (
            state.filter(F.col("surrogate").isNull())
            .select(*_ENTITY_KEY, F.explode(attempts).alias("attempt"))
            .transform(with_candidate)
            .filter(~is_given_name)
        )
        entity_values = F.array_compact(F.array("identity", "surrogate"))
        reserved_values = state.select(
            "kind", F.explode(entity_values).alias("candidate")
        )
        assignments = (
            candidates.join(reserved_values, ["kind", "candidate"], "left_anti")
            .groupBy("kind", "candidate")
            .agg(F.min(F.struct("attempt", "identity")).alias("winner"))
            .groupBy("kind", "winner.identity")
            .agg(F.min_by("candidate", "winner.attempt").alias("candidate"))
        )
        surrogate = F.coalesce("surrogate", "candidate").alias("surrogate")
        return state.join(assignments, _ENTITY_KEY, "left").select(
            *_ENTITY_KEY, surrogate
        )

    given_name_map = F.map_from_arrays(
        F.lit(list(given_names)), F.lit(list(given_names.values()))
    )
    return iterate(
        entities.withColumn(
            "surrogate", F.try_element_at(given_name_map, F.col("identity"))
        ),
        run_assignment_pass,
        lambda state: state.filter(F.col("surrogate").isNull()).isEmpty(),
    )


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one row per ``pattern`` match, with its match index (``place``) and entity key."""
    match_array = F.regexp_extract_all("row.text", F.col("pattern"), 0)
    matches = pii_docs.select(
        "row_number", F.posexplode(match_array).alias("place", "mention")
    )
    names = pii_docs.select("row_number", F.explode("names").alias("mention"))
    flagged_matches = lookup_join(
        matches, names.withColumn("is_name", F.lit(True)), names.columns, "left"
    )
    return (
        flagged_matches.withColumn(
            "kind", classify_mention(F.col("mention"), F.col("is_name"))
        )
        .withColumn("identity", normalise_mention(F.col("kind"), F.col("mention")))
        .drop("is_name")
    )


def _given_name_surrogates(key: str) -> dict[str, str]:
    """Map each given name to another of the same script and gender.

    Names are sorted by HMAC and rotated by one, so no name maps to itself.
    """
    surrogates = {}
    for names in GIVEN_NAMES.values():
        lower_names = map(str.lower, names)
        cycle = sorted(
            lower_names,
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        surrogates.update(zip(cycle, cycle[1:] + cycle[:1]))
    return surrogates


def _build_candidate_transform(key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds a ``candidate`` surrogate for each attempt.

    Names that differ only in their suffix get the same stem.
    """
    kind, identity, stem, body = map(F.col, ("kind", "identity", "stem", "body"))
    suffix = (
        F.when(kind == "name", F.regexp_extract(identity, _NAME_ENDING, 0))
        .when(kind == "email", F.regexp_extract(identity, r"\.[^.]+$", 0))
        .otherwise("")
    )
    pad_length = F.expr(f"int(attempt DIV {ATTEMPTS_PER_LENGTH})")
    padded_stem = F.concat(F.repeat(F.substring(stem, 1, 1), pad_length), stem)
    seed = F.sha2(F.concat_ws(":", F.lit(key), kind, "attempt", stem), 256)
    body_tail = F.substr(body, F.lit(2))
    candidate = (
        F.when(
            kind == "ip", _surrogate_ip_address(identity, keep_widths=pad_length == 0)
        )
        .when(
            kind == "card",
            with_luhn_digit(F.concat(F.substring(identity, 1, 1), body_tail)),
        )
        .when(
            kind == "iban",
            build_iban(F.substring(identity, 1, 2), F.substr(body, F.lit(5))),
        )
        .when(
            ignores_separators(kind),
            F.concat(2 + _random_index(F.lit(-1), F.lit(7)), body_tail),
        )
        .otherwise(F.concat(body, "ending"))
    )
    randomised_stem = (
        F.when(
            kind == "address",
            _randomise_characters(
                padded_stem, _ALPHABETS | _NONZERO_DIGITS, kept=STREET_WORDS
            ),
        )
        .when(
            kind == "ipv6",
            _randomise_characters(
                padded_stem, _HEX_LETTERS | _NONZERO_DIGITS, kept="^[^:]+"
            ),
        )
        .otherwise(_randomise_characters(padded_stem, _ALPHABETS))
    )
    return lambda attempts: (
        attempts.withColumn("ending", suffix)
        .withColumn("stem", F.left(identity, F.length(identity) - F.length("ending")))
        .withColumn("seed", seed)
        .withColumn("body", randomised_stem)
        .select(*_ENTITY_KEY, "attempt", candidate.alias("candidate"))
    )


def _random_index(position: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64("seed", position), n_choices).cast("int")


def _randomise_characters(
    value: Column, alphabets: Mapping[str, str], kept: str = "(?!)"
) -> Column:
    """Randomise each character using its class's alphabet, preserving words that match ``kept``."""

    def randomise_token(token: Column, position: Column) -> Column:
        replacement = F.when(F.length(token) > 1, token)
        for char_class, alphabet in alphabets.items():
            random_char = F.substr(
                F.lit(alphabet),
                _random_index(position, F.lit(len(alphabet))) + 1,
                F.lit(1),
            )
            replacement = replacement.when(token.rlike(char_class), random_char)
        return replacement.otherwise(token)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(value, F.lit(f"{kept}|."), 0), randomise_token
        ),
        "",
    )


def _surrogate_ip_address(address: Column, keep_widths: Column) -> Column:
    def randomise_octet(octet: Column, position: Column) -> Column:
        width = F.when(keep_widths, F.length(octet)).otherwise(0)
        min_value = F.lit([1, 1, 10, 100])[width]
        n_choices = F.lit([254, 9, 90, 155])[width]
        return (min_value + _random_index(position, n_choices)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomise_octet), ".")


def _apply_mention_format() -> Column:
    """Format ``surrogate`` with the separators or letter case of the original ``mention``.

    Unclassified mentions have no surrogate and are returned unchanged.
    """
    mention = F.col("mention")
    surrogate_chars = F.split("surrogate", "")
    country_code, national_number = split_country_code(mention)
    with_separators = F.concat(
        country_code, _interleave(F.split(national_number, "[0-9A-Z]"), surrogate_chars)
    )
    cased_chars = F.zip_with(
        F.split(mention, ""),
        surrogate_chars,
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(F.col("kind").isNull(), mention)
        .when(ignores_separators(F.col("kind")), F.upper(with_separators))
        .otherwise(F.array_join(cased_chars, ""))
    )


def _interleave(gaps: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )
