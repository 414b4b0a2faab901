"""Detect personal data (PII) in text and normalise mentions to canonical entity values."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.llm.check_digits import with_luhn_digit

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Catherine Chloé Claire Claudia Elena Elizabeth
        Emily Emma Fatima Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen
        Laura Linda Lucía Maria María Marie Mary Monika Olivia Patricia Priya Sarah Sophie Susan
        Ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Andrew Antonio Carlos Charles Christopher Daniel David Diego Edward
        François George Giovanni Hans Henry Jacques James Javier John Jorge José Joseph Juan
        Jürgen Klaus Luis Matthew Michael Miguel Mohammed Paul Peter Pierre Richard Robert Stefan
        Thomas William Wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна
    """.split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей
    """.split(),
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics. Capitalised words that follow one are treated as a name.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Mme Señor Señora Sr Sra".split()

# Street types in English, French, Spanish and German, and particles used in street names.
_STREET_AFTER_NAME = "Street|Avenue|Road|Lane|Boulevard|Terrace|St|Ave|Rd|Blvd"
_STREET_AFTER_NUMBER = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Ii]mpasse|[Qq]uai"
_STREET_BEFORE_NAME = "Calle|Avenida|Paseo"
_STREET_ENDING = "straße|strasse|gasse|allee"
_STREET_PARTICLE = "de|del|des|du|la|las|los"

# Matches the generic parts of a lower-cased address, which do not identify a location.
STREET_WORDS = (
    rf"(?i)(?<!\p{{L}})(?:{_STREET_AFTER_NAME}|{_STREET_AFTER_NUMBER}|{_STREET_BEFORE_NAME}"
    rf"|{_STREET_PARTICLE})(?!\p{{L}})|(?:{_STREET_ENDING})(?= )"
)

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}

# Digits and the letters of the Latin, Greek and Cyrillic scripts.
_ALPHANUMERIC = "a-z0-9A-ZÀ-ÖØ-öø-ɏΆ-ώЀ-ӿ"
_EMAIL = (
    rf"(?<![{_ALPHANUMERIC}._%+-])[{_ALPHANUMERIC}._%+-]++"
    rf"@[{_ALPHANUMERIC}.-]*[{_ALPHANUMERIC}]\.(?!\d)[{_ALPHANUMERIC}]{{2,}}"
)

_NAME_WORD = r"\p{Lu}\p{Ll}\p{L}*+"
_STREET_NAME = (
    rf"(?:(?: (?:{_STREET_PARTICLE})){{0,2}} {_NAME_WORD}(?:-{_NAME_WORD})?){{1,3}}"
)
_ADDRESS = (
    rf"\d{{1,5}}(?: {_NAME_WORD}){{1,3}} (?:{_STREET_AFTER_NAME})(?!\p{{L}})"
    rf"|\d{{1,4}},? (?:{_STREET_AFTER_NUMBER}){_STREET_NAME}"
    rf"|(?:{_STREET_BEFORE_NAME}){_STREET_NAME},? \d{{1,4}}"
    rf"|(?<!\p{{L}}){_NAME_WORD}(?= \d)(?<={_STREET_ENDING}) \d{{1,4}}"
)

_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Global, private and link-local addresses. A single group before ``::`` is usually source code.
_HEXTET = "(?::[0-9A-Fa-f]{1,4})"
_IPV6 = (
    rf"(?<![0-9A-Fa-f]{{4}}:)(?:[Ff][Ee]80:{_HEXTET}{{4}}"
    rf"|[23Ff][0-9A-Fa-f]{{3}}(?:{_HEXTET}{{7}}|{_HEXTET}{{1,5}}:{_HEXTET}{{1,5}}))(?!{_HEXTET})"
)

# Most matches for these card formats are false positives, so they must also pass the Luhn check.
_RARE_CARD = r"(?:[7-9]\d{3}(?:[ -]?\d{4}){3}|3[0689]\d\d[ -]?\d{6}[ -]?\d{4}|[4-6]\d{18})(?! \d{4})"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMBER_PATTERNS = {
    "card": r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "phone": (
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\)[ -]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    ),
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})",
    "ipv6": _IPV6,
    "address": _ADDRESS,
}
# The lookahead rejects most start positions early, based on their first characters.
_ANY_NUMBER = (
    r"(?=[(-9A-ZÀ-Þ]|f[c-e][0-9a-f])(?<![0-9A-Za-z])(?<!\d[.-])"
    rf"(?:{'|'.join(_NUMBER_PATTERNS.values())}|{_RARE_CARD})"
    r"(?![0-9A-Za-z]|[.-]\d)"
)
_COUNTRY_CODE = r"^(?:\+(?:[17]|\d{2,3}(?=\D)|\d\d)|1(?=[.-]))"

_SURNAME = rf"(?:O['’]|v[ao]n |de )?{_NAME_WORD}(?:-{_NAME_WORD})?"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}})(?<!\p{{L}})(?={_NAME_WORD}\.? {_SURNAME})"
    rf"(?:(?:{'|'.join(TITLES)})\.?(?: {_SURNAME}){{1,3}}|(?:(?:{_GIVEN_NAME}) ){{1,3}}{_SURNAME})"
)


def has_personal_data(text: Column) -> Column:
    """Return whether the text contains personal data, or false if it is null."""
    checks = [
        text.contains("@") & text.rlike(_EMAIL),
        text.rlike(_ANY_NUMBER),
        text.rlike(_PERSON),
    ]
    return F.coalesce(reduce(or_, checks), F.lit(False))


def extract_name_words(text: Column) -> Column:
    """Extract the distinct words of all person names in the text, excluding titles.

    A person name is a known given name or a title, followed by a surname. Each extracted word
    counts as a mention anywhere in the text, even where it appears on its own.
    """
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_PERSON), 0), " ")
    return F.array_except(
        F.regexp_extract_all(full_names, F.lit(_NAME_WORD), 0), F.lit(TITLES)
    )


def build_mention_pattern(text: Column, name_words: Column) -> Column:
    """Build a regex that matches every candidate mention in a text, given its ``name_words``.

    Names are matched by two-letter prefix, so the pattern stays short even with many names.
    """
    prefixes = F.array_distinct(
        F.transform(name_words, lambda name: F.substring(name, 1, 2))
    )
    # The last alternative never matches; it keeps the group non-empty when there are no names.
    prefix_pattern = F.concat_ws("|", prefixes, F.lit("(?!)"))
    return F.concat_ws(
        "|",
        F.when(text.contains("@"), _EMAIL),
        F.lit(_ANY_NUMBER),
        F.concat(F.lit(r"(?=\p{Lu})(?<!\p{L})(?:"), prefix_pattern, F.lit(r")\p{L}*+")),
    )


def classify_mention(mention: Column, is_name: Column) -> Column:
    """Classify a mention as ``name``, ``email`` or a ``_NUMBER_PATTERNS`` key; otherwise null."""
    kind = F.when(is_name, "name").when(mention.contains("@"), "email")
    for kind_name, pattern in _NUMBER_PATTERNS.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), kind_name)
    digits = F.regexp_replace(mention, r"\D", "")
    return kind.when(
        mention.rlike(f"^{_RARE_CARD}$") & (with_luhn_digit(digits) == digits), "card"
    )


def ignores_separators(kind: Column) -> Column:
    """Return whether this kind is identified by its digits and upper-case letters alone."""
    return kind.isin("card", "ssn", "phone", "iban")


def split_country_code(mention: Column) -> tuple[Column, Column]:
    """Split a number into its country calling code (empty if absent) and the remainder."""
    return F.regexp_extract(mention, _COUNTRY_CODE, 0), F.regexp_replace(
        mention, _COUNTRY_CODE, ""
    )


def normalise_mention(kind: Column, mention: Column) -> Column:
    """Lower-case a mention, stripping separators and calling codes for kinds that ignore them."""
    stripped = F.regexp_replace(split_country_code(mention)[1], "[^0-9A-Z]", "")
    return F.lower(F.when(ignores_separators(kind), stripped).otherwise(mention))
