"""Column expressions for the check digits of payment card and bank account numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_luhn_digit(number: Column) -> Column:
    """Replace a number's last digit with its Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)
    terms = F.transform(
        F.split(F.reverse(payload), ""),
        lambda digit, index: F.when(
            index % 2 == 0, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.try_cast("int"))
    return F.concat(payload, F.pmod(-total, F.lit(10)))


def build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN from a country code and national account number, with ISO 13616 check digits."""

    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).try_cast(
                "int"
            )
            % 97
        )

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
