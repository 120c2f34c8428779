"""Normalization of names and email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions import ColumnOrName

# Legal entity suffixes, which do not help distinguish company names.
LEGAL_FORMS = ("ag", "co", "corp", "gmbh", "inc", "limited", "llc", "ltd", "plc", "sa")

# Placeholders that users enter instead of a company name, with punctuation removed.
PLACEHOLDER_NAMES = (
    "company",
    "demo",
    "my company",
    "n a",
    "na",
    "none",
    "null",
    "test",
    "unknown",
)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    return null_if_empty(F.lower(F.trim(text)))


def email_domain(address: ColumnOrName) -> Column:
    """Extract the text between the first '@' and the next '@' or the end. Return '' if there is no '@'."""
    return F.split_part(address, F.lit("@"), F.lit(2))


def core_name(company: ColumnOrName) -> Column:
    """Lowercase a company name and strip parenthesized text, punctuation and legal suffixes; null for placeholders."""
    words = F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(company), r"\([^()]*\)", ""),
            r"[^\p{L}\p{M}\p{N}]+",
            " ",
        )
    )
    name = F.regexp_replace(words, f"(?: (?:{'|'.join(LEGAL_FORMS)})){{1,3}}$", "")
    return F.when(~name.isin("", *PLACEHOLDER_NAMES), name)
