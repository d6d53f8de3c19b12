"""Column expressions for normalizing buyer and seller names from deeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platbook.functions.text import normalize_whitespace

# Standard abbreviations for terms in company names.
NAME_ABBREVIATIONS = {
    "AND": "&",
    "LIMITED LIABILITY COMPANY": "LLC",
    "INCORPORATED": "INC",
    "CORPORATION": "CORP",
    "COMPANY": "CO",
    "LIMITED": "LTD",
}

# Keywords that identify a company or public entity.
ORGANIZATION_WORDS = (
    "LLC",
    "INC",
    "CORP",
    "CO",
    "LTD",
    "LP",
    "GROUP",
    "HOLDINGS",
    "HOMES",
    "PROPERTIES",
    "SONS",
    "DAUGHTERS",
    "BANK",
    "TRUST",
    "CHURCH",
    "CITY",
    "COUNTY",
    "STATE",
    "AUTHORITY",
    "TREASURER",
)

# Suffixes that introduce a third party or an alias: C/O (care of), AKA/FKA (also/formerly known as) and
# DBA (doing business as).
_ALIAS_SUFFIX_PATTERN = r"(?s)\s(C[/\\]O|[AF][/\\]?K[/\\]?A|D[/\\]?B[/\\]?A)\s.*"
_NICKNAME_PATTERN = r'(?<=\S)\s+"[^"]*"'


def party_name(written: Column) -> Column:
    """Uppercase and abbreviate a raw party name, removing periods, nicknames, aliases and care-of suffixes."""
    name = F.regexp_replace(
        F.regexp_replace(F.upper(written), r"\.", ""),
        f"{_NICKNAME_PATTERN}|{_ALIAS_SUFFIX_PATTERN}",
        "",
    )
    name = normalize_whitespace(name)
    for long_form, abbreviation in NAME_ABBREVIATIONS.items():
        name = F.regexp_replace(name, rf"\b{long_form}\b", abbreviation)
    return name


def name_key(name: Column) -> Column:
    """Build a match key from a `party_name` by removing spacing and punctuation, which are entered inconsistently."""
    return F.regexp_replace(name, r"[^\p{L}\p{N}&]", "")


def given_name_first(name: Column) -> Column:
    """Reorder a person's name to put the given name first: 'SMITH, JOHN' becomes 'JOHN SMITH'."""
    return F.regexp_replace(name, "^([^,]+), ?([^,]+)", "$2 $1")


def is_organization(name: Column) -> Column:
    return name.rlike(rf"\b({'|'.join(ORGANIZATION_WORDS)})\b")
