"""Cleaning of names, emails and categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, and the separators U+001C to U+001F. The last of them is the ideographic space.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_CASE_RUN_PATTERN = rf"[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+"


def strip(text: Column | str) -> Column:
    """Remove every kind of white space from both ends; `trim` removes only the plain space."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def normalize_email(email: Column | str) -> Column:
    return strip(F.lower(email))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of cased letters, so "3d chef's" gives "3D Chef'S"."""
    runs = F.regexp_extract_all(text, F.lit(_CASE_RUN_PATTERN), 0)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def truncate(text: Column | str, code_points: int) -> Column:
    return F.substring(text, 1, code_points)


def full_name(first: Column | str, last: Column | str) -> Column:
    """Both names around a space, untrimmed; null if either is null."""
    return F.concat(first, F.lit(" "), last)
