"""Normalisation of free-text labels, codes and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.text import trim_whitespace

# Canonical iris species names, in the order used for cluster centres.
IRIS_SPECIES = ["setosa", "versicolor", "virginica"]


def canonical_species(label: Column) -> Column:
    """Trim, lower-case and remove one leading 'iris-'; empty becomes NULL."""
    trimmed = trim_whitespace(label)
    lowered = F.lower(trimmed)
    return F.when(trimmed != "", F.regexp_replace(lowered, "^iris-", ""))


def state_code(code: Column) -> Column:
    """Trim white space and upper-case; NULL or empty becomes NULL."""
    trimmed = trim_whitespace(code)
    return F.when(trimmed != "", F.upper(trimmed))


def normalized_email(email: Column) -> Column:
    """Trim white space and lower-case; NULL or empty becomes NULL."""
    trimmed = F.lower(trim_whitespace(email))
    return F.when(trimmed != "", trimmed)


def email_domain(email: Column) -> Column:
    """The text after the last '@', or NULL when there is no '@'."""
    return F.when(email.contains("@"), F.substring_index(email, "@", -1))
