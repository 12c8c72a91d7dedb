"""Text normalisation and row fingerprints."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def rtrim_to_null(text: Column | str) -> Column:
    """Trim trailing spaces and convert empty strings to null, so padding is never detected as a change."""
    return F.nullif(F.rtrim(text), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in order, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def fingerprint(*column_names: str) -> Column:
    """Return a SHA-256 digest of the given columns.

    The values are hashed as one JSON object, so moving a null or a few characters to a neighbouring column
    changes the digest; hashing a concatenation would miss both.
    """
    options = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
    }
    return F.sha2(F.to_json(F.struct(*column_names), options), 256)
