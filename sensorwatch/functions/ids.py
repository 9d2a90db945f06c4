"""UUID text: validation and deterministic ids derived from a hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal digits, either case.
UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_uuid_text(c) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(x.rlike(UUID_TEXT), F.lit(False))


def uuid_from_hash(*parts) -> Column:
    """A UUID-shaped id from the md5 of the given columns.

    The same inputs give the same id on every run and on every task retry,
    unlike a random UUID.
    """
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("\u0000"))
            for p in parts]
    h = F.md5(F.concat_ws("\u001f", *cols))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
