"""Column lists written as DDL text ("a bigint, b decimal(10,2)")."""

from __future__ import annotations

import re

_TOP_LEVEL_COMMA = re.compile(r",(?![^()<>]*[)>])")


def ddl_columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a DDL column list; commas inside type parameters are kept."""
    return [tuple(part.strip().split(" ", 1)) for part in _TOP_LEVEL_COMMA.split(ddl)]
