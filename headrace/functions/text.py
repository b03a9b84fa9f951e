"""Text and path expressions whose meaning differs from that of the nearest built-in."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _anchored(pattern: str) -> str:
    # ``$`` would also match before a final line feed. With (?d) only a line feed ends a line.
    return rf"(?d)\A(?:{pattern})\z"


def is_full_match(text: Column, pattern: str) -> Column:
    """Whether ``pattern`` matches all of ``text`` rather than some part of it."""
    return text.rlike(_anchored(pattern))


def null_unless_matches(text: Column, pattern: str) -> Column:
    """``text`` if it is not empty and ``pattern`` matches all of it, else null."""
    return F.regexp_substr(text, F.lit(_anchored(pattern)))


def nth_match(text: Column, pattern: str, occurrence: int = 1) -> Column:
    """The whole n-th match of ``pattern``, counted from 1, or null if there are fewer."""
    if occurrence < 1:
        raise ValueError("Occurrences count from 1.")
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 0), occurrence - 1)


def split_on(text: Column, separator: str) -> Column:
    """Split at a literal separator, keeping empty pieces."""
    return F.split(text, re.escape(separator), -1)


def upper_invariant(text: Column) -> Column:
    """Upper-case ``text`` alike on every machine; a Turkish JVM would put a dot on the I."""
    return F.upper(F.translate(text, "i", "I"))


def base_name(path: Column) -> Column:
    """What follows the last slash of ``path``, or all of it."""
    return F.substring_index(path, "/", -1)


def join_path(folder: Column, name: Column) -> Column:
    """Join a folder or root URL and a name, adding a slash unless the folder ends in one."""
    return F.concat(folder, F.when(folder.endswith("/"), "").otherwise("/"), name)
