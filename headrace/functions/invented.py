"""Deterministic fake values for development and demo data.

Each value is derived from a hash of the seed, the provider and the row key, so it is independent of
partitioning, other rows and task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from headrace.functions.vocabulary import VOCABULARY

DEFAULT_SEED = 42
MAX_BIGINT = 2**63 - 1


@dataclass(frozen=True)
class RowRandomizer:
    """Deterministic per-row random value generator. Draws with different labels are independent."""

    key: Column
    seed: int
    vocabulary: Mapping[str, str]

    def number(self, label: str, low: int, high: int) -> Column:
        """Return an integer between ``low`` and ``high``, inclusive."""
        if not 0 <= high - low < MAX_BIGINT:
            raise ValueError(f"Cannot draw a number from {low} to {high}.")
        key_hash = F.xxhash64(F.lit(f"{self.seed}/{label}"), self.key)
        return F.pmod(key_hash, F.lit(high - low + 1)) + low

    def word(self, category: str) -> Column:
        """Return a word from the given vocabulary category."""
        words = self.vocabulary[category].split()
        return F.get(
            F.split(F.lit(" ".join(words)), " "),
            self.number(category, 0, len(words) - 1).cast("int"),
        )


def _random_int(draw: RowRandomizer, **bounds: int) -> Column:
    if not set(bounds) <= {"min", "max"}:
        raise TypeError("The only parameters are min and max.")
    low = bounds.get("min", 0)
    high = bounds.get("max", 9999)
    return draw.number(f"{low} to {high}", low, high)


def _email(draw: RowRandomizer) -> Column:
    username_parts = (
        draw.word("first_names"),
        draw.word("last_names"),
        draw.number("mailbox", 1, 99),
    )
    return F.lower(
        F.format_string("%s.%s%d@%s", *username_parts, draw.word("mail_domains"))
    )


def _phone_number(draw: RowRandomizer) -> Column:
    # 555-0100 to 555-0199 are reserved for fictional use.
    return F.format_string(
        "(%d) 555-01%02d", draw.number("area", 201, 989), draw.number("line", 0, 99)
    )


PROVIDERS: dict[str, Callable[..., Column]] = {
    "company": lambda draw: F.concat_ws(
        " ", draw.word("last_names"), draw.word("company_forms")
    ),
    "department": lambda draw: draw.word("departments"),
    "first_name": lambda draw: draw.word("first_names"),
    "free_email": _email,
    "last_name": lambda draw: draw.word("last_names"),
    "phone_number": _phone_number,
    "price": lambda draw: draw.number("price", 1, 1000).cast("decimal(38,0)"),
    "product_name": lambda draw: F.concat_ws(
        " ", *map(draw.word, ["qualities", "materials", "goods"])
    ),
    "promotion_code": lambda draw: F.format_string(
        "%s%04d", draw.word("offers"), draw.number("code", 0, 9999)
    ),
    "random_id": lambda draw: draw.number("id", 0, MAX_BIGINT - 1),
    "random_int": _random_int,
    "state_abbr": lambda draw: draw.word("states"),
}


def generate_fake_value(
    key: Column,
    provider: str,
    parameters: Mapping[str, Any] | None = None,
    *,
    locale: str = "en_US",
    seed: int = DEFAULT_SEED,
) -> Column:
    """Generate a fake value for the row identified by ``key``, using one of ``PROVIDERS``.

    Values are consistent within a row: the email address contains the row's first and last name.
    """
    if locale not in VOCABULARY:
        raise ValueError(
            f"Unknown locale {locale!r}. Choose from {', '.join(VOCABULARY)}."
        )
    if provider not in PROVIDERS:
        raise ValueError(
            f"Unknown provider {provider!r}. Choose from {', '.join(PROVIDERS)}."
        )
    try:
        return PROVIDERS[provider](
            RowRandomizer(key, seed, VOCABULARY[locale]), **(parameters or {})
        )
    except TypeError as error:
        raise ValueError(
            f"Provider {provider!r} does not take the parameters {parameters}."
        ) from error
