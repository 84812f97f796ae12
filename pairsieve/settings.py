"""Run settings and their validation."""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

DEFAULT_CARDINALITY_BOUND = 3

FILTERING_PROPERTY = "filtering"
NEIGHBORS_PROPERTY = "cardinality.threshold"

ALLOWED_VALUES = {
    "arithmetic": ("real", "integer"),
    "neighborhood": ("full", "lower"),
    "denominator": ("distinct", "max_id"),
}


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid. The message names the setting."""


def require_positive(name: str, value: int) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise SettingsError(
            f"{name} must be a whole number of at least 1, got {value!r}"
        )


def require_choice(name: str, value: str) -> None:
    if value not in ALLOWED_VALUES[name]:
        raise SettingsError(
            f"{name} must be one of {', '.join(ALLOWED_VALUES[name])}, got {value!r}"
        )


def max_block_size_below(cardinality_below: int | None) -> int | None:
    """Return the largest block size n whose cardinality n(n-1)/2 is below the bound."""
    if cardinality_below is None:
        return None
    require_positive("cardinality_below", cardinality_below)
    return (1 + math.isqrt(8 * cardinality_below - 7)) // 2


@dataclass(frozen=True)
class Settings:
    """Configuration for block filtering, edge weighting, pruning and reporting.

    Attributes:
        cardinality_below: Keep blocks that imply fewer comparisons than this; ``None`` keeps all.
        k: The number of neighbors to keep per entity.
        arithmetic: ``real`` adds 1/cardinality per shared block. ``integer`` truncates each term, so only
            blocks of cardinality 1 contribute to the weight.
        neighborhood: ``full`` ranks an edge at both endpoints, ``lower`` only at the one with the larger id.
        denominator: The report's entity count: ``distinct`` entities, or the ``max_id`` among them.
    """

    cardinality_below: int | None = DEFAULT_CARDINALITY_BOUND
    k: int = 2
    arithmetic: str = "real"
    neighborhood: str = "full"
    denominator: str = "distinct"

    def __post_init__(self) -> None:
        if self.cardinality_below is not None:
            require_positive("cardinality_below", self.cardinality_below)
        require_positive("k", self.k)
        for name in ALLOWED_VALUES:
            require_choice(name, getattr(self, name))

    @property
    def max_block_size(self) -> int | None:
        return max_block_size_below(self.cardinality_below)

    def with_max_block_size(self, size: int) -> Settings:
        """Return a copy whose block filter keeps blocks of up to ``size`` members."""
        return replace(self, cardinality_below=math.comb(size, 2) + 1)

    def with_properties(
        self, properties: Mapping[str, str | None], names: Collection[str]
    ) -> Settings:
        """Return a copy with the named properties applied. Values are parsed strictly, without trimming or defaults."""
        overrides = {}
        if FILTERING_PROPERTY in names:
            raw_value = properties.get(FILTERING_PROPERTY)
            if raw_value is None or raw_value.lower() not in ("true", "false"):
                raise SettingsError(
                    f"{FILTERING_PROPERTY} must be true or false, got {raw_value!r}"
                )
            overrides["cardinality_below"] = (
                DEFAULT_CARDINALITY_BOUND if raw_value.lower() == "true" else None
            )
        if NEIGHBORS_PROPERTY in names:
            raw_value = properties.get(NEIGHBORS_PROPERTY)
            if (
                raw_value is None
                or not re.fullmatch("[0-9]{1,9}", raw_value)
                or int(raw_value) == 0
            ):
                raise SettingsError(
                    f"{NEIGHBORS_PROPERTY} must be a positive number of 1 to 9 digits, got {raw_value!r}"
                )
            overrides["k"] = int(raw_value)
        return replace(self, **overrides)

    @classmethod
    def from_properties(cls, properties: Mapping[str, str | None]) -> Settings:
        """Build the settings for a full run. Both properties are required."""
        return cls().with_properties(
            properties, (FILTERING_PROPERTY, NEIGHBORS_PROPERTY)
        )


STANDARD = Settings()
"""Keep blocks of one or two members, and two neighbors per entity."""

WIDE = Settings(cardinality_below=46)
"""Keep blocks of up to ten members."""

UNFILTERED = Settings(cardinality_below=None)
"""Keep all blocks, regardless of size."""

LEGACY = Settings(arithmetic="integer", neighborhood="lower", denominator="max_id")
"""Compatibility mode, for results that must stay comparable with older ones."""
