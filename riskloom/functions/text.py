"""Text normalization helpers for standardizing categorical values."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; plain ``trim`` removes only spaces."""
    # Trimming by a set of characters is slow, and most text starts and ends with a visible ASCII character.
    is_unpadded = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_unpadded, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def fold(text: Column) -> Column:
    """Strip and lowercase text for case-insensitive comparison."""
    return F.lower(strip(text))


def capitalize(text: Column) -> Column:
    """Uppercase the first character only; ``initcap`` would do so for every word."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))


def map_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Look up each value in ``replacements``, returning null if there is no exact match."""
    literals = [F.lit(item) for pair in replacements.items() for item in pair]
    return (
        F.try_element_at(F.create_map(*literals), text)
        if literals
        else F.lit(None).cast("string")
    )


@dataclass(frozen=True)
class CategoryNormalizer:
    """Normalizes a categorical column using known aliases, with a casing rule for all other values."""

    aliases: Mapping[str, str]
    casing: Callable[[Column], Column]

    def with_aliases(self, extra_aliases: Mapping[str, str]) -> CategoryNormalizer:
        """Return a copy of this normalizer with additional aliases."""
        return replace(self, aliases={**self.aliases, **extra_aliases})

    def standard_form(self, folded: Column) -> Column:
        """Return the canonical value for text normalized by :func:`fold`, or null for null or blank text."""
        return F.when(
            folded != "",
            F.coalesce(map_values(folded, self.aliases), self.casing(folded)),
        )
