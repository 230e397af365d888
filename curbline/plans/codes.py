"""The field that holds place codes in each feed, for jobs that match codes as whole words."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace

from curbline import vocabulary
from curbline.functions.rules import lookup_value
from curbline.functions.text import normalize_alphanumeric


@dataclass(frozen=True)
class CodeField:
    """A raw field with its code-to-airport (``airports``) and phrase-to-code (``phrases``) maps."""

    name: str
    airports: Mapping[str, str]
    phrases: Mapping[str, str] = field(default_factory=dict)

    def words(self) -> Column:
        """Normalize the field to space-separated words and replace each phrase with its code."""
        normalized = normalize_alphanumeric(self.name)
        for phrase, code in self.phrases.items():
            normalized = regexp_replace(normalized, rf"\b{phrase}\b", code)
        return normalized

    def airport(self) -> Column:
        """Return the airport for the first code in the field, or null if there is none.

        Codes match whole words only, so ``DEWRICK`` does not match ``EWR``.
        """
        code = regexp_extract(self.words(), rf"\b({'|'.join(self.airports)})\b", 1)
        return lookup_value(code, self.airports)


CODE_FIELDS = {
    "fielded": CodeField("state", vocabulary.AIRPORT_PREFIXES),
    "freetext": CodeField(
        "pick_up_address", vocabulary.AIRPORT_WORDS, vocabulary.AIRPORT_PHRASES
    ),
    "citystate": CodeField("city_state", vocabulary.AIRPORT_CODES),
}
