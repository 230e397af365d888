"""Lenient parsing of single-line addresses for matching across companies.

The feed rules preserve each company's spelling. This parser normalizes it instead: two addresses
for the same place should yield the same parts, regardless of any added venue, district or note.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    when,
)

from curbline import vocabulary
from curbline.functions.rules import lookup_value
from curbline.functions.text import remove_punctuation
from curbline.operators.streets import standardize_words

# "tail" is the text between a street with no street type and its borough. It is ambiguous: it may
# be the rest of the street name or a district.
ADDRESS_PARTS = ("house", "direction", "name", "kind", "tail", "locality", "state")


def _generate_typos(word: str) -> Iterator[str]:
    """Yield variants with one non-initial letter deleted, doubled or transposed with the next."""
    for index in range(1, len(word)):
        prefix = word[:index]
        letter = word[index]
        suffix = word[index + 1 :]
        yield from (
            prefix + suffix,
            prefix + 2 * letter + suffix,
            prefix + suffix[:1] + letter + suffix[1:],
        )


_WORD_REPLACEMENTS = {
    **dict.fromkeys(_generate_typos("STREET"), "ST"),
    **dict.fromkeys(_generate_typos("AVENUE"), "AVE"),
    **vocabulary.STREET_WORDS,
    "EAST": "E",
    "WEST": "W",
    "NORTH": "N",
    "SOUTH": "S",
    "COURT": "CT",
    "EXPRESSWAY": "EXPY",
    "LP": "LOOP",
    "PLACE": "PL",
    "TURNPIKE": "TPKE",
}

# Street types in their standardized form.
_STREET_TYPES_PATTERN = (
    "APTS|AVE|BLVD|CAUSEWAY|CIR|CONCOURSE|CRES|CT|DR|EXPY|HILL|HWY|LN|LOOP|MALL|MILE|OVAL|"
    "OVERLOOK|PARK|PKWY|PL|PLZ|RD|ROW|SLIP|SQ|ST|TER|TPKE|WAY|WLK"
)

# Maps a locality suffix to its borough.
_BOROUGH_ALIASES = {
    "M": "MANHATTAN",
    "MANHATTAN": "MANHATTAN",
    "NYC": "MANHATTAN",
    "NEW YORK": "MANHATTAN",
    "NEW YORK CITY": "MANHATTAN",
    "YORK": "MANHATTAN",
    "BX": "BRONX",
    "BRONX": "BRONX",
    "BK": "BROOKLYN",
    "BKLYN": "BROOKLYN",
    "BROOKLYN": "BROOKLYN",
    "QU": "QUEENS",
    "QNS": "QUEENS",
    "QUEENS": "QUEENS",
    "SI": "STATEN ISLAND",
    "STATEN ISLAND": "STATEN ISLAND",
}

# Maps an address suffix to its state. A lone N is a truncated state code.
_STATE_ALIASES = {
    "NY": "NY",
    "LI": "NY",
    "LONG ISLAND": "NY",
    "WE": "NY",
    "NJ": "NJ",
    "CT": "CT",
    "N": "",
}

# Notes in parentheses or quotes, unit and floor numbers, half house numbers and dashes.
_NOISE_PATTERN = (
    r'\([^()]*\)|"[^"]*"|#\S*| (?i:apt|fl|floor|rm|room|ste|suite|unit)\.? [0-9]+[A-Za-z]?\b'
    r"| 1/2\b|[–—]"
)
_STATE_PATTERN = rf"(?:^| )({'|'.join(_STATE_ALIASES)})\z"
_BOROUGH_PATTERN = rf"(?:^| )({'|'.join(_BOROUGH_ALIASES)})\z"

# A leading number is never made ordinal, so prepend a temporary token to handle cases like 1 AVE.
_START_MARKER = "@ "
_REWRITE_RULES = (
    # Strip the start marker and any venue name. The venue ends at a corner marker (e.g. NE) or
    # before the last number in a run of numbers.
    (r"^\S+ ?(?:(?:\S+ )*?(?:(?=[0-9]+[A-D]? (?![0-9]+ ))|[NS][EW] ))?", ""),
    # Strip any cross street.
    (rf" AT (?:[EWNS] )?\S+ (?:{_STREET_TYPES_PATTERN})\b", ""),
    # Lettered avenues: move the name before the type and revert the ordinal to a house number.
    (r"^([0-9]+)(?:ST|ND|RD|TH) AVE (?![EWNSM])([A-Z]) ", "$1 $2 AVE "),
)

# Groups: house number (ignoring any unit letter), direction, street name, street type, remainder.
_ADDRESS_PATTERN = (
    r"^(?:([0-9]+)(?: ?[A-D])? )?(?:([EWNS]) )?"
    rf"(.+?(?= (?:{_STREET_TYPES_PATTERN})\b)|\S*)(?: ({_STREET_TYPES_PATTERN})\b)? ?(.*)"
)


def with_parts(rows: DataFrame, column: str, output: str) -> DataFrame:
    """Parse an address column into a struct of ``ADDRESS_PARTS``; missing parts are empty strings."""
    text = col("_text")
    cleaned_text = remove_punctuation(
        regexp_replace(coalesce(column, lit("")), _NOISE_PATTERN, " ")
    )
    address = reduce(lambda acc, rule: regexp_replace(acc, *rule), _REWRITE_RULES, text)
    # Whitespace is already normalized to spaces, so tabs can delimit all five groups of one match.
    fields = split(
        regexp_replace(address, _ADDRESS_PATTERN, "$1\t$2\t$3\t$4\t$5"), "\t"
    )
    house, direction, name, street_type, remainder = (
        get("_fields", position) for position in range(5)
    )
    town_state_cols = {
        "_town": regexp_replace(remainder, _STATE_PATTERN, ""),
        "_state": coalesce(
            lookup_value(regexp_extract(remainder, _STATE_PATTERN, 1), _STATE_ALIASES),
            lit(""),
        ),
    }
    town, state, borough = map(col, ("_town", "_state", "_borough"))
    matched_borough = when(
        state.isin("", "NY"),
        lookup_value(regexp_extract(town, _BOROUGH_PATTERN, 1), _BOROUGH_ALIASES),
    )
    tail = when(
        borough.isNotNull() & (street_type == ""),
        regexp_replace(town, _BOROUGH_PATTERN, ""),
    )
    # Companies use NY without a town as a placeholder for an unknown location.
    resolved_state = when(borough.isNotNull(), "NY").when(
        (town != "") | (state != "NY"), state
    )
    locality_and_state = coalesce(borough, town), resolved_state.otherwise("")
    parts = zip(
        ADDRESS_PARTS,
        (house, direction, name, street_type, tail.otherwise(""), *locality_and_state),
        strict=True,
    )
    return (
        rows.withColumn("_text", concat(lit(_START_MARKER), cleaned_text))
        .transform(standardize_words, "_text", _WORD_REPLACEMENTS)
        .withColumn("_fields", fields)
        .withColumns(town_state_cols)
        .withColumn("_borough", matched_borough)
        .withColumn(output, struct(*[value.alias(part) for part, value in parts]))
        .drop("_text", "_fields", "_borough", *town_state_cols)
    )
