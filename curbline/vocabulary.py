"""Built-in lookup tables and replacement rules used to standardize the feeds.

Entry order and leading or trailing spaces are significant in every table. Each company's feed has
its own tables because published records must keep the spelling that downstream consumers rely on,
including its quirks. ``STREET_WORDS`` is the safer, whole-word alternative.
"""

from __future__ import annotations

from typing import NamedTuple

from curbline.functions.rules import (
    Replace,
    all_of,
    any_of,
    contains,
    ends,
    equals,
    starts,
)


class Place(NamedTuple):
    """A fixed pickup address."""

    street_address: str
    city: str
    state: str


# Airports and other coded pickup locations, keyed by the code used in reports.
AIRPORTS = {
    "LGA": Place("102-05 DITMARS BLVD", "EAST ELMHURST", "NY"),
    "JFK": Place("148-18 134TH ST", "JAMAICA", "NY"),
    "EWR": Place("3 BREWSTER RD", "NEWARK", "NJ"),
    "BDL": Place("SCHOEPHOESTER RD", "WINDSOR LOCKS", "CT"),
    "HPN": Place("240 AIRPORT RD", "WHITE PLAINS", "NY"),
    "TEB": Place("111 INDUSTRIAL AVE", "TETERBORO", "NJ"),
    "ISP": Place("100 ARRIVAL AVE", "RONKONKOMA", "NY"),
    "NBG": Place("4000 HADLEY ROAD MC 429", "SOUTH PLAINFIELD", "NJ"),
}

# Fielded feed: prefixes of the state column that identify an airport.
AIRPORT_PREFIXES = {
    "ISP": "ISP",
    "TEB": "TEB",
    "HPN": "HPN",
    "NWK": "EWR",
    "EWR": "EWR",
    "JFK": "JFK",
    "LGA": "LGA",
    "LAG": "LGA",
}

# Free-text feed: address substrings that identify an airport. Earlier entries take precedence.
AIRPORT_KEYWORDS = {
    "JFK": "JFK",
    "LGA ": "LGA",
    "LA GUA": "LGA",
    "NWK": "EWR",
    "EWR": "EWR",
    "HPN": "HPN",
}

# Whole-word versions of the airport keywords, and phrases that map to those words.
AIRPORT_WORDS = {"JFK": "JFK", "LGA": "LGA", "NWK": "EWR", "EWR": "EWR", "HPN": "HPN"}
AIRPORT_PHRASES = {"LA GUARDIA": "LGA"}

# City-state feed: airport codes that appear in place of the city and state.
AIRPORT_CODES = {
    "LAG": "LGA",
    "JFK": "JFK",
    "NWK": "EWR",
    "BDL": "BDL",
    "WEA": "HPN",
    "TTB": "TEB",
    "MCA": "ISP",
    "NBG": "NBG",
}

# Number words with their digit and ordinal replacements. FOUR, SIX and SEVEN are stems, so a word
# such as SIXTH keeps its TH suffix.
NUMBER_WORDS = (
    ("FIRST", "1", "1ST"),
    ("SECOND", "2", "2ND"),
    ("THIRD", "3", "3RD"),
    ("FOUR", "4", "4"),
    ("FIFTH", "5", "5TH"),
    ("SIX", "6", "6"),
    ("SEVEN", "7", "7"),
    ("EIGHTH", "8", "8TH"),
    ("NINTH", "9", "9TH"),
)
WORDS_TO_DIGITS = tuple(Replace(word, digit) for word, digit, _ in NUMBER_WORDS)
WORDS_TO_ORDINALS = tuple(Replace(word, ordinal) for word, _, ordinal in NUMBER_WORDS)

COMMA_REMOVAL = Replace(",", "")

# Fielded feed: abbreviation expansions. The plaza rule is optional and not used by this feed's job.
TOKEN_EXPANSIONS = (
    Replace("CORP ", "CORPORAL ", guard=starts("CORP ")),
    Replace(" HY", " HWY", guard=ends(" HY")),
    Replace(" BL", " BLVD", guard=ends(" BL")),
)
PLAZA_EXPANSION = Replace(" PZ", " PLZ")

# City-state feed: abbreviation expansions.
SUFFIX_EXPANSIONS = (
    Replace("HY", "HWY", guard=ends("HY")),
    Replace("BL", "BLVD", guard=ends("BL")),
    Replace("PZ", "PLZ"),
)

# Free-text feed: street types and their abbreviations.
STREET_TYPE_ABBREVIATIONS = (
    Replace(" ROAD ", " RD "),
    Replace("DRIVE", "DR"),
    Replace("AVENUE", "AVE"),
    Replace("AV ", "AVE "),
    Replace("LANE", "LN"),
    Replace("CIRCLE", "CIR"),
    Replace("SQUARE", "SQ"),
    Replace("TERRACE", "TER"),
    Replace("TER W", "TER"),
    Replace("TER E", "TER"),
    Replace("CRESCENT", "CRES"),
    Replace("PKY", "PKWY"),
    Replace("PARKWAY", "PKWY"),
    Replace(" WALK ", " WLK "),
    Replace(" BL ", " BLVD "),
    Replace("BLVD,", "BLVD"),
    Replace("BOULEVARD", "BLVD"),
)

# Substrings that mark the end of the street in a free-text address, lowest precedence first.
STREET_END_MARKERS = (
    "TH ",
    "ST",
    " ST ",
    " RD ",
    "MILE",
    "LN ",
    "CIR ",
    " PARK ",
    " HILL",
    " SQ ",
    "SQ,",
    " CT ",
    " OVERLOOK ",
    " MALL, ",
    " MALL ",
    " OVAL ",
    " PLZ ",
    " PLAZA ",
    " PL ",
    " PLACE ",
    " TER ",
    " CRES ",
    " PKWY ",
    " LN ",
    "CONCOURSE ",
    " WLK ",
    " APTS ",
    " HWY ",
    " DR ",
    " BLVD ",
    " EXPY ",
    "EXPRESSWAY ",
    "AVE ",
    " AVE D ",
    " LP ",
    " LOOP ",
    "WAY",
)

# Fielded feed: city names that are reported as a different city.
CITY_ALIASES = ((all_of(starts("WE"), ends("RK")), "NEW YORK CITY"),)

# Fielded feed: borough codes in the state column, mapped to a city and state.
STATE_BOROUGH_CODES = ((equals("M"), ("MANHATTAN", "NY")),)

# City-state feed: borough spellings, mapped to a standard locality.
BOROUGH_LOCALITIES = (
    (contains("NEW YORK"), "NEW YORK CITY NY"),
    (ends("QU"), "QUEENS NY"),
    (ends("BX"), "BRONX NY"),
    (ends("M"), "MANHATTAN NY"),
    (ends("BK"), "BROOKLYN NY"),
    (ends("SI"), "STATEN ISLAND NY"),
)

# City-state feed: Long Island and Westchester codes that appear in place of a state.
REGION_STATES = ((ends("LI", "WE"), "NY"),)

# Maps the last three characters of a free-text address to a city and state.
SUFFIX_LOCALITIES = {
    "NYC": ("NEW YORK CITY", "NY"),
    "ORK": ("NEW YORK CITY", "NY"),
    " BX": ("BRONX", "NY"),
    "ONX": ("BRONX", "NY"),
    "ONC": ("BRONX", None),
    " BK": ("BROOKLYN", "NY"),
    "LYN": ("BROOKLYN", "NY"),
    " QU": ("QUEENS", "NY"),
    "ENS": ("QUEENS", "NY"),
    " SI": ("STATEN ISLAND", "NY"),
    "AND": ("STATEN ISLAND", "NY"),
    "NY.": ("YONKERS", "NY"),
}

# Maps the locality that follows the street in a free-text address to "city, state".
COMMA_LOCALITIES = (
    (ends("QU", "QUEENS"), "QUEENS, NY"),
    (ends("BX", "NX", "ONC"), "BRONX, NY"),
    (any_of(ends("BK"), contains("LYN")), "BROOKLYN, NY"),
    (ends("SI"), "STATEN ISLAND, NY"),
    (any_of(ends("NYC"), contains("YORK")), "NEW YORK CITY, NY"),
    (contains("YONK"), "YONKERS, NY"),
)
COMMA_REGION_STATES = ((equals("LI"), "NY"),)

# Alternative locality rules that report every borough except Staten Island as New York City.
BOROUGH_TO_CITY_RULES = (
    (
        any_of(
            ends("QU", "ENS", "BX", "ONX", "ONC", "BK", "NYC", "YORK"), contains("KLYN")
        ),
        "NEW YORK CITY, NY",
    ),
)

# Cities that have a different name in the street register.
REGISTER_CITIES = ((equals("NEW YORK CITY"), "MANHATTAN"),)

# Maps whole words to their standard form.
STREET_WORDS = {
    "FIRST": "1ST",
    "SECOND": "2ND",
    "THIRD": "3RD",
    "FOURTH": "4TH",
    "FIFTH": "5TH",
    "SIXTH": "6TH",
    "SEVENTH": "7TH",
    "EIGHTH": "8TH",
    "NINTH": "9TH",
    "TENTH": "10TH",
    "ELEVENTH": "11TH",
    "TWELFTH": "12TH",
    "THIRTEENTH": "13TH",
    "FOURTEENTH": "14TH",
    "FIFTEENTH": "15TH",
    "SIXTEENTH": "16TH",
    "SEVENTEENTH": "17TH",
    "EIGHTEENTH": "18TH",
    "NINETEENTH": "19TH",
    "TWENTIETH": "20TH",
    "STREET": "ST",
    "AV": "AVE",
    "AVENUE": "AVE",
    "ROAD": "RD",
    "DRIVE": "DR",
    "LANE": "LN",
    "CIRCLE": "CIR",
    "SQUARE": "SQ",
    "TERRACE": "TER",
    "CRESCENT": "CRES",
    "PKY": "PKWY",
    "PARKWAY": "PKWY",
    "WALK": "WLK",
    "BL": "BLVD",
    "BOULEVARD": "BLVD",
    "HY": "HWY",
    "HIGHWAY": "HWY",
    "PZ": "PLZ",
    "PLAZA": "PLZ",
    "CORP": "CORPORAL",
}

# Street types whose name may be a number, as in 5TH AVE.
NUMBERED_STREET_TYPES = ("ST", "AVE")
