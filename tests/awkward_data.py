"""Generators for small edge-case input tables that are far dirtier than real data.

All data is synthetic: strings are random combinations of rule keywords, numbers, punctuation,
unusual whitespace and non-ASCII characters, and the CSV files are deliberately malformed.
"""

import random
from datetime import datetime, timedelta

from curbline import vocabulary

_FRAGMENTS = [
    *vocabulary.STREET_END_MARKERS,
    *vocabulary.STREET_WORDS,
    *vocabulary.SUFFIX_LOCALITIES,
    *vocabulary.AIRPORT_CODES,
    *vocabulary.AIRPORT_PREFIXES,
    *[rule.find for rule in vocabulary.STREET_TYPE_ABBREVIATIONS],
    *"0 1 2 3 11 12 13 21 102 111 112 007 37-10 1/2 ٣ 5".split() * 4,
    *"OAK oak Peña É 𝔸 M LI WE RK NY NJ YONK YORK KLYN QUEENS HY BL PZ PX PX1 PX12".split()
    * 2,
    *[
        ", NY",
        ", LI",
        ",",
        ".",
        "-",
        "'",
        '"',
        "\\",
        "$1",
        "%",
        "_",
        "#",
        "NEW YORK",
        "LA GUA",
    ]
    * 2,
]
_SEPARATORS = [" "] * 12 + [
    "",
    "",
    "  ",
    "\t",
    "\u00a0",
    "\u2003",
    "\u0085",
    "\n",
    "\r",
    "\r\n",
]
_FILES = [
    "Acme_a_1.csv",
    "Acme_b_2.csv",
    "ACME_a_1.csv",
    "plain.csv",
    "_x.csv",
    "Ñu Cars_1.csv",
]
_SOURCES = ["Acme"] * 4 + ["ACME", "Bolt", "Bolt", " Bolt", "Ñu/Cars", ""]
_CITIES = ["MANHATTAN"] * 3 + ["NEW YORK CITY", "BRONX", "BRONX", "PEÑA", " ", "", None]
_STREET_NAMES = [
    "OAK ST",
    "OAK AVE",
    "ELM ST",
    "5TH AVE",
    "15TH AVE",
    "PEÑA RD",
    "A",
    "AB",
    "𝔸B ST",
]
_HEADERS = {
    "fielded": ["Date", "Time", "State", "PuFrom", "Address", "Street"],
    "freetext": ["DATE", "TIME", "PICK UP ADDRESS"],
    "citystate": [" date", "time ", "  Street_Address ", "city state"],
}
_DST_TRANSITION = datetime(2024, 3, 10, 2, 30)


def generate_edge_case_tables(seed=0, rows=1500):
    """Generate rows for every input table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return {
        **{
            f"pickups_{layout}": _generate_feed_rows(rng, layout, rows)
            for layout in _HEADERS
        },
        "landing_files": _generate_deliveries(rng, rows // 8),
        "pickup_archive": _generate_archive_rows(rng, rows),
        "reviewed_pairs": [
            (pair_id, _text(rng), _text(rng), rng.choice([True, False, None]))
            for pair_id in range(60)
        ],
        "street_segments": _generate_segments(rng),
        "street_renames": _generate_renames(),
        "place_codes": [
            (
                code,
                f"PIER {code}",
                rng.choice([None, "1 DOCK RD"]),
                rng.choice(_CITIES),
                "NY",
            )
            for code in [
                "",
                "P",
                "PX",
                "PX1",
                "PX12",
                "px",
                "M ",
                "112",
                "É",
                "O'",
                "%",
            ]
        ],
        "rewrite_rules": _rules(rng),
        "pickups_changing": [
            _mutate_row(rng, *row)
            for row in _generate_feed_rows(rng, "citystate", rows)
        ],
    }


def _text(rng):
    if rng.random() < 0.08:
        return rng.choice([None, None, "", "   ", "\t"])
    length = rng.choice([1, 1, 2, 3, 4, 5, 6]) if rng.random() < 0.995 else 300
    text = "".join(
        rng.choice(_SEPARATORS) + rng.choice(_FRAGMENTS) for _ in range(length)
    )
    return rng.choice([str, str, str.lower, str.title])(
        text + rng.choice(["", "", "", " ", "\n"])
    )


def _random_date_and_time(rng, layout):
    year = rng.choice(["2024"] * 20 + ["24", "0000", "0224", "1969", "9999", "20245"])
    month = rng.choice(["3"] * 8 + ["03", "1", "2", "13", "0"])
    day = rng.choice(["10"] * 6 + ["9", "09", "29", "30", "٣"])
    date = f"{year}.{month}.{day}" if layout == "fielded" else f"{month}/{day}/{year}"
    hour = rng.choice(["2"] * 6 + ["02", "1", "3", "0", "12", "13", "23", "24"])
    time = f"{hour}:{rng.choice(['30'] * 6 + ['00', '14', '59', '60', '5'])}"
    if layout == "freetext":
        time += rng.choice(
            [":00 AM"] * 8 + [":59 pm", ":00 PM", ":60 AM", ":00AM", " AM", ":00"]
        )

    def maybe_corrupt(text):
        return rng.choice(
            [text] * 25 + [f"  {text} ", f"{text}\n", f"\t{text}", "", None]
        )

    return [maybe_corrupt(date), maybe_corrupt(time)]


def _fields(rng, layout):
    if rng.random() < 0.3:
        hot_addresses = {
            "fielded": ["NY ", "Manhattan", "1", "OAK ST"],
            "freetext": ["hub 1 Oak St NYC"],
            "citystate": [" 1 OAK ST", " M"],
        }
        return _random_date_and_time(rng, layout) + hot_addresses[layout]
    return _random_date_and_time(rng, layout) + [
        _text(rng) for _ in _HEADERS[layout][2:]
    ]


def _random_arrival_time(rng):
    offset = timedelta(
        days=rng.choice([-20, -9, 0, 1, 7]), microseconds=rng.choice([0, 0, 1, -1])
    )
    return _DST_TRANSITION + offset


def _generate_feed_rows(rng, layout, count):
    rows = [
        (rng.choice(_FILES), _random_arrival_time(rng), *_fields(rng, layout))
        for _ in range(count)
    ]
    return rows + rows[: count // 10]


def _mutate_row(rng, file_name, received_at, date, time, street, locality):
    date = rng.choice(
        [date] * 4 + ["2024-03-10", " 2024-3-7 ", "2024-02-30", "24-03-07"]
    )
    time = rng.choice(
        [time] * 5 + ["2:30 am", "12:05 AM ", "07:15 PM", "13:00 PM", "7:15PM"]
    )
    zip_suffix = rng.choice([""] * 4 + [" 10001", "   07030 ", " 1000", "\t10001"])
    return (
        file_name,
        received_at,
        date,
        time,
        street,
        locality and locality + zip_suffix,
    )


def _format_csv_line(values):
    def format_field(value):
        value = (value or "").replace("\r", "").replace("\n", "")
        return (
            '"' + value.replace('"', '""') + '"'
            if "," in value or '"' in value
            else value
        )

    return ",".join(map(format_field, values))


def _generate_csv_file(rng):
    if rng.random() < 0.08:
        return rng.choice(
            [None, "", "\ufeff", " \r\n\n", "\ufeff \nDATE", "\t", ",", "Date;Time"]
        )
    layout = rng.choice(list(_HEADERS))
    extra_columns = rng.choice(
        [[], [], [], ["Car, unit"], ["time"], ["State"], ["pick up address"], [""]]
    )
    header = _HEADERS[layout] + extra_columns
    column_order = rng.sample(range(len(header)), len(header) - (rng.random() < 0.1))
    lines = [_format_csv_line(header[i] for i in column_order)]
    for _ in range(rng.randrange(8)):
        values = [*_fields(rng, layout), "x"]
        line = _format_csv_line(
            values[i] for i in column_order[: rng.choice([2, 9, 9, 9, 9])]
        )
        lines += rng.choice(
            [[line], [line], [line, line], [f'{line},"",y'], ["", "  ", line]]
        )
    return rng.choice(["", "", "\ufeff", "\n"]) + rng.choice(["\n", "\r\n", "\r"]).join(
        lines
    )


def _generate_deliveries(rng, count):
    names = [*_FILES, *[f"Bolt_{i}.csv" for i in range(count // 4)]]
    files = [
        (rng.choice([_FILES[0], *rng.sample(names, 2)]), _generate_csv_file(rng))
        for _ in range(count)
    ]
    files += rng.sample(files, count // 5)
    ids = rng.sample(range(-50, 10 * count), len(files))
    return [
        (id_, name, _random_arrival_time(rng), text)
        for id_, (name, text) in zip(ids, files, strict=True)
    ]


def _add_typos(rng, text):
    for _ in range(rng.choice([0, 0, 0, 1, 1, 2, 3])):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "A", "K", "Ñ", "1", " "])
            + text[pos + rng.randrange(2) :]
        )
    return text


def _generate_archive_rows(rng, count):
    def generate_record():
        historical_date = rng.choice(
            [datetime(1970, 1, 1), datetime(1582, 10, 10), datetime(224, 3, 1)]
        )
        edge_case_times = [
            _DST_TRANSITION,
            datetime(2024, 1, 31, 23, 58),
            historical_date,
        ]
        base_time = rng.choice(
            [*edge_case_times, datetime(2024, 1, 1) + timedelta(rng.randrange(-20, 30))]
        )
        offset = timedelta(
            minutes=rng.randrange(-150, 150), microseconds=rng.choice([0, 0, 0, 1])
        )
        house_number = rng.choice(
            ["", "- ", "1 ", "2 ", "1-0 ", "1234567890 ", f"{rng.randrange(400)} "]
        )
        street = rng.choice(
            ["1 OAK ST", house_number + _add_typos(rng, rng.choice(_STREET_NAMES))] * 3
            + [None]
        )
        if rng.random() < 0.4:
            street = rng.choice(
                [_text(rng), f"{rng.randrange(400)} {rng.choice(_STREET_NAMES)}"]
            )
        pickup_time = None if rng.random() < 0.03 else base_time + offset
        state = rng.choice(["NY"] * 5 + ["", None])
        return pickup_time, street, rng.choice(_CITIES), state, rng.choice(_SOURCES)

    rows = [generate_record() for _ in range(count)]
    return [
        *rows,
        *rows[: count // 10],
        (_DST_TRANSITION, "1 OAK ST", "MANHATTAN", "NY", "Acme"),
    ]


def _generate_segments(rng):
    def generate_segment(segment_id):
        range_start = rng.choice([None, 0, 1, 2, *rng.sample(range(400), 6)])
        candidate_ends = [(range_start or 0) + length for length in (-5, 0, 9, 60, 60)]
        range_end = rng.choice([None, 2**31 - 1, *candidate_ends])
        coords = [
            rng.choice([None, *rng.sample(range(-900, 900), 15)]) for _ in range(4)
        ]
        name = _add_typos(rng, rng.choice(_STREET_NAMES))
        return (
            segment_id,
            name,
            rng.choice(["MANHATTAN", "BRONX", "PEÑA"]),
            "NY",
            range_start,
            range_end,
            *coords,
        )

    return [generate_segment(segment_id) for segment_id in rng.sample(range(1000), 400)]


def _generate_renames():
    chain = ["OAK ST", *[f"OAK ST {step}" for step in range(9)], "ELM ST", "LAST ST"]
    cycles = [
        ("A", "A"),
        ("5TH AVE", "AB"),
        ("AB", "PEÑA RD"),
        ("PEÑA RD", "X"),
        ("X", "AB"),
    ]
    return [*zip(chain, chain[1:], strict=False), *cycles]


def _rules(rng):
    guard_types = [
        "always",
        "equals",
        "starts",
        "ends",
        "contains",
        "contains",
        "retired",
        "ALWAYS",
    ]
    texts = [
        None,
        "",
        " ",
        "1",
        "ST",
        " ST",
        "AV",
        "OAK",
        "oak",
        "Ñ",
        ".",
        "\\",
        "$1",
        '"',
        "\n",
    ]
    random_rules = [
        (rng.choice(guard_types), *rng.choices(texts, k=3)) for _ in range(25)
    ]
    non_expanding_rules = [
        rule for rule in random_rules if len(rule[3] or "") <= len(rule[2] or "")
    ]
    fixed_rules = [
        ("ends", "LP", "LP", "LOOP"),
        ("ends", "LOOP", "LOOP", "LP"),
        ("contains", "CIR", "CIR", "CIRC"),
        ("equals", "", "", "EMPTY"),
        ("always", None, "  ", " "),
    ]
    rules = non_expanding_rules + fixed_rules
    ids = rng.sample(range(100), len(rules))
    return [
        (id_, rng.randrange(8), *rule) for id_, rule in zip(ids, rules, strict=True)
    ]
