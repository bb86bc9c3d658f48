"""Small edge-case tables with nulls, duplicates, ties, boundary values and malformed text.

All data is synthetic and deliberately corrupted. Values are sampled from short lists so that
keys collide often; rows that share a table's key are always exact duplicates.
"""

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from lotflow.schemas import ATTRIBUTES
from tests.builders import (
    HEADER,
    SITE,
    make_index_page,
    lot,
    make_result_page,
    make_valid_vin,
)

VINS = [make_valid_vin(serial) for serial in range(24)]
INVALID_VINS = [
    "",
    "NO VIN",
    "0" * 17,
    VINS[0][:-1],
    VINS[1] + "7",
    f" {VINS[2]}",
    VINS[3] + "\n",
]
INVALID_VINS += [VINS[4].replace("0", "o"), VINS[5][:-1] + "Z", "VEHICLE ID "]
PRICE_KEYS = list(
    product(["Ka", "K-a", "Él Vo"], ["One", "one", "Not Applicable"], ["2015", "2018"])
)
PRICE_KEYS += [
    ("Ka", "One", year) for year in ("2012", "2021", "Not Applicable", "20 15")
]
LIENHOLDERS = [
    None,
    "",
    "--",
    "Bank",
    "Banq",
    "First  Bank, N.A.",
    "FIRST BANK NA",
    "FIRST BANK N",
]
LIENHOLDERS += [
    "Crédit Uni",
    "Credit Uni",
    'A "quoted" \\ name/]',
    "\U0001f697 Loans\t",
]
VALUES = [None, "", "Not Applicable", "not applicable", "4", "0", "21500.50", " é "]
DAYS = [date(2025, 6, 16) + timedelta(days) for days in (-400, -121, -60, -1, 0, 1, 16)]
TIMES = [datetime(2024, 12, 16) + timedelta(seconds=offset) for offset in (-1, 0, 1)]
TIMES += [
    datetime(2025, 1, 31, 23, 59),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 16),
]
PRICES = [
    "$1,000",
    "$900",
    "$$0$",
    "2,5,00",
    "$ 5",
    "$12.50",
    "-5",
    "",
    "9" * 12,
    "9" * 19,
    "٣",
]
MILEAGES = ["45,000 mi.", "10 mi", "0", "im 7.", "45 miles", "N/A", "1,000mi.,", "8\n"]
HREFS = [
    f"/{name}.pdf"
    for name in (
        "a-061625-bronx",
        "b_07012025_2_queens-bronx",
        "c-7012025-3-Bronx",
        "d-1122025-manhattan-2",
        "e-050369",
        "f-050368-brooklyn",
        "g-20250701",
        "undated",
        "h-01011677",
        "i-02292025",
        "j-0701202599",
        "k-061725",
        "l-061825-queens",
        "m-061925",
    )
]
URLS = [SITE + href for href in HREFS]


def make_edge_case_tables(seed):
    """Generate rows for every input table in random order, with duplicates where allowed."""
    rng = Random(seed)
    tables_with_duplicates = {
        "responses": _make_responses(rng),
        "doc_pages": _make_doc_pages(rng),
        "doc_rows": _make_doc_rows(rng),
        "ledger": _make_ledger(rng),
        "staging": _make_staging(rng),
        "vin_attributes": _make_vin_attributes(rng),
        "decoded": _make_decoded(rng),
        "listing_pages": _make_listing_pages(rng),
        "listing_fields": _make_listing_fields(rng),
    }
    for rows in tables_with_duplicates.values():
        rows += rng.choices(rows, k=len(rows) // 3)
        rng.shuffle(rows)
    return tables_with_duplicates | {
        "index_pages": _make_index_pages(rng),
        "price_aggregates": _make_price_aggregates(rng),
        "price_observations": _make_price_observations(rng),
    }


def _make_index_pages(rng):
    pages = [None, "", "<p>Down"] + [
        make_index_page(*rng.choices(HREFS, k=6)) for _ in range(12)
    ]
    return [
        (page_id, rng.choice("xy"), rng.choice(TIMES), html)
        for page_id, html in enumerate(pages)
    ]


def _make_responses(rng):
    statuses = [200] * 8 + [399, 400, None]
    content_types = ["application/pdf"] * 5 + [
        "x application/pdf; y",
        "Application/PDF",
        None,
    ]
    headers = [None, None, "", "inline", "filename=", 'a; filename="x"; filename=y']
    return [
        (
            url,
            *map(
                rng.choice,
                [TIMES, statuses, content_types, headers, [None, b"", b"%PDF-"]],
            ),
        )
        for url in URLS[:-1] + ["no-slash"]
    ]


def _make_doc_pages(rng):
    words = [
        "7",
        "105",
        "1959",
        "2029",
        "é12",
        "a_12",
        "VW",
        "ka",
        "él vo",
        "K-A",
        "ABC1234",
    ]

    def make_line():
        vin = rng.choice(VINS + INVALID_VINS)
        suffix = rng.choice([" --", " Bank \r", f" One {vin} Two", "", "_"])
        return rng.choice(" \t").join([*rng.choices(words, k=4), vin]) + suffix

    def make_text():
        return rng.choice([None, "", *["\n".join(make_line() for _ in range(4))] * 4])

    return [
        (url, page_no, make_text())
        for url in rng.sample(URLS, 11)
        for page_no in (1, 2, 9000)
    ]


def _make_doc_rows(rng):
    headers = [HEADER] * 5 + [
        HEADER[::-1],
        ["VEHICLE ID", None, "#", "#"],
        [*HEADER, "X"],
        None,
    ]

    def make_cells():
        numbers = rng.choices(["007", "12", "12A", " 3", "+4", "1234567890", None], k=2)
        vin = rng.choice([*VINS[:6], "", None])
        full_row = [*numbers, "Ka", rng.choice(["ABC1234", None]), "VW", vin, "Bank"]
        return rng.choice(
            [full_row] * 5
            + [full_row[:6], full_row[:3], [*full_row, "x"], HEADER, [], None]
        )

    rows = []
    for url in rng.sample(URLS, 11):
        rows += [(url, 0, rng.choice(headers))] + [
            (url, row_no, make_cells()) for row_no in range(1, 8)
        ]
    return rows


def _make_ledger(rng):
    statuses = ["loaded_url", "Loaded_url", "HTTPError", "ValueError"]
    urls = rng.sample(URLS, 5) + ["gone"]
    return [tuple(map(rng.choice, [urls, statuses, TIMES])) for _ in range(10)]


def _make_staging(rng):
    column_values = [
        [None, 1, 2, 10],
        [None, 15, 2015, 2018],
        [None, "", "k", "KA", "él", "El"],
        [None, "NO PLATE", *[f"ab-{number}" for number in range(30)], "AB 1"],
        [None, "", "NY", "n.y.", "NJ"],
        VINS + INVALID_VINS,
        LIENHOLDERS,
        DAYS,
        [None, "bronx", "queens"],
        [1, 2],
        rng.sample(URLS, 4),
    ]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(120)]
    for url, lot_count in {
        "three": 3,
        "same": 3,
        "four": 4,
        "five": 5,
        "six": 6,
    }.items():
        rows += [lot(vin, auction_date=DAYS[0], url=url) for vin in VINS[:lot_count]]
    return rows


def _make_vin_attributes(rng):
    variables = [
        *ATTRIBUTES.values(),
        None,
        "",
        "vin",
        "VIN",
        "TRIM",
        "trim",
        "a.b `c`",
        "x" * 90,
    ]
    return [
        (vin, position, rng.choice(variables), rng.choice(VALUES))
        for vin in rng.sample(VINS + INVALID_VINS, 28)
        for position in range(1, rng.choice([2, 20, 20]))
    ]


def _make_decoded(rng):
    rows = []
    for vin in rng.sample(VINS + INVALID_VINS, 25):
        make, model, year = rng.choice(
            [*PRICE_KEYS, (None, "One", "2015"), ("Ka", "One", None)]
        )
        rows.append((vin, year, make, model, *rng.choices(VALUES, k=10)))
    return rows


def _make_listing_pages(rng):
    def make_page():
        prices = rng.choices(PRICES, k=rng.randrange(6))
        return make_result_page(prices, rng.choices(MILEAGES, k=rng.randrange(6)))

    pages = [None] + [make_page() for _ in range(50)]
    return [
        (page_id, *rng.choice(PRICE_KEYS), rng.choice(TIMES), html)
        for page_id, html in enumerate(pages)
    ]


def _make_listing_fields(rng):
    rows = []
    for page_id in range(70):
        key, page_time = rng.choice(PRICE_KEYS), rng.choice(TIMES)
        positions = range(7) if page_id % 4 else [0, 1, 31, 32, 63, 64, 127]
        for field, texts in {
            "price": PRICES,
            "mileage": MILEAGES,
            "Price": PRICES,
        }.items():
            fetched_at = rng.choice([page_time] * 9 + [TIMES[0]])
            weighted_texts = [*texts, *texts[:3] * 3, None]
            rows += [
                (page_id, *key, fetched_at, field, pos, rng.choice(weighted_texts))
                for pos in rng.sample(positions, rng.randrange(8))
            ]
    return rows


def _make_price_aggregates(rng):
    medians = [0.0, 900.5, 900.5, 4000.0]
    timestamps = [None, *TIMES]
    return [
        (
            *key,
            9000,
            0,
            rng.choice(medians),
            None,
            5,
            *map(rng.choice, [[None, 7.5], timestamps]),
        )
        for key in rng.sample(PRICE_KEYS, 13)
    ]


def _make_price_observations(rng):
    prices = [0, 499, 500, 900, 1000, 500_000, 500_001, 10**12, *range(2000, 2100, 4)]
    mileages = [
        -1,
        0,
        10,
        10_000,
        10_001,
        24_999,
        25_000,
        40_000,
        45_000,
        500_000,
        500_001,
    ]
    offers = {
        (*key, rng.choice(prices), rng.choice(mileages))
        for key in PRICE_KEYS[:12]
        for _ in range(rng.choice([1, 7, 8, 60]))
    }
    return [(*offer, rng.choice(TIMES)) for offer in sorted(offers)]
