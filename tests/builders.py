"""Builders for small synthetic test inputs: tables, VINs, lots, pages and PDF files."""

import zlib
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from lotflow import schemas
from lotflow.clock import DEFAULT_RUN_TIME
from tests.comparing import to_arrow_table

RUN_TIME = DEFAULT_RUN_TIME
# The oldest price timestamp that still counts as fresh at the run time.
CUTOFF = datetime(2024, 12, 16)
PRICE_KEY = ("Ka", "One", "2015")
SITE = "https://notices.example"
HEADER = ["#", "YEAR", "MAKE", "PLATE#", "ST", "VEHICLE ID", "LIENHOLDER"]
INPUT_TABLES = (
    *schemas.FEED_SCHEMAS,
    "ledger",
    "staging",
    "decoded",
    "price_aggregates",
    "price_observations",
)
# Disable partition coalescing and automatic broadcasts so that small inputs run like large ones.
MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Stop(Exception):
    """A simulated crash."""


def write_rows(path, table_name, rows):
    pq.write_table(to_arrow_table(rows, schemas.TABLE_SCHEMAS[table_name]), path)


def write_tables(folder, **tables):
    """Write every input table to `folder`; omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_rows(Path(folder, f"{name}.parquet"), name, tables.get(name, []))
    return str(folder)


def make_valid_vin(serial):
    """Build a synthetic numeric VIN with a correct check digit."""
    digits = f"123456780{serial:08d}"
    weights = [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]
    total = sum(int(digit) * weight for digit, weight in zip(digits, weights))
    return digits[:8] + "0123456789X"[total % 11] + digits[9:]


def lot(vin, **fields):
    """Build a staged lot for an upcoming auction."""
    return {
        "vin": vin,
        "auction_date": date(2025, 7, 1),
        "location_order": 1,
        "url": "u",
    } | fields


def make_vehicle(vin, key=PRICE_KEY, **fields):
    """Build a decoded row with a price key."""
    return {"vin": vin} | dict(zip(("make", "model", "model_year"), key)) | fields


def aggregate(key=PRICE_KEY, price=100, updated=CUTOFF):
    """Build the price aggregate row for a key with a single price."""
    return (*key, price, price, float(price), None, None, None, updated)


def scrape(scrape_id, scraped_at, prices, mileages=()):
    """Build the rows for one search's scraped price and mileage strings."""
    return [
        (
            scrape_id,
            *PRICE_KEY,
            scraped_at,
            field,
            pos,
            None if text is None else str(text),
        )
        for field, texts in {"price": prices, "mileage": mileages}.items()
        for pos, text in enumerate(texts)
    ]


def response(url, **fields):
    """Build the response row for a successful download."""
    defaults = {
        "fetched_at": RUN_TIME,
        "status_code": 200,
        "content_type": "application/pdf",
    }
    return {"url": url} | defaults | fields


def make_index_page(*hrefs):
    links = "".join(f'<a href="{href}">x</a>' for href in hrefs)
    return f'<div class="abstract">{links}</div>'


def make_result_page(prices, mileages):
    fragments = [
        f'<div class="badge__label label--price">{text}</div>' for text in prices
    ]
    fragments += [
        f'<p class="info mileageDate"><span class=mileage>{text}</p>'
        for text in mileages
    ]
    return "".join(fragments)


def draw_text(x, y, text):
    escaped = text.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
    return f"BT /F1 8 Tf {x} {y} Td ({escaped}) Tj ET"


def draw_table(rows, ruled=True):
    """Return drawing commands for a table of cells 100 wide by 14 high; `None` is an empty cell."""
    commands = []
    for row_no, row in enumerate(rows):
        for cell_no, text in enumerate(row):
            x, y = 30 + 100 * cell_no, 500 - 14 * row_no
            if ruled:
                commands.append(f"{x} {y} 100 14 re S")
            if text is not None:
                commands.append(draw_text(x + 2, y + 4, text))
    return commands


def make_pdf(*pages, compress=False):
    """Build a PDF file from one list of drawing commands per page."""
    page_refs = " ".join(f"{3 + 2 * index} 0 R" for index in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        f"<< /Type /Pages /Kids [{page_refs}] >>".encode(),
    ]
    for commands in pages:
        content = "\n".join(commands).encode("cp1252")
        data = zlib.compress(content) if compress else content
        stream_filter = b"/Filter /FlateDecode" if compress else b""
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d %s >>\nstream\n%s\nendstream"
            % (len(data), stream_filter, data)
        )
    body = b"%PDF-1.4\n"
    xref = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for number, content in enumerate(objects, start=1):
        xref += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (number, content)
    return (
        body
        + xref
        + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % len(body)
    )
