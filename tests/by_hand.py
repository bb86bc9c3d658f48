"""Naive reference implementations for results that have no SQL definition."""

from fractions import Fraction
from itertools import groupby

from lotflow.sources.pdf import read_plain_pdf

PDF_BODIES_SQL = """
    SELECT DISTINCT url, content FROM responses JOIN validate_responses USING (url)
    WHERE content IS NOT NULL AND reject_reason IS NULL
"""


def group_in_reading_order(items, get_y, get_x):
    ordered = sorted(items, key=lambda item: (-get_y(item), get_x(item)))
    return [list(group) for _, group in groupby(ordered, key=get_y)]


def reference_pdf_layout(reference_db):
    """Compute the expected page texts and table rows of a dataset's PDFs in plain Python."""
    page_rows, table_rows = [], []
    for url, content in reference_db.rows(PDF_BODIES_SQL):
        try:
            pages = read_plain_pdf(content)
        except ValueError:
            page_rows.append((url, 0, None, "Unreadable"))
            continue
        table = []
        for page_no, page in enumerate(pages, start=1):
            lines = group_in_reading_order(
                page.pieces, lambda span: span.y, lambda span: span.x
            )
            text = "\n".join(" ".join(span.text for span in line) for line in lines)
            page_rows.append((url, page_no, text, None))
            for boxes in group_in_reading_order(
                page.boxes, lambda box: box.bottom, lambda box: box.left
            ):
                table.append([get_text_in_box(box, sum(lines, [])) for box in boxes])
        table_rows += [(url, row_no, cells) for row_no, cells in enumerate(table)]
    return page_rows, table_rows


def get_text_in_box(box, spans):
    texts = [
        s.text
        for s in spans
        if box.left <= s.x < box.right and box.bottom <= s.y < box.top
    ]
    return " ".join(texts) if texts else None


def reference_sigma_clip(values):
    remaining, iterations = values, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                iterations,
                len(values) - len(remaining),
                len(remaining),
                min(remaining),
                max(remaining),
                float(mean),
            )
        remaining, iterations = inliers, iterations + 1
