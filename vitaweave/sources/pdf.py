"""Built-in PDF decoder for clusters with the optional ``pdfplumber`` package installed.

The package is imported lazily, so folders of plain-text CVs don't need it.
"""

from __future__ import annotations

import io
from itertools import groupby
from operator import itemgetter

import numpy as np

from vitaweave.sources.folder import DecodedPdf

IMAGE_DPI = 72


def decode_pdf(content: bytes) -> DecodedPdf:
    """Extract text and font spans from every page, plus word boxes and a grayscale raster from the first."""
    import pdfplumber

    with pdfplumber.open(io.BytesIO(content)) as pdf:
        first_page = pdf.pages[0]
        grayscale = np.asarray(
            first_page.to_image(resolution=IMAGE_DPI).original.convert("L")
        )
        return DecodedPdf(
            pages=[
                _build_page_row(page_no, page) for page_no, page in enumerate(pdf.pages)
            ],
            words=[_build_word_row(word) for word in first_page.extract_words()],
            raster=[
                {"page_no": 0, "y": y, "pixels": pixels}
                for y, pixels in enumerate(grayscale.tolist())
            ],
        )


def _build_page_row(page_no: int, page) -> dict:
    font_key = itemgetter("fontname", "size")
    lines = [
        {
            "spans": [
                {"font": font, "size": size}
                for (font, size), _ in groupby(line["chars"], font_key)
            ]
        }
        for line in page.extract_text_lines()
    ]
    return {
        "page_no": page_no,
        "text": page.extract_text(),
        "width": float(page.width),
        "height": float(page.height),
        "blocks": [{"lines": lines}],
    }


def _build_word_row(word: dict) -> dict:
    return {
        "page_no": 0,
        "word": word["text"],
        "x0": word["x0"],
        "x1": word["x1"],
        "y_top": word["top"],
        "y_bottom": word["bottom"],
    }
