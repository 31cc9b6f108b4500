"""Extracting the main text of web pages."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ovenhouse.llm.page_blocks import block_features, label_blocks, page_blocks

WEIGHTS = os.path.join(os.path.dirname(__file__), "page_blocks.npz")
_PAGES_AT_ONCE = 256


def load_weights(path: str = WEIGHTS) -> dict[str, np.ndarray]:
    with np.load(path) as stored:
        return dict(stored)


def main_texts(pages: list[str], weights: dict[str, np.ndarray]) -> list[str]:
    """Each page's main text: its blocks that the network accepts, one to a line."""
    found = [page_blocks(p) for p in pages]
    labels = label_blocks(weights, [block_features(f) for f in found])
    return ["\n".join(b.text for b, main in zip(f, own, strict=True) if main) for f, own in zip(found, labels, strict=True)]


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the markup.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments
    are left out.  A null or empty page has an empty text.  The text column comes
    last; another column of its name is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    chosen = pages.select(*kept, html_col)
    schema = T.StructType([*chosen.schema.fields[:-1], T.StructField(text_col, T.StringType())])
    weights = pages.sparkSession.sparkContext.broadcast(load_weights())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _PAGES_AT_ONCE):
                rows = batch.slice(at, _PAGES_AT_ONCE)
                texts = main_texts([p or "" for p in rows.column(len(kept)).to_pylist()], weights.value)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return chosen.mapInArrow(task, schema)
