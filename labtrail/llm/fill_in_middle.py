"""Fill-in-the-middle training texts: a document is cut in three and its middle moved to the end.

The three parts change places inside one buffer: the markers go in at the cuts,
and two neighbouring blocks swap by three reversals (each block by itself, then
both together).  The same rotation read backwards restores the text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from labtrail.llm.text import text_or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Markers:
    """What stands before the prefix, the suffix and the middle.

    Each must begin with a character that occurs nowhere else in any of them, so that
    text beside a marker can't be taken for one.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        for marker in astuple(self):
            if not marker or sum(m.count(marker[0]) for m in astuple(self)) != sum(m[:1] == marker[0] for m in astuple(self)):
                raise ValueError(f"a marker may hold its first character only once: {marker!r}")
        if len(set(astuple(self))) < 3:
            raise ValueError("the three markers must differ")

    def encoded(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.suffix.encode(), self.middle.encode()


def reverse(data: bytearray, start: int, end: int) -> None:
    part = data[start:end]
    part.reverse()
    data[start:end] = part


def rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the blocks ``start:middle`` and ``middle:end`` of the buffer."""
    reverse(data, start, middle)
    reverse(data, middle, end)
    reverse(data, start, end)


def line_ends(text: bytes) -> np.ndarray:
    """Where each line of a UTF-8 text ends; a last line without a line feed counts."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def characters(text: bytes) -> int:
    """The number of code points of a UTF-8 text."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def rearrange(text: bytes, first: int, second: int, form: str, markers: tuple[bytes, bytes, bytes]) -> bytes:
    """The text with its middle, ``first:second``, moved to the end.

    ``psm`` gives prefix, suffix, middle and ``spm`` suffix, prefix, middle, each
    behind its marker.
    """
    before, after, between = markers
    data = bytearray(text)
    data[second:second] = after
    data[first:first] = between
    data[0:0] = before
    middle = first + len(before)
    suffix = second + len(before) + len(between)
    rotate(data, middle if form == PSM else 0, suffix, len(data))
    return bytes(data)


def put_back(output: bytes, form: str, markers: tuple[bytes, bytes, bytes]) -> bytes:
    """The text that ``rearrange`` made ``output`` from."""
    before, after, between = markers
    data = bytearray(output)
    if form == PSM:
        # The suffix stands before the middle and goes behind it.
        rotate(data, data.index(after), data.index(between), len(data))
    else:
        # The suffix stands before everything else.
        rotate(data, 0, data.index(before), len(data))
    suffix = data.index(after)
    del data[suffix : suffix + len(after)]
    middle = data.index(between)
    del data[middle : middle + len(between)]
    del data[: len(before)]
    return bytes(data)


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 that depend only on the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    percent: int = 100,
    spm_percent: int = 50,
    markers: Markers = Markers(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document as a fill-in-the-middle text: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    A text is cut between two of its ``n`` lines, at places that its id and ``seed``
    draw; any of the three parts may be empty.  ``percent`` of the documents are
    rearranged, ``spm_percent`` of those with the suffix first (``form`` ``spm``, else
    ``psm``).  The others, empty texts and texts that hold a marker already stay as
    they are (``plain``, without part lengths).  Lengths are in code points.

    A null text counts as empty.  Repeated rows are treated alike, and all rows with a
    null id draw the same numbers.  An empty table gives an empty result.
    """
    signs = markers.encoded()

    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, h1, h2, h3, h4 in zip(batch["text"], batch["h1"], batch["h2"], batch["h3"], batch["h4"]):
                ends = line_ends(text)
                n = len(ends)
                if not text or h3 % 100 >= percent or any(s in text for s in signs):
                    rows.append((n, PLAIN, None, None, text))
                    continue
                first, second = (int(ends[k - 1]) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
                form = SPM if h4 % 100 < spm_percent else PSM
                sizes = characters(text[:first]), characters(text[first:second])
                rows.append((n, form, *sizes, rearrange(text, first, second, form, signs)))
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            sizes = {c: out[c].astype("Int64") for c in ("prefix_chars", "middle_chars")}
            yield out.assign(row=batch["row"].to_numpy(), **sizes)[["row", "n", "form", "prefix_chars", "middle_chars", "output"]]

    # The id travels as text: whole numbers beside a null would be rounded.
    texts = docs.select(
        F.col(id_col).cast("string").alias("row"), text_or_empty(text_col).cast("binary").alias("text"), *_draws(id_col, seed)
    )
    done = texts.mapInPandas(transform, "row string, n long, form string, prefix_chars long, middle_chars long, output binary")
    return done.select(
        F.col("row").cast(docs.schema[id_col].dataType).alias("doc_id"),
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.col("output").cast("string").alias("output"),
    )


def restore_texts(rearranged: DataFrame, markers: Markers = Markers()) -> DataFrame:
    """The rows of ``fill_in_middle`` with the original ``text``, rebuilt from ``output`` and ``form`` alone."""
    signs = markers.encoded()

    @F.pandas_udf("binary")
    def restore(output: pd.Series, form: pd.Series) -> pd.Series:
        return pd.Series([o if f == PLAIN else put_back(o, f, signs) for o, f in zip(output, form)], dtype=object)

    return rearranged.withColumn("text", restore(F.col("output").cast("binary"), "form").cast("string"))
