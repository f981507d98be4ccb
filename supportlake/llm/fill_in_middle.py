"""Fill-in-the-middle texts: a model learns to write the middle of a text from what comes before and after it.

Each text is cut into prefix, middle and suffix. Sentinels are put before the
parts in their buffer, which is then put in the order of the text's form by
rotating blocks in place: reverse the first block, reverse the second, reverse
both together. The same rotations, taken back in reverse order, give the text
again exactly. Cuts and forms depend on the document's id only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"


def rotate(block: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring stretches [start, middle) and [middle, end)."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        block[a:b] = block[a:b][::-1]


@dataclass(frozen=True)
class Format:
    """Sentinels of the three parts, the share of texts that stay plain, and that of suffix-first texts among the others."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    plain_percent: int = 10
    suffix_first_percent: int = 20
    seed: int = 1

    @property
    def sentinels(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.middle.encode(), self.suffix.encode()

    def draw(self, doc_id: int | None) -> list[int]:
        """Four numbers below 2**32 that depend on the id and the seed."""
        digest = sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]

    def apply(self, doc_id: int | None, text: bytes) -> tuple[str, int, int | None, int | None, bytes]:
        """(form, characters, those of the prefix, those of the middle, new text) of a text in UTF-8."""
        begins = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
        n = len(begins)
        one, other, plain, first = self.draw(doc_id)
        if not n or any(s in text for s in self.sentinels) or plain % 100 >= 100 - self.plain_percent:
            return PLAIN, n, None, None, text
        low, high = sorted((one % (n + 1), other % (n + 1)))
        a, b = (int(begins[k]) if k < n else len(text) for k in (low, high))
        block, (prefix, middle, suffix) = bytearray(text), self.sentinels
        for at, sentinel in ((b, suffix), (a, middle), (0, prefix)):
            block[at:at] = sentinel
        a += len(prefix)
        b += len(prefix) + len(middle)
        rotate(block, a, b, len(block))
        form = PREFIX_FIRST
        if first % 100 < self.suffix_first_percent:
            form = SUFFIX_FIRST
            rotate(block, 0, a, a + len(block) - b)
        return form, n, low, high - low, bytes(block)

    def invert(self, form: str, output: bytes) -> bytes:
        """The text that ``apply`` was given."""
        if form == PLAIN:
            return output
        block, (prefix, middle, suffix) = bytearray(output), self.sentinels
        if form == SUFFIX_FIRST:
            rotate(block, 0, block.index(prefix), block.index(middle))
        a = block.index(suffix)
        rotate(block, a, block.index(middle), len(block))
        for sentinel in (suffix, middle, prefix):
            at = block.index(sentinel)
            del block[at:at + len(sentinel)]
        return bytes(block)


def transform(docs: DataFrame, form: Format = Format()) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row; ``n`` counts the text's characters.

    Empty and null texts, texts that hold a sentinel, and the share set aside
    stay plain, without lengths of parts. Rows with one id are cut by the same
    numbers; a null id counts as an empty text. Other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1_000) for i in range(0, len(batch), 1_000)):
                ids = part.column(0)
                cut = [form.apply(i, text or b"") for i, text in zip(ids.to_pylist(), part.column(1).cast(pa.binary()).to_pylist())]
                forms, n, before, within, texts = zip(*cut)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(forms), pa.array(before, pa.int64()), pa.array(within, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return own.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(cut: DataFrame, form: Format = Format()) -> DataFrame:
    """The rows of ``transform`` with a column ``restored``: the original text, from output and form alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1_000) for i in range(0, len(batch), 1_000)):
                texts = [form.invert(f, text) for f, text in zip(part.column("form").to_pylist(), part.column("output").cast(pa.binary()).to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*part.schema.names, "restored"])

    kept = cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")
    return kept.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, restored string")
