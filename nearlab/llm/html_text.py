"""Extract the main text of web pages using line-block text density.

Once the markup is stripped, an article is a run of long lines, while menus and other parts of the page are short
lines, links and gaps. Text length summed over a sliding window of lines rises sharply where the article begins and
drops to zero where it ends. A long comment or sidebar also forms a dense region, so the one with the most text is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.llm.html_lines import Line, extract_page_lines
from nearlab.llm.tasks import iter_chunks


@dataclass(frozen=True)
class LineBlockConfig:
    """A `window` of lines is dense if it reaches `surge` characters or, on sparse pages, half the largest window sum."""

    window: int = 3
    surge: int = 300

    def main_lines(self, lines: list[Line]) -> list[str]:
        """Return all lines of the dense region with the most text. Ties go to the first region."""
        texts, lengths = self._lay_out(lines)
        if not any(lengths):
            return []
        # window_sums[i] covers the window that ends at line i.
        window_sums = np.convolve(lengths, np.ones(self.window, int))
        starts, ends = (
            np.flatnonzero(np.diff(window_sums > 0, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        is_dense = np.maximum.reduceat(window_sums, starts) >= min(
            self.surge, window_sums.max() / 2
        )
        best_region = np.argmax(np.add.reduceat(window_sums, starts) * is_dense)
        return [
            text
            for text in texts[starts[best_region] : ends[best_region] - self.window + 1]
            if text
        ]

    def _lay_out(self, lines: list[Line]) -> tuple[list[str], list[int]]:
        """Return texts and weighted lengths, with a blank window between page parts. Headlines always count as dense."""
        texts, lengths = [], []
        for line in lines:
            gap = self.window if line.opens_part else 0
            texts += [""] * gap + [line.text]
            lengths += [0] * gap + [
                line.weight
                * (max(line.length, self.surge) if line.is_headline else line.length)
            ]
        return texts, lengths


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Extract the article from each page (`page_id`, `url`, `html`), returning `page_id`, `url`, `text` and `n_chars`.

    The text has one line per block, headline included, with character references decoded and whitespace collapsed.
    Each row is processed independently and in full, without a shuffle: null ids and urls pass through, duplicate rows
    are preserved, and empty input gives empty output. A null or empty page, or one without an article, gives an empty
    string. Malformed markup never raises; an unterminated tag, comment or script consumes the rest of its page.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "html"):
            texts = [
                "\n".join(config.main_lines(extract_page_lines(page or "")))
                for page in batch["html"].to_pylist()
            ]
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
            )

    return (
        pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            F.col("html").cast("string"),
        )
        .mapInArrow(extract_batches, "page_id bigint, url string, text string")
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
