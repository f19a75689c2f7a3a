"""Extract the main text of web pages using text-to-tag ratios.

Article content has a high text-to-tag ratio and boilerplate a low one. Per-line ratios are
smoothed with a Gaussian kernel, and two-means clustering sets the threshold above which a line is
content. See Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios", WWW 2010.

Two refinements improve boundary detection. First, link text and lines marked up as boilerplate
count as having no text. Second, the block enclosing the content lines is selected as the region,
so its headings and short paragraphs are also kept.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from larder.llm.intake.html_lines import read_lines
from larder.llm.intake.html_regions import eligible_lines, select_region
from larder.llm.support.columns import map_texts


def extract_main_text(pages: DataFrame, *, sigma: float = 1.0) -> DataFrame:
    """Add `text`, the article extracted from the full `html`, and `n_chars`, its code point count.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. `sigma` is the smoothing width, in lines. No shuffle is required.

    Null or empty pages and pages without an article produce empty text. Malformed HTML is parsed
    on a best-effort basis. Ties between blocks are broken by document order. All rows, including
    duplicates, are preserved, and existing columns with the output names are overwritten. An empty
    input produces an empty result.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, sigma) for html in batch.to_pylist()], pa.string()
        )

    extracted_df = pages.withColumn("text", map_texts(extract_batch, "html", "string"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    lines, blocks = read_lines(html)
    eligible = eligible_lines(lines, blocks)
    ratios = (
        np.array([line.prose_chars / max(line.tags, 1) for line in lines]) * eligible
    )
    if not ratios.any():
        return ""
    # Use a log scale so that one very long paragraph does not form its own cluster.
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    threshold = min(two_means_threshold(smoothed), smoothed[ratios > 0].max())
    dense_indices = np.flatnonzero((smoothed >= threshold) & (ratios > 0)).tolist()
    return " ".join(line.text for line in select_region(lines, eligible, dense_indices))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the threshold between two clusters, with the lower centroid fixed at zero.

    Fixing the centroid avoids dropping the lowest-density lines of a page with no boilerplate.
    """
    descending = np.sort(values)[::-1]
    cumulative_sums = np.cumsum(descending)
    upper_size = np.argmax(cumulative_sums**2 / np.arange(1, len(values) + 1)) + 1
    return cumulative_sums[upper_size - 1] / upper_size / 2
