"""Quality rules on compression: reject text that is too repetitive or that barely compresses.

Every whole document, and every fixed-size chunk of it, is compressed with
Zstandard. Repetitive text compresses far better than prose and noise far
worse, but short text always compresses badly, so the accepted band of
ratios (compressed size over size) depends on the length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm import byte_text
from playstats.session import table_path

# Characters that count as symbols.
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Accepted compression ratios of texts of at least ``min_bytes`` bytes.

    ``highest_wide``, if given, is the upper limit of texts in which over a
    quarter of the bytes belong to characters outside ASCII.
    """

    min_bytes: int
    lowest: float
    highest: float
    highest_wide: float | None = None


# The upper limits lie between prose and noise of the same length. Latin prose
# has a ratio of about 0.7 at 256 bytes, 0.55 at 1 kB and 0.4 at 16 kB; base64
# goes from 0.94 to 0.76 and random letters from 0.9 to 0.72, or to 0.6 in one
# case. Chinese prose is as dense as random characters below 1 kB and clearly
# less so from 2 kB on. Texts below the first length say too little about their
# content and are not judged.
BANDS = (
    Band(256, 0.20, 0.87, 0.98),
    Band(320, 0.20, 0.83, 0.98),
    Band(384, 0.20, 0.81, 0.98),
    Band(448, 0.20, 0.80, 0.98),
    Band(512, 0.20, 0.78, 0.92),
    Band(640, 0.20, 0.77, 0.92),
    Band(768, 0.20, 0.75, 0.85),
    Band(1024, 0.16, 0.70, 0.75),
    Band(1536, 0.16, 0.65, 0.74),
    Band(2048, 0.16, 0.60, 0.71),
    Band(4096, 0.12, 0.58, 0.70),
    Band(16384, 0.08, 0.55, 0.69),
)

_STATS = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint>"
_RATIOS = "struct<ratio:double,worst_low:double,worst_high:double,bad_chunk_share:double,in_band:boolean>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_WORD = ~byte_text.SPACE
_REPEAT_WINDOW = 5


def _duplicate_lines(data: np.ndarray) -> int:
    lines = [line for line in data.tobytes().split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _base_stats(data: np.ndarray) -> tuple[int, int, int, int, int]:
    words = byte_text.word_hashes(data, _WORD)
    characters = int(np.count_nonzero(_WORD[data] & ((data & 0xC0) != 0x80)))
    windows = byte_text.window_hashes(words, _REPEAT_WINDOW)
    starts = np.flatnonzero(byte_text.repeated(windows))
    repeats = int(byte_text.covered(starts, _REPEAT_WINDOW, len(words)).sum())
    return len(words), characters, int(_IS_SYMBOL[data].sum()), _duplicate_lines(data), repeats


def text_stats(texts: pa.Array) -> pa.Array:
    """Counts of words, their characters, symbols, repeated lines and words in repeated five-word windows."""
    columns = np.array([_base_stats(data) for data in byte_text.byte_arrays(texts)], np.int64).reshape(-1, 5)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return pa.StructArray.from_arrays([pa.array(columns[:, i]) for i in range(5)], names)


def _limits(data: np.ndarray, bands: tuple[Band, ...]) -> tuple[float, float] | None:
    """Lowest and highest accepted ratio of a text, or None if it is too short to be judged."""
    band = next((band for band in reversed(bands) if len(data) >= band.min_bytes), None)
    if band is None:
        return None
    wide = band.highest_wide is not None and 4 * np.count_nonzero(data & 0x80) > len(data)
    return band.lowest, band.highest_wide if wide else band.highest


def compression(text: F.Column, bands: tuple[Band, ...] = BANDS, chunk_bytes: int = 4096,
                max_bad_chunks: float = 0.2, level: int = 3) -> F.Column:
    """Judge a text by its compression.

    Gives the ratio of the whole text, the lowest and highest ratio of its
    chunks, the share of chunks outside their band, and ``in_band``: whether
    the whole text lies in its band and at most ``max_bad_chunks`` of the
    chunks lie outside theirs. Chunks count by their bytes, so that a short
    rest at the end weighs little. Null, empty and very short texts have no band
    and pass, with null ratios where there is nothing to compress.
    """

    def judge(compressor: zstandard.ZstdCompressor, data: np.ndarray):
        if not len(data):
            return None, None, None, 0.0, True
        raw = data.tobytes()
        ratio = len(compressor.compress(raw)) / len(raw)
        limits = _limits(data, bands)
        in_band = limits is None or limits[0] <= ratio <= limits[1]
        if len(raw) <= chunk_bytes:
            return ratio, ratio, ratio, float(not in_band), in_band
        ratios, bad, judged = [], 0, 0
        for start in range(0, len(raw), chunk_bytes):
            chunk = raw[start:start + chunk_bytes]
            limits = _limits(data[start:start + chunk_bytes], bands)
            if limits is None:
                continue
            judged += len(chunk)
            ratios.append(len(compressor.compress(chunk)) / len(chunk))
            bad += 0 if limits[0] <= ratios[-1] <= limits[1] else len(chunk)
        share = bad / judged if judged else 0.0
        return ratio, min(ratios, default=ratio), max(ratios, default=ratio), share, in_band and share <= max_bad_chunks

    @F.arrow_udf(_RATIOS)
    def judge_all(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=level)
        rows = [judge(compressor, data) for data in byte_text.byte_arrays(texts)]
        names = ["ratio", "worst_low", "worst_high", "bad_chunk_share", "in_band"]
        types = [pa.float64()] * 4 + [pa.bool_()]
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names)

    return judge_all(text)


def apply_quality_rules(docs: DataFrame, text_col: str = "text", min_words: int = 10,
                        max_repeat_pct: int = 20) -> DataFrame:
    """Add the text statistics, the compression figures and the verdict to every document.

    A document fails the base rules with fewer than ``min_words`` words or
    with more than ``max_repeat_pct`` percent of its words in repeated
    five-word windows. It is kept if it passes those and its compression lies
    in band. A null text has no words. Added columns replace columns of the
    same name.
    """
    judged = docs.withColumns({"_stats": F.arrow_udf(text_stats, _STATS)(F.col(text_col)), "_zstd": compression(F.col(text_col))})
    failed = (F.col("_stats.n_words") < min_words) | (
        100 * F.col("_stats.n_repeat_words") > max_repeat_pct * F.col("_stats.n_words"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (judged
            .withColumns({name: F.col(f"_stats.{name}") for name in names} | {
                "base_failed": failed,
                "kept": ~failed & F.col("_zstd.in_band"),
                "compression_ratio": F.col("_zstd.ratio"),
                "lowest_chunk_ratio": F.col("_zstd.worst_low"),
                "highest_chunk_ratio": F.col("_zstd.worst_high"),
                "bad_chunk_share": F.col("_zstd.bad_chunk_share")})
            .drop("_stats", "_zstd"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the compression verdict of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return apply_quality_rules(docs).drop("text")
