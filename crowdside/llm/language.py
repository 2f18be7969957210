"""Compression-based language identification.

Each language is modelled by a Zstandard raw-content dictionary, that is, plain text in that
language. A text is assigned the language whose dictionary compresses it best (Benedetto et al.,
"Language Trees and Zipping", 2002), and is rejected if the margin over the runner-up is too small.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdside.functions.binding import literal_map
from crowdside.llm.corpus import with_batch_columns, valid_utf8_text
from crowdside.llm.words import mask_non_letters

UNDETERMINED = "und"

# Compress in chunks, since a long text would mostly match itself rather than the dictionary. This
# weights all parts of the text equally and keeps margins comparable across text lengths.
_CHUNK_BYTES = 2048
_COMPRESSION_LEVEL = 5

# Zstandard stores barely compressible chunks raw, regardless of the dictionary. Appending
# compressible padding prevents that.
_CHUNK_PADDING = bytes(32)


def fit_dictionaries(
    labelled_df: DataFrame, sample_rows: int = 128, max_languages: int = 500
) -> dict[str, bytes]:
    """Build one dictionary per ``lang`` in ``labelled_df``, most frequent language first.

    Each dictionary holds at most ``sample_rows`` distinct, untruncated texts, sampled by a hash of
    the text alone. Rows with a null ``lang`` or no letters are ignored. Raises ``ValueError`` if
    there are more than ``max_languages`` labels.
    """
    df = labelled_df.select(
        F.col("lang").cast("string").alias("lang"), valid_utf8_text().alias("text")
    )
    df = df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    df = df.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1 << 62)))
    lang_counts = (
        df.groupBy("lang").agg(F.approx_count_distinct("draw")).take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")

    # Pre-sample so each language shuffles only a few times the sample size, however large it is.
    sample_fractions = literal_map(
        {lang: 4 * sample_rows / count for lang, count in lang_counts}, "double"
    )
    sample_df = (
        df.where(F.col("draw") / (1 << 62) < sample_fractions[F.col("lang")])
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("place") <= sample_rows)
    )
    texts_by_lang = defaultdict(list)
    for lang, _, text in sorted(sample_df.select("lang", "place", "text").collect()):
        texts_by_lang[lang].append(text)
    langs_by_frequency = sorted(texts_by_lang, key=dict(lang_counts).get, reverse=True)
    return {
        lang: _normalize_text(" ".join(texts_by_lang[lang]))
        for lang in langs_by_frequency
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on each row's full text.

    ``lang_pred`` is the language that best compresses the text's lowercased words; ties go to the
    first in ``dictionaries``. ``score``, from 0 to 1, is the fraction of bytes saved relative to
    the runner-up. With only one language, its reversed dictionary serves as the baseline. A text is
    ``rejected`` when its score is below ``min_margin``. Null texts, texts with no letters, and all
    texts when ``dictionaries`` is empty get ``und`` with a score of 0 and are rejected. Rows are
    classified independently, so ``doc_id`` may be null or duplicated.
    """
    languages = list(dictionaries)
    contents = list(dictionaries.values())
    if len(contents) == 1:
        contents.append(contents[0][::-1])
    contents_bc = docs.sparkSession.sparkContext.broadcast(contents)
    max_dict_size = max(map(len, contents), default=0)

    def classify(texts: pa.Array) -> list:
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        compressors = [
            _build_compressor(content, max_dict_size) for content in contents_bc.value
        ]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_letter & bool(languages)):
            text = _normalize_text(texts[row].as_py())
            sizes = [_compressed_size(compressor, text) for compressor in compressors]
            best_index = min(range(len(languages)), key=sizes.__getitem__)
            predictions[row] = languages[best_index]
            scores[row] = max(0.0, 1 - sizes.pop(best_index) / min(sizes))
            rejected[row] = scores[row] < min_margin
        return [predictions, scores, rejected]

    output_schema = "lang_pred string, score double, rejected boolean"
    return with_batch_columns(docs, valid_utf8_text(), classify, output_schema)


def _normalize_text(text: str) -> bytes:
    """Keep only lowercased words, since digits and punctuation indicate genre, not language."""
    return b" ".join([b"", *mask_non_letters(text.lower()).split(), b""])


def _build_compressor(content: bytes, max_dict_size: int) -> zstandard.ZstdCompressor:
    """Build a compressor tuned for ``max_dict_size``, so all languages use identical settings."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=max_dict_size,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    chunks = (
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    )
    return sum(len(compressor.compress(chunk + _CHUNK_PADDING)) for chunk in chunks)
