"""Compression-based language detection: a text compresses best with a Zstandard dictionary of its own language."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.execution import collect_bounded
from shelfcast.functions.literals import map_lookup

UNDETERMINED = "und"
MIN_MARGIN = 0.01
SAMPLE_DOCUMENTS = 1000
MAX_LANGUAGES = 256
DICTIONARY_BYTES = 96 << 10
_EXCERPT_CHARACTERS = 1000
# Texts are compressed in chunks, because in a long text back-references would soon outweigh any dictionary matches.
_PIECE_BYTES = 4096
# Zstandard does not search for matches in the last bytes of its input, which would exclude all of a very short text.
_PADDING = bytes(16)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def train_dictionaries(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> dict[str, bytes]:
    """Build a raw-content dictionary per ``lang`` from its top words by document frequency, most frequent last.

    Each language is trained on excerpts from about ``sample_documents`` documents; documents and excerpts are both
    sampled by hash. More than ``MAX_LANGUAGES`` languages raises an error. Rows with a null language or no letters are
    ignored, and duplicate texts count once.
    """
    labelled = docs.filter(F.col("lang").isNotNull())
    language_counts = collect_bounded(
        labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    ).to_pylist()
    if not language_counts:
        return {}
    # A per-language sampling rate bounds each sample without shuffling rows by language.
    rate = map_lookup(
        "lang",
        {row["lang"]: sample_documents / row["count"] for row in language_counts},
        "string",
        "double",
    )
    sampled = labelled.filter(
        (F.pmod(F.xxhash64("doc_id", "text"), 2**53) < rate * 2**53)
        & F.col("text").rlike(r"\p{L}")
    )
    max_offset = F.greatest(F.length("text") - _EXCERPT_CHARACTERS, F.lit(0))
    start = F.pmod(F.xxhash64("text"), max_offset + 1).cast("int") + 1
    excerpts = sampled.select(
        "lang", F.substring("text", start, _EXCERPT_CHARACTERS).alias("excerpt")
    ).distinct()

    excerpts_by_language = defaultdict(set)
    for row in collect_bounded(
        excerpts, 2 * MAX_LANGUAGES * sample_documents, "excerpts to learn from"
    ).to_pylist():
        excerpts_by_language[row["lang"]].add(row["excerpt"])
    return {
        language: _build_dictionary(texts)
        for language, texts in excerpts_by_language.items()
    }


def detect_language(
    text: Column | str,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Return a struct of the ``language`` that best compresses the full text, its ``margin`` and a ``rejected`` flag.

    The margin, from 0 to 1, is the fraction of bytes saved relative to the second-best dictionary, or to no dictionary
    if there is only one. A text below ``min_margin`` is rejected but still gets its best language; ties go to the
    alphabetically first. If the text is null or has no letters, or there are no dictionaries, the result is
    ``UNDETERMINED`` with a margin of 0, and is rejected.
    """
    languages = sorted(dictionaries)
    contents = [dictionaries[language] for language in languages] + [b""] * (
        len(languages) == 1
    )
    result_type = pa.struct(
        {"language": pa.string(), "margin": pa.float64(), "rejected": pa.bool_()}
    )

    def classify_text(
        text: str | None, compressors: list[zstandard.ZstdCompressor]
    ) -> tuple[str, float, bool]:
        if not languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, True
        normalized = b" %b " % b" ".join(_words(text))
        chunks = [
            normalized[start : start + _PIECE_BYTES] + _PADDING
            for start in range(0, len(normalized), _PIECE_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        ]
        best_size, second_best_size = sorted(sizes)[:2]
        margin = (
            1 - best_size / second_best_size
            if best_size in sizes[: len(languages)]
            else 0.0
        )
        return min(zip(sizes, languages))[1], margin, margin < min_margin

    @F.arrow_udf("struct<language: string, margin: double, rejected: boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(content) for content in contents]
        for texts in batches:
            yield pa.array(
                [classify_text(text.as_py(), compressors) for text in texts],
                result_type,
            )

    return identify(text)


def _words(text: str) -> list[bytes]:
    """Tokenize the text, discarding case, digits and ASCII punctuation, which carry little language signal."""
    return text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()


def _build_dictionary(texts: Iterable[str]) -> bytes:
    doc_frequencies = Counter(word for text in texts for word in set(_words(text)))
    content = b" %b " % b" ".join(
        sorted(
            doc_frequencies, key=lambda word: (doc_frequencies[word], -len(word), word)
        )
    )
    return content[-DICTIONARY_BYTES:]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=15,
        chain_log=15,
        search_log=2,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
