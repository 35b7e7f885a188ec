"""Document fingerprints by improved consistent weighted sampling (Ioffe, 2010), using only built-in functions.

A text is a bag of words weighted by term frequency. Each sample of a fingerprint selects one word and one quantized
weight level, using gamma variates that depend only on the word. Two texts produce the same sample with probability
equal to their weighted Jaccard similarity: the sum of the minimum counts divided by the sum of the maximum counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    collect_list,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    min_by,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rolescout.llm.corpus import (
    WORD_CHARACTER,
    select_document_texts,
    with_column_evaluated_once,
    tokenize_words,
)

SAMPLES = 64

# Pruning threshold. A sample's minimum key times the text length is exponentially distributed
# and exceeds this value with a probability of about one in nine million.
_HOPELESS = 16


def fingerprint_documents(docs: DataFrame, num_samples: int = SAMPLES) -> DataFrame:
    """Return one row per document with ``doc_id`` and its ``fingerprint``, an array of samples.

    Case, punctuation and word order are ignored, and equal texts have equal fingerprints. All texts without words,
    including null and empty ones, share a fingerprint that matches no other. Documents are deduplicated by id and
    null ids are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    return fingerprint_texts(select_document_texts(docs), ["doc_id"], num_samples)


def fingerprint_texts(
    texts: DataFrame, keys: Sequence[str], num_samples: int = SAMPLES
) -> DataFrame:
    """Compute the ``fingerprint`` of each non-null ``text``. The ``keys`` columns must uniquely identify a row.

    Input that is already partitioned by a subset of the keys is not shuffled again.
    """
    term_samples = _weighted_terms(texts, keys).withColumn(
        "sample", explode(lit(list(range(num_samples))))
    )
    u_upper, u_lower = _uniform_pair(xxhash64("term", "sample"))
    u1, u2 = _uniform_pair(xxhash64("term", -1 - col("sample")))
    weight = col("weight")

    # Log-weight levels are a Gamma(2, 1) step apart, at a uniform offset: one exponential variate on either side of 0.
    step = -log(u_upper * u_lower)
    level = when(weight * u_upper < 1, 0).otherwise(floor(log(weight / u_lower) / step))
    inverse_upper_bound = when(weight * u_upper < 1, u_upper).otherwise(
        u_upper * exp(-step * level)
    )
    sample_key = -log(u1 * u2) * inverse_upper_bound

    # Prune most terms with a cheap lower bound that needs no logarithm.
    key_lower_bound = (
        (1 - u1 * u2)
        * u_upper
        * when(weight * u_upper < 1, 1.0).otherwise(u_lower / weight)
    )
    candidates = term_samples.filter(key_lower_bound * col("length") < _HOPELESS)
    min_hashes = candidates.groupBy(*keys, "sample").agg(
        min_by(F.hash("term", level), sample_key).alias("pick")
    )
    packed_sample = shiftleft(col("sample").cast("long"), 32) + col("pick") + 2**31
    return min_hashes.groupBy(*keys).agg(
        sort_array(collect_list(packed_sample)).alias("fingerprint")
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of samples on which two fingerprints agree."""
    return size(array_intersect(first, second)) / greatest(size(first), size(second))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as hyphen-separated hexadecimal samples."""
    return lower(array_join(transform(fingerprint, lambda sample: F.hex(sample)), "-"))


def _weighted_terms(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count terms without a shuffle, returning the keys, the text ``length``, a hashed ``term`` and its ``weight``."""
    words = when(col("text").rlike(WORD_CHARACTER), tokenize_words("text")).otherwise(
        lit([""])
    )
    with_terms = with_column_evaluated_once(
        texts, "terms", sort_array(transform(words, lambda word: xxhash64(word)))
    )
    terms = col("terms")

    def is_run_boundary(index: Column) -> Column:
        return ~get(terms, index).eqNullSafe(get(terms, index - 1))

    def encode_run(end: Column, index: Column) -> Column:
        return struct(
            terms[end - 1].alias("term"),
            (end - col("borders")[index]).cast("double").alias("weight"),
        )

    with_offsets = with_column_evaluated_once(
        with_terms, "borders", F.filter(sequence(lit(0), size(terms)), is_run_boundary)
    )
    term_weights = transform(F.slice("borders", 2, size("borders")), encode_run)
    return with_offsets.withColumn("length", size(terms)).select(
        *keys, "length", inline(term_weights)
    )


def _uniform_pair(bits: Column) -> tuple[Column, Column]:
    """Derive two independent uniform variates in (0, 1) from the high and low halves of a 64-bit hash."""
    return (shiftrightunsigned(bits, 32) + 0.5) * 2.0**-32, (
        bits.bitwiseAND(2**32 - 1) + 0.5
    ) * 2.0**-32
