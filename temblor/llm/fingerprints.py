"""Document fingerprints: bottom-k sketches of word shingle hashes, in Spark expressions only.

A fingerprint holds the ``k`` smallest hashes of a text's distinct word shingles, in order. The
fingerprint of several parts is the ``k`` smallest of their fingerprints' hashes, so parts can be
sketched apart and merged. From two fingerprints follow estimates of the texts' resemblance
(Jaccard), of how much of one the other contains, and of the number of distinct shingles. With
fewer than ``k`` shingles these are exact, but for the hashing.

Words are separated by ASCII white space. A text with fewer words than a shingle is one shingle;
null texts and texts without words have an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHINGLE_WORDS = 5
SIZE = 128


def fingerprint(text: Column, words: int = SHINGLE_WORDS, k: int = SIZE) -> Column:
    """The ``k`` smallest hashes of the text's distinct shingles, ascending, as array<bigint>."""
    found = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashes = F.transform(found, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        # Each shingle is one row of the word hashes zipped with themselves, moved by 0, 1, ...
        count = F.size(h)
        moved = [F.slice(h, j + 1, count - words + 1) for j in range(words)]
        return F.when(count >= words, F.transform(F.arrays_zip(*moved), lambda s: F.xxhash64(s))) \
            .when(count > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))

    # The lambda binds the word hashes, which are so computed once.
    found = F.get(F.transform(F.array(hashes), shingles), F.lit(0))
    found = F.coalesce(found, F.array().cast("array<bigint>"))
    return F.slice(F.sort_array(F.array_distinct(found)), 1, k)


def merge(a: Column, b: Column, k: int = SIZE) -> Column:
    """The fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_parts(parts: DataFrame, key: str, fingerprint_col: str = "fingerprint",
                k: int = SIZE) -> DataFrame:
    """One fingerprint per key from those of its parts, however many there are.

    Keys whose parts have no shingles get an empty fingerprint. Other columns are left out.
    """
    hashes = parts.select(F.col(key).alias("key"), F.explode_outer(fingerprint_col).alias("hash"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.asc_nulls_last("hash")))
    least = hashes.distinct().withColumn("place", place).where(F.col("place") <= k)
    return least.groupBy(F.col("key").alias(key)).agg(
        F.sort_array(F.collect_list("hash")).alias(fingerprint_col))


def _union(a: Column, b: Column, k: int) -> Column:
    """The part of both texts' hashes that the fingerprints know completely."""
    everything = F.sort_array(F.array_union(a, b))
    return F.when((F.size(a) < k) & (F.size(b) < k), everything).otherwise(
        F.slice(everything, 1, k))


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated shared part of all shingles of two texts, 0 to 1; 1 if neither has any."""
    union = _union(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles, from how low the k-th smallest hash lies."""
    reached = (F.get(a, F.lit(k - 1)).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reached)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated part of the first text's shingles that the second has too; 1 if it has none."""
    union = _union(a, b, k)
    everything = F.when((F.size(a) < k) & (F.size(b) < k), F.size(union).cast("double")).otherwise(
        distinct_shingles(union, k))
    shared = resemblance(a, b, k) * everything
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A fingerprint as one string of hexadecimal hashes."""
    return F.array_join(F.transform(a, lambda h: F.hex(h)), " ")
