"""A homomorphic hash of a text's paragraphs, computed entirely in the JVM.

Each paragraph is hashed to a wide vector, and the fingerprint is their lane-wise sum modulo 2**32,
following Bellare and Micciancio, "A New Paradigm for Collision-free Hashing" (1997). It is
independent of paragraph order, and a paragraph can be added or removed without reading the others.

The vector entries are small and zero-centred, so the sums are also a random projection of the
paragraph counts, which ``dice_similarity`` uses to estimate the overlap of two texts. The hash
resists accidental collisions, but not deliberate collision attacks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One lane for each byte of a SHA-512 digest.
LANES = 64
_MODULUS = 1 << 32


def fingerprint(text: Column | str, separator: str = r"\r?\n") -> Column:
    """Compute a text's fingerprint. Paragraphs are the non-empty segments between separators.

    Duplicate paragraphs count once per occurrence. Null or empty text yields all zeros.
    """
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")
    digests = F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 512))

    def add_digest(acc: Column, words: Column) -> Column:
        return F.array(*(acc[lane] + _lane_value(words, lane) for lane in range(LANES)))

    zeros = F.array_repeat(F.lit(0), LANES).cast("array<bigint>")
    words = F.transform(
        digests, lambda digest: _parse_hex_words(digest, LANES // 8, 16)
    )
    return F.transform(F.aggregate(words, zeros, add_digest), _centred_mod)


def insert(base: Column | str, delta: Column | str) -> Column:
    """Return fingerprint ``base`` with the paragraphs of fingerprint ``delta`` added."""
    return F.zip_with(base, delta, lambda a, b: _centred_mod(a + b))


def delete(base: Column | str, delta: Column | str) -> Column:
    """Return fingerprint ``base`` with the paragraphs of fingerprint ``delta`` removed."""
    return F.zip_with(base, delta, lambda a, b: _centred_mod(a - b))


def dice_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Dice similarity of two texts' paragraphs from their fingerprints.

    The result is 1 only for equal fingerprints, including those of two empty texts, and is never
    negative. Its standard error is at most 1/8.
    """

    def sum_over_lanes(func) -> Column:
        terms = F.zip_with(
            left, right, lambda a, b: func(a.cast("double"), b.cast("double"))
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, value: acc + value)

    sq_distance = sum_over_lanes(lambda a, b: (a - b) * (a - b))
    sq_norms = sum_over_lanes(lambda a, b: a * a + b * b)
    return F.greatest(1 - sq_distance / F.greatest(sq_norms, F.lit(1.0)), F.lit(0.0))


def to_hex(lanes: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    digits = F.transform(
        lanes, lambda lane: F.lpad(F.hex(F.pmod(lane, _MODULUS)), 8, "0")
    )
    return F.array_join(digits, "")


def from_hex(hex_string: Column) -> Column:
    """Parse a fingerprint formatted by ``to_hex``."""
    return F.transform(_parse_hex_words(hex_string, LANES, 8), _centred_mod)


def _parse_hex_words(hex_string: Column, count: int, width: int) -> Column:
    words = (F.substring(hex_string, 1 + i * width, width) for i in range(count))
    return F.array(*(F.conv(word, 16, -10).cast("bigint") for word in words))


def _lane_value(words: Column, lane: int) -> Column:
    """Map one byte of a digest's 64-bit words to an odd number from -255 to 255."""
    return 2 * F.shiftright(words[lane // 8], 56 - 8 * (lane % 8)).bitwiseAND(255) - 255


def _centred_mod(value: Column) -> Column:
    """Return the residue modulo 2**32 that is closest to zero."""
    return F.pmod(value + _MODULUS // 2, _MODULUS) - _MODULUS // 2
