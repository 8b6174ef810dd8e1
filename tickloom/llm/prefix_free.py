"""Suffix array construction for repetitive text using prefix-free parsing.

The method is from Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). Windows with
a small rolling hash are triggers, and a phrase runs from one trigger to the end of the next. As a
result, no phrase suffix longer than a trigger is a proper prefix of another. Text suffixes can
therefore be ordered by their phrase suffixes, with ties broken by the phrases that follow. Only
the distinct phrases and the sequence of phrase ids need a full suffix sort.
"""

import numpy as np

from tickloom.llm import arrays

TRIGGER_BYTES = 4
PHRASE_BYTES = 24


def suffix_array(
    text: np.ndarray,
    trigger_bytes: int = TRIGGER_BYTES,
    phrase_bytes: int = PHRASE_BYTES,
) -> np.ndarray:
    """Return the start offset of every suffix of a byte array, in lexicographic order."""
    is_trigger = (
        arrays.rolling_hashes(text, trigger_bytes) <= (2**64 - 1) // phrase_bytes
    )
    starts = np.union1d([0], np.flatnonzero(is_trigger))
    ends = np.append(starts[1:] + trigger_bytes, len(text))

    raw, dictionary = text.tobytes(), {}
    phrases = (raw[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    parse = np.array(
        [dictionary.setdefault(phrase, len(dictionary)) for phrase in phrases]
    )
    lengths = np.array([len(phrase) for phrase in dictionary])
    dictionary_offsets = arrays.lengths_to_offsets(lengths)[parse]

    dictionary_ranks = _suffix_ranks(
        np.frombuffer(b"".join(dictionary), np.uint8), lengths
    )
    parse_ranks = _suffix_ranks(
        dictionary_ranks[dictionary_offsets], np.array([len(parse)])
    )

    non_overlapping_lengths = np.diff(starts, append=len(text))
    phrase_suffix_ranks = dictionary_ranks[
        arrays.concat_ranges(dictionary_offsets, non_overlapping_lengths)
    ]
    return np.argsort(
        phrase_suffix_ranks << 32 | np.repeat(parse_ranks[1:], non_overlapping_lengths)
    )


def _suffix_ranks(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of concatenated strings using prefix doubling.

    Ranks start at 1 and equal suffixes share a rank. A trailing 0 represents the empty suffix.
    """
    count = len(symbols)
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - np.arange(count)
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = 63 // bits
    padded = np.pad(symbols.astype(np.int64) + 1, (0, depth))
    keys = np.zeros(count, np.int64)
    for step in range(depth):
        keys = keys << bits | padded[step : step + count] * (suffix_lengths > step)

    ranks = np.append(np.ones(count, np.int64), 0)
    tied = np.arange(count)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        old_groups, (starts, sizes) = arrays.find_runs(ranks[tied]), arrays.find_runs(
            keys[order]
        )
        ranks[tied] += np.repeat(starts, sizes) - np.repeat(*old_groups)
        tied = tied[np.repeat(sizes > 1, sizes) & (suffix_lengths[tied] >= depth)]
        keys = ranks[tied] << 32 | ranks[tied + depth] * (suffix_lengths[tied] > depth)
        depth *= 2
    return ranks
