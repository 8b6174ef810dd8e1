"""Vectorised matching of the byte-level split pattern over a batch of texts.

The pattern only tests whether a character is a letter, a digit or whitespace, so matches can be
found by comparing adjacent characters. Character classes follow Arrow's Unicode version.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm import arrays

# Pre-tokeniser pattern used by the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats these control characters as whitespace; Unicode does not.
_SEPARATOR_CONTROLS = range(0x1C, 0x20)
_LETTER, _DIGIT, _SPACE = 1, 2, 3


def pre_tokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all ``SPLIT_PATTERN`` matches and each text's offset into them.

    ``texts`` must not contain nulls.
    """
    data, offsets = arrays.concat_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    boundaries = char_starts[
        _token_boundary_mask(code_points, np.searchsorted(char_starts, offsets))
    ]
    return arrays.to_binary_array(data, boundaries), np.searchsorted(
        boundaries, offsets
    )


def _token_boundary_mask(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of token boundaries: one entry before each character and one after the last."""
    classes = _classify_code_points(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True
    is_token_boundary = is_text_boundary.copy()
    is_token_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run. A plain space joins the following token.
    is_whitespace = classes == _SPACE
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_token_boundary[:-2] |= is_last_whitespace
    is_token_boundary[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_token_boundary[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in contraction:
            ends = ends[~is_text_boundary[ends]]
            ends = ends[code_points[ends] == ord(letter)] + 1
        is_token_boundary[ends - len(contraction)] = False
        is_token_boundary[ends] = True
    return is_token_boundary


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as ``_LETTER``, ``_DIGIT``, ``_SPACE``, or 0 for anything else."""
    distinct = np.union1d(np.arange(0x80), code_points[code_points >= 0x80])
    characters = pa.array(map(chr, distinct.tolist()), pa.string())
    is_letter, is_digit, is_space = (
        predicate(characters).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    )
    is_space = is_space & ~np.isin(distinct, _SEPARATOR_CONTROLS)
    lookup_table = np.zeros(distinct[-1] + 1, np.uint8)
    lookup_table[distinct] = np.select(
        [is_letter, is_digit, is_space], [_LETTER, _DIGIT, _SPACE]
    )
    return lookup_table[code_points]
