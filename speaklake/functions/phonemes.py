"""Phoneme notation: the speech vendor's SAPI alphabet and its IPA equivalents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAPI phoneme (as the scoring service reports it) -> IPA symbol.
SAPI_TO_IPA = {
    "aa": "ɑ", "ae": "æ", "ah": "ʌ", "ao": "ɔ", "aw": "aʊ", "ax": "ə", "ay": "aɪ", "b": "b",
    "ch": "tʃ", "d": "d", "dh": "ð", "eh": "ɛ", "er": "ɝ", "ey": "eɪ", "f": "f", "g": "ɡ",
    "h": "h", "hh": "h", "ih": "ɪ", "iy": "i", "jh": "dʒ", "k": "k", "l": "l", "m": "m",
    "n": "n", "ng": "ŋ", "ow": "oʊ", "oy": "ɔɪ", "p": "p", "r": "ɹ", "s": "s", "sh": "ʃ",
    "t": "t", "th": "θ", "uh": "ʊ", "uw": "u", "v": "v", "w": "w", "y": "j", "z": "z", "zh": "ʒ",
}


def to_ipa(p: Column) -> Column:
    """IPA of a SAPI phoneme: stress marks removed, lookup ignoring case; unknown values pass through."""
    bare = F.regexp_replace(F.trim(F.coalesce(p, F.lit(""))), "[ˈˌ]", "")
    table = F.create_map(*[F.lit(x) for kv in SAPI_TO_IPA.items() for x in kv])
    return F.coalesce(F.try_element_at(table, F.lower(bare)), bare)
