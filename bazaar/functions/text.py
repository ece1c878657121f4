"""Text folding for free-text places: case, accents and white space.

Accents are removed the way Unicode canonical decomposition does it: a
precomposed letter becomes its base letter and combining marks are dropped.
The letter map is generated from the Unicode database at import time and
applied JVM-side with translate(), so no Python runs per row.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def accent_map() -> tuple[str, str]:
    """(from, to) strings mapping each precomposed letter to its undecorated base letter."""
    src, dst = [], []
    for cp in range(0x00C0, sys.maxunicode + 1):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if len(decomposed) < 2:
            continue
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


# Unicode white space plus the ASCII separators Python also treats as space.
_SPACE = r"[\s\x1c-\x1f]"


def fold_place(c: Column | str) -> Column:
    """Lower-case, strip accents, trim and collapse inner white space of a place name."""
    c = F.col(c) if isinstance(c, str) else c
    src, dst = accent_map()
    folded = F.translate(F.lower(c), src, dst)
    no_marks = F.regexp_replace(folded, r"\p{M}+", "")
    trimmed = F.regexp_replace(no_marks, rf"(?U)^{_SPACE}+|{_SPACE}+$", "")
    return F.regexp_replace(trimmed, rf"(?U){_SPACE}+", " ")


