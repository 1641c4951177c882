"""Short forms of ids while rows move between tasks.

Passage ids are UUIDs and surrogates are hashes, both written as hex text.  Such
text hardly compresses in a shuffle, where it makes up most of a passage.
Packed, it takes half the bytes or less.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: First byte of a packed text: what follows is a UUID, other hex digits, or the text itself.
UUID, HEX, TEXT = b"\x01", b"\x02", b"\x00"
_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def packed(name: str) -> Column:
    """The text column ``name`` as bytes.  Different texts give different bytes,
    and ``unpacked`` gives the text back, whatever it is."""
    text = F.col(name)
    uuid = text.rlike(r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z")
    return (F.when(uuid, F.concat(F.lit(UUID), F.unhex(F.replace(text, F.lit("-"), F.lit("")))))
            .when(text.rlike(r"\A(?:[0-9a-f]{2})+\z"), F.concat(F.lit(HEX), F.unhex(text)))
            .otherwise(F.concat(F.lit(TEXT), text.cast("binary"))))


def unpacked(name: str) -> Column:
    """The text that ``packed`` made the column ``name`` from."""
    form, rest = (F.substring(name, start, length) for start, length in ((1, 1), (2, 2**31 - 1)))
    digits = F.lower(F.hex(rest))
    return (F.when(form == F.lit(UUID), F.concat_ws("-", *[F.substring(digits, *group) for group in _GROUPS]))
            .when(form == F.lit(HEX), digits)
            .otherwise(rest.cast("string")))
