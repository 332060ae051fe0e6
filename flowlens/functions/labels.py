"""Column expressions for attack-class labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.schema import CLASS_NAMES, LABEL_ALIASES, NORMAL_CLASS

# Characters with the Unicode White_Space property: ASCII tab to carriage
# return and space, next line, no-break space, ogham space mark, the en quad to
# hair space block, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space. Zero-width characters are not in it.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRIP_PATTERN = rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Strip surrounding Unicode whitespace and lower-case (``trim`` leaves tabs)."""
    return F.lower(F.regexp_replace(_col(c), STRIP_PATTERN, ""))


def class_map() -> Column:
    """Literal map from class name to class id."""
    pairs = []
    for i, name in enumerate(CLASS_NAMES):
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def id_to_name_map() -> Column:
    pairs = []
    for i, name in enumerate(CLASS_NAMES):
        pairs += [F.lit(i), F.lit(name)]
    return F.create_map(*pairs)


def canonical_label(c) -> Column:
    """Raw label text -> canonical class name (null means normal traffic).

    Unknown spellings pass through unchanged and map to no class id.
    """
    text = normalize_text(c)
    for alias, name in LABEL_ALIASES.items():
        text = F.when(text == F.lit(alias), F.lit(name)).otherwise(text)
    return F.when(_col(c).isNull(), F.lit(CLASS_NAMES[NORMAL_CLASS])).otherwise(text)


def encode_label(c) -> Column:
    """Raw label text -> int class id, or null when the text names no class."""
    return F.try_element_at(class_map(), canonical_label(c)).cast("int")


def decode_label(c) -> Column:
    """Class id -> class name; ids outside 0..9 give null."""
    return F.try_element_at(id_to_name_map(), _col(c).cast("int"))


def binary_label(c, normal: int = NORMAL_CLASS) -> Column:
    """'Normal' for the normal class id, 'Attack' for any other."""
    return F.when(_col(c) == F.lit(normal), F.lit("Normal")).otherwise(F.lit("Attack"))
