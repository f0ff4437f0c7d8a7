"""Column expressions for register text and message values.

All of them are built from Spark built-ins, so they stay inside whole-stage code generation and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator that packs a combobox code and its display text into one pivot cell.
PACK_SEPARATOR = "-@-@-"

# Control characters and space: what a "full" trim removes from both ends of exported text.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c) -> Column:
    """Comparison key for register text: case and trailing spaces do not count."""
    return F.lower(F.rtrim(col_of(c)))


def trim_text(c) -> Column:
    """Strip spaces from both ends (SQL ``trim``)."""
    return F.trim(col_of(c))


def trim_control(c) -> Column:
    """Strip every character up to U+0020 (spaces, tabs, line breaks) from both ends."""
    return F.regexp_replace(col_of(c), _EDGE_CONTROL, "")


def null_fallback(a, b) -> Column:
    """``a`` unless it is null, else ``b``."""
    return F.coalesce(col_of(a), col_of(b))


def export_text(c) -> Column:
    """A string column as it is exported: fully trimmed, null as the empty string."""
    return F.coalesce(trim_control(c), F.lit(""))


def pack_code_text(is_combobox, code, text, sep: str = PACK_SEPARATOR) -> Column:
    """Pack a combobox code and its text into one cell (``code<sep>text``).

    A null code gives null, a null text packs as empty; non-combobox values pass through
    right-trimmed.
    """
    code_c = F.rtrim(col_of(code))
    packed = F.concat(code_c, F.lit(sep), F.rtrim(F.coalesce(col_of(text), F.lit(""))))
    return F.when(col_of(is_combobox), packed).otherwise(code_c)


def split_code_text(c, sep: str = PACK_SEPARATOR) -> tuple[Column, Column]:
    """Split a packed cell into (code, text).

    The code is the text before the first separator and the text everything after it. A cell
    without separator is all code; a null cell gives two empty strings.
    """
    cell = col_of(c)
    pos = F.instr(cell, sep)
    code = F.when(cell.isNull(), F.lit("")).otherwise(F.substring_index(cell, sep, 1))
    text = F.when(cell.isNull() | (pos == 0), F.lit("")).otherwise(
        F.substr(cell, pos + F.lit(len(sep)))
    )
    return code, text


def field_column_name(label, field_id) -> Column:
    """Column name that keeps equal labels apart: right-trimmed label, ``_`` and the field id."""
    return F.concat(F.rtrim(col_of(label)), F.lit("_"), col_of(field_id).cast("string"))


def text_twin(name, is_combobox) -> Column:
    """Name of the display-text column of a combobox column (``<name>_tekst``), else null."""
    return F.when(col_of(is_combobox), F.concat(col_of(name), F.lit("_tekst")))


def ensure_prefix(c, prefix: str) -> Column:
    """Add ``prefix`` unless the text already starts with it (case ignored)."""
    cc = col_of(c)
    return F.when(F.lower(cc).startswith(prefix.lower()), cc).otherwise(F.concat(F.lit(prefix), cc))


def int_or_default(c, default: int) -> Column:
    """Lenient integer conversion: text that is not an integer gives ``default``."""
    return F.coalesce(col_of(c).try_cast("int"), F.lit(default))


def is_combobox(kind) -> Column:
    return F.lower(F.trim(col_of(kind))) == F.lit("combobox")


def like_contains_pattern(value) -> Column:
    """A LIKE pattern meaning "contains ``value``".

    ``%`` and ``_`` in the value stay wildcards; every other character, brackets and backslash
    included, is literal. The backslash is Spark's LIKE escape, so it is doubled.
    """
    v = col_of(value) if not isinstance(value, str) else F.lit(value)
    escaped = F.replace(v, F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))


# Mis-decoded Norwegian letters (UTF-8 bytes read as Latin-1 / Windows-1252) and their repair,
# applied in this order. The last three arrive with the second byte already written as a
# numeric character reference.
MOJIBAKE_REPAIRS = (
    ("Ã¦", "æ"),
    ("Ã¸", "ø"),
    ("Ã¥", "å"),
    ("Ã&#134;", "Æ"),
    ("Ã&#152;", "Ø"),
    ("Ã&#133;", "Å"),
)


def repair_mojibake(c) -> Column:
    """Repair the six mis-decoded letters, then strip characters up to U+0020 at both ends."""
    out = col_of(c)
    for bad, good in MOJIBAKE_REPAIRS:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return trim_control(out)


# Replacements that make payload text safe for an HTML report, applied in this order: angle
# brackets; mis-decoded letters (second byte as Windows-1252 character); mis-decoded letters
# with the second byte as a numeric character reference; then correct letters.
HTML_ESCAPES = (
    ("<", "&lt;"),
    (">", "&gt;"),
    ("Ã¦", "&aelig;"),
    ("Ã¸", "&oslash;"),
    ("Ã¥", "&aring;"),
    ("Ã†", "&AElig;"),
    ("Ã˜", "&Oslash;"),
    ("Ã…", "&Aring;"),
    ("Ã&#134;", "&AElig;"),
    ("Ã&#152;", "&Oslash;"),
    ("Ã&#133;", "&Aring;"),
    ("Æ", "&AElig;"),
    ("æ", "&aelig;"),
    ("Ø", "&Oslash;"),
    ("ø", "&oslash;"),
    ("Å", "&Aring;"),
    ("å", "&aring;"),
)


def escape_html(c) -> Column:
    """Escape angle brackets and Norwegian letters, correct or mis-decoded, as HTML entities."""
    out = col_of(c)
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def url_decode_lenient(c) -> Column:
    """Form-decode text (``+`` as space, ``%XX`` as UTF-8 bytes); invalid escapes stay as is."""
    cc = col_of(c)
    return F.coalesce(F.try_url_decode(cc), cc)


def form_encode(c) -> Column:
    """Form-encode text in UTF-8: letters, digits and ``. - * _`` kept, space as ``+``,
    every other byte as upper-case ``%XX``."""
    return F.url_encode(col_of(c))


# Format of the time stamp in exported file names.
STAMP_FORMAT = "yyyy-MM-dd-HH-mm-ss"


def load_stamp(at) -> Column:
    """A load-time column holding one instant for the whole run."""
    return F.lit(at).cast("timestamp")


def file_stamp(ts) -> Column:
    """The ``yyyy-MM-dd-HH-mm-ss`` stamp of a time, as used in exported file names."""
    return F.date_format(col_of(ts), STAMP_FORMAT)
