"""String column functions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_from_path(path: Column | str, extension: str = ".txt") -> Column:
    """Integer written by all the digits directly before the last `extension` of a path.

    Folders or URLs in front are ignored; no digits (or too many for a
    bigint) gives NULL. 'Review0042.txt' gives 42 and 'Review12345.txt' gives
    12345.
    """
    ext = extension.replace(".", r"\.")
    digits = F.regexp_extract(_col(path), rf"(\d+){ext}(?!.*{ext})", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def padded_file_name(prefix: str, key: Column | str, width: int = 4, extension: str = ".txt") -> Column:
    """prefix + key zero-padded to at least `width` digits (never shortened) + extension.

    A NULL key gives NULL, not a file named after 'null'.
    """
    k = _col(key).cast("long")
    return F.when(k.isNotNull(), F.format_string(f"{prefix}%0{width}d{extension}", k))


def strip_newlines(s: Column | str) -> Column:
    """Deletes every CR and LF, inserting nothing."""
    return F.translate(_col(s), "\r\n", "")


def strip_prefix(s: Column | str, prefix: str) -> Column:
    """Removes `prefix` when the text starts with it (no trimming); otherwise returns the text."""
    c = _col(s)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def pad_or_truncate(s: Column | str, n: int, pad: str = " ") -> Column:
    """Exactly n characters: padded on the right, or cut."""
    return F.rpad(_col(s), n, pad)


def clean_ascii(s: Column | str) -> Column:
    """Drops control/format characters, trims white space, then keeps only codes 32-126."""
    no_control = F.regexp_replace(_col(s), r"\p{C}", "")
    trimmed = F.regexp_replace(no_control, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"[^\x20-\x7E]", "")


def embedding_text(name: Column | str, description: Column | str) -> Column:
    """name + ': ' + description, reading NULL as the empty string."""
    return F.concat(F.coalesce(_col(name), F.lit("")), F.lit(": "), F.coalesce(_col(description), F.lit("")))


def full_name(*parts: Column | str) -> Column:
    """Name parts joined by single spaces; NULL and empty parts are skipped."""
    return F.concat_ws(" ", *[F.when(_col(p) != "", _col(p)) for p in parts])


def render_prompt(template: str, slots: dict[str, Column]) -> Column:
    """Fills the `{{$name}}` slots of a template; values go in unchanged and are not searched for slots.

    Slots not named in `slots` stay as they are. A NULL value makes the prompt NULL.
    """
    pieces = re.split(r"(\{\{\$\w+\}\})", template)
    return F.concat(*[slots.get(p[3:-2], F.lit(p)) if p.startswith("{{$") else F.lit(p) for p in pieces])
