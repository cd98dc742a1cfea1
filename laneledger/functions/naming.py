"""Generate safe column names from labels found in the data."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

LABEL_KEY = "label"


def build_label_column_map(
    labels: Iterable[str], taken: Iterable[str]
) -> dict[str, str]:
    """Return a mapping from sanitized column name to label, preserving the order of `labels`.

    Labels that differ only in case or spacing yield colliding column names. A name that collides
    with an earlier one or with `taken` gets a numeric suffix.
    """
    used_names = {name.lower() for name in taken}
    column_to_label = {}
    for label in labels:
        ascii_label = (
            unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode()
        )
        name = base_name = (
            re.sub(r"[^0-9A-Za-z]+", "_", ascii_label).strip("_") or "unnamed"
        )
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        column_to_label[name] = label
    return column_to_label
