"""Format values as SQL literals."""

import re


def quoted(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
