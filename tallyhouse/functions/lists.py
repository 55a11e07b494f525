"""Name-based lookups in positional arrays."""

from tallyhouse.functions.sql import literal


def last_index_of(names: str, name: str) -> str:
    """Return the zero-based index of the last occurrence of ``name`` in the array ``names``, or null if absent."""
    return f"int(size({names}) - nullif(array_position(reverse({names}), {literal(name)}), 0))"
