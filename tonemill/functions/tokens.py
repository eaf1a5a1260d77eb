"""Column expressions for arrays of token ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for positions excluded from the MLM loss.
IGNORED_LABEL = -100


def truncate_ids(ids_col: str, max_len: int) -> Column:
    """Truncate on the right to at most ``max_len`` ids, preserving the end token."""
    truncated_expr = (
        f"concat(slice({ids_col}, 1, {max_len - 1}), slice({ids_col}, -1, 1))"
    )
    return F.expr(f"IF(size({ids_col}) > {max_len}, {truncated_expr}, {ids_col})")


def pad_ids(ids_col: str, length: int, pad_id: int) -> Column:
    """Right-pad the ids to ``length`` with ``pad_id``."""
    return F.expr(
        f"concat({ids_col}, array_repeat({pad_id}, {length} - size({ids_col})))"
    )


def attention_mask(ids_col: str, length: int | None = None) -> Column:
    """Return a 1 for each id in the unpadded ``ids_col``, zero-padded to ``length`` if given."""
    ones_expr = f"array_repeat(1, size({ids_col}))"
    return F.expr(ones_expr) if length is None else pad_ids(ones_expr, length, 0)
