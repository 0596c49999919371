"""SMILES tokenising and fixed-length encoding as column expressions.

Tokens of a text, left to right: a bracket atom ``[...]`` whole, ``Br``,
``Cl``, ``%`` followed by two digits, else a single character.  Case
matters (``c`` and ``C`` differ).

Ids: 0 start, 1 pad, 2 end, 3 unknown; vocabulary tokens get 4, 5, ... in
ascending code-point order.  An encoded row holds exactly ``max_len`` ids:
start, the ids of the first ``max_len - 2`` tokens, end, then pads; its
attention mask is 1 for start, tokens and end, else 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"(?s)(\[[^\]]*\]|Br|Cl|%[0-9]{2}|.)"
START_ID, PAD_ID, END_ID, UNKNOWN_ID = 0, 1, 2, 3
FIRST_TOKEN_ID = 4
DEFAULT_MAX_LEN = 256


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(smiles: Column | str) -> Column:
    """The token strings of a text (NULL stays NULL)."""
    return F.regexp_extract_all(_col(smiles), F.lit(TOKEN_PATTERN), 1)


def token_count(smiles: Column | str) -> Column:
    """Number of tokens, special tokens excluded."""
    return F.size(tokens(smiles))


def frame_ids(ids: Column, max_len: int) -> tuple[Column, Column]:
    """Start/end/pad framing of an id array cut to ``max_len - 2``: (input_ids, attention_mask)."""
    body = F.slice(ids, 1, max_len - 2)
    n = F.size(body)
    pads = F.lit(max_len - 2) - n
    input_ids = F.concat(F.array(F.lit(START_ID)), body, F.array(F.lit(END_ID)),
                         F.array_repeat(F.lit(PAD_ID), pads))
    mask = F.concat(F.array_repeat(F.lit(1), n + 2), F.array_repeat(F.lit(0), pads))
    return input_ids.cast("array<int>"), mask.cast("array<int>")
