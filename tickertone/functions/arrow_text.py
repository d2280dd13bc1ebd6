"""Vectorized tokenization of Arrow batches for scorers that run in Python."""

import string

import pyarrow as pa
import pyarrow.compute as pc

# Maps ASCII letters to lower case and every other byte to a space.
_CASE_FOLD_TABLE = bytes(
    ord(chr(byte).lower() if chr(byte) in string.ascii_letters else " ")
    for byte in range(256)
)


def tokenize_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the flattened tokens and each token's source index, using the `text.tokens` rules.

    A text that does not both start and end with a letter also produces empty tokens.
    """
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(bytes(data or b"").translate(_CASE_FOLD_TABLE)),
    ]
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    tokens = pc.ascii_split_whitespace(normalized)
    return tokens.flatten(), pc.list_parent_indices(tokens)
