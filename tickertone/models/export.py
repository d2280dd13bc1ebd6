"""Export a token model in the three-file pretrained format, so any ONNX runtime can serve it.

The graph looks up an embedding for each token, applies the attention mask, and sums.
"""

import json

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from tickertone.models.token_weights import MAX_BROADCAST_TOKENS, TokenModel
from tickertone.sources.files import Folder
from tickertone.workspace import resolve_output_dir

_FLOAT, _INT64 = 1, 7


def export_model(model: TokenModel, output_dir: str | None = None) -> str:
    """Write the model files to `output_dir` (default: a new shared directory); return its path."""
    spark = model.weights.sparkSession
    target = Folder(spark, resolve_output_dir(spark, output_dir))
    for name, content in model_files(model).items():
        target.write_bytes(name, content)
    return target.path


def model_files(model: TokenModel) -> dict[str, bytes]:
    """The content of `model.onnx`, `tokenizer.json` and `config.json`, by name."""
    weight_rows = sorted(model.weights.take(MAX_BROADCAST_TOKENS + 1))
    if len(weight_rows) > MAX_BROADCAST_TOKENS or any(model.bias):
        raise ValueError(
            f"An exported model has no bias and at most {MAX_BROADCAST_TOKENS} tokens"
        )
    vocabulary = {
        "[UNK]": 0,
        **{row.token: index for index, row in enumerate(weight_rows, 1)},
    }
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Replace(Regex("[^A-Za-z ]+"), " "), normalizers.Lowercase()]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    embedding = np.array(
        [[0.0] * len(model.labels), *(row[1:] for row in weight_rows)], "<f4"
    )
    return {
        "model.onnx": _network(embedding),
        "tokenizer.json": tokenizer.to_str().encode(),
        "config.json": json.dumps({"id2label": dict(enumerate(model.labels))}).encode(),
    }


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, avoiding an `onnx` dependency."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number * 8 + 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _network(embedding: np.ndarray) -> bytes:
    def make_node(
        op_type: str, inputs: list[str], output: str, *attribute_fields: tuple
    ) -> tuple:
        attributes = (
            [(5, _encode_message(*attribute_fields))] if attribute_fields else []
        )
        return 1, _encode_message(
            *[(1, name) for name in inputs], (2, output), (4, op_type), *attributes
        )

    def make_value_info(name: str, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    shape = [(1, size) for size in embedding.shape]
    graph = _encode_message(
        make_node("Gather", ["embedding", "input_ids"], "vectors"),
        make_node("Cast", ["attention_mask"], "mask", (1, "to"), (3, _FLOAT), (20, 2)),
        make_node(
            "Einsum",
            ["vectors", "mask"],
            "logits",
            (1, "equation"),
            (4, "btc,bt->bc"),
            (20, 3),
        ),
        (2, "token_sums"),
        (
            5,
            _encode_message(
                *shape, (2, _FLOAT), (8, "embedding"), (9, embedding.tobytes())
            ),
        ),
        (11, make_value_info("input_ids", _INT64)),
        (11, make_value_info("attention_mask", _INT64)),
        (12, make_value_info("logits", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
