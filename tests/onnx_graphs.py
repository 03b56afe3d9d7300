"""A minimal ONNX tree ensemble, serialized manually so that the tests only need ONNX Runtime."""

from __future__ import annotations

import struct

# Protobuf field number and ONNX type code for float, integer and string list attributes.
_ATTRIBUTE_KINDS = {float: (7, 6), int: (8, 7), str: (9, 8)}


def stumps(num_features: int, splits: list[tuple[int, float, float, float]]) -> bytes:
    """Serialize a sum of ``(input, threshold, low, high)`` stumps: ``low`` if input <= threshold, else ``high``."""
    num_trees = len(splits)
    attributes = {
        "nodes_treeids": [tree_id for tree_id in range(num_trees) for _ in range(3)],
        "nodes_nodeids": [0, 1, 2] * num_trees,
        "nodes_modes": ["BRANCH_LEQ", "LEAF", "LEAF"] * num_trees,
        "nodes_featureids": [value for split in splits for value in (split[0], 0, 0)],
        "nodes_values": [value for split in splits for value in (split[1], 0.0, 0.0)],
        "nodes_truenodeids": [1, 0, 0] * num_trees,
        "nodes_falsenodeids": [2, 0, 0] * num_trees,
        "target_treeids": [tree_id for tree_id in range(num_trees) for _ in range(2)],
        "target_nodeids": [1, 2] * num_trees,
        "target_ids": [0, 0] * num_trees,
        "target_weights": [value for split in splits for value in split[2:]],
    }
    node = _encode_message(
        (1, "x"), (2, "y"), (4, "TreeEnsembleRegressor"), (7, "ai.onnx.ml")
    )
    node += _encode_message((5, _encode_message((1, "n_targets"), (3, 1), (20, 2))))
    for name, values in attributes.items():
        field_number, type_code = _ATTRIBUTE_KINDS[type(values[0])]
        node += _encode_message(
            (
                5,
                _encode_message(
                    (1, name),
                    *[(field_number, value) for value in values],
                    (20, type_code),
                ),
            )
        )
    graph = _encode_message(
        (1, node),
        (2, "stumps"),
        (11, _encode_matrix_value_info("x", num_features)),
        (12, _encode_matrix_value_info("y", 1)),
    )
    return _encode_message(
        (1, 8),
        (7, graph),
        (8, _encode_message((1, "ai.onnx.ml"), (2, 1))),
        (8, _encode_message((1, ""), (2, 13))),
    )


def _encode_matrix_value_info(name: str, num_columns: int) -> bytes:
    shape = _encode_message(
        (1, _encode_message((2, "rows"))), (1, _encode_message((1, num_columns)))
    )
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, 1), (2, shape)))))
    )


def _encode_message(*fields: tuple[int, int | float | str | bytes]) -> bytes:
    """Encode ``(field_number, value)`` pairs in the Protocol Buffers wire format."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
