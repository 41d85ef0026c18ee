"""A tiny ONNX model written as raw protobuf, since no ONNX authoring package is installed.

The model is a stand-in network: 2x2 average pooling with stride 2, then
flatten, so an 8x8 grey image gives the 16 block means of a 4x4 grid.
"""


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        byte = n & 0x7F
        n >>= 7
        if n:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return _varint(field << 3 | wire)


def _int(field: int, n: int) -> bytes:
    return _key(field, 0) + _varint(n)


def _bytes(field: int, data: bytes) -> bytes:
    return _key(field, 2) + _varint(len(data)) + data


def _str(field: int, text: str) -> bytes:
    return _bytes(field, text.encode())


def _tensor_type(dims) -> bytes:
    shape = b"".join(_bytes(1, _str(2, d) if isinstance(d, str) else _int(1, d)) for d in dims)
    return _int(1, 1) + _bytes(2, shape)  # elem_type 1 = float


def _value_info(name: str, dims) -> bytes:
    return _str(1, name) + _bytes(2, _bytes(1, _tensor_type(dims)))


def _ints_attribute(name: str, values) -> bytes:
    return _str(1, name) + _int(20, 7) + b"".join(_int(8, v) for v in values)  # type 7 = INTS


def _node(op: str, inputs, outputs, attributes=()) -> bytes:
    return (
        b"".join(_str(1, i) for i in inputs)
        + b"".join(_str(2, o) for o in outputs)
        + _str(4, op)
        + b"".join(_bytes(5, a) for a in attributes)
    )


def block_mean_network(size: int = 8, pool: int = 2) -> bytes:
    """ONNX bytes: input x [N, 1, size, size] -> output y [N, (size // pool) ** 2]."""
    pool_node = _node(
        "AveragePool", ["x"], ["p"],
        [_ints_attribute("kernel_shape", [pool, pool]), _ints_attribute("strides", [pool, pool])],
    )
    flatten = _node("Flatten", ["p"], ["y"])
    graph = (
        _bytes(1, pool_node)
        + _bytes(1, flatten)
        + _str(2, "stand_in")
        + _bytes(11, _value_info("x", ["N", 1, size, size]))
        + _bytes(12, _value_info("y", ["N", (size // pool) ** 2]))
    )
    return _int(1, 8) + _bytes(7, graph) + _bytes(8, _str(1, "") + _int(2, 13))
