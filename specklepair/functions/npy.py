"""Decoding of NumPy ``.npy`` payloads inside a task.

NumPy parses the header; this helper only adds the checks a lenient loader skips
(an exact byte count, no object arrays) and returns a reason instead of raising,
so a bad file becomes a flagged row rather than a failed job.
"""

from __future__ import annotations

import ast
import io
from dataclasses import dataclass

import numpy as np
from numpy.lib import format as npy_format

# Kinds of stored dtype that hold plain numbers: bool, signed, unsigned, float.
NUMERIC_KINDS = "biuf"


@dataclass
class Decoded:
    """Result of one decode: ``pixels`` is flat, row-major float64, or None."""

    pixels: np.ndarray | None
    shape: tuple | None
    descr: str | None
    error: str | None


def _header(buf: io.BytesIO):
    version = npy_format.read_magic(buf)
    if version == (1, 0):
        return npy_format.read_array_header_1_0(buf)
    if version in ((2, 0), (3, 0)):
        return npy_format.read_array_header_2_0(buf)
    raise ValueError(f"unsupported npy version {version}")


def _descr_text(raw: bytes) -> str | None:
    """The header's ``descr`` as written, read without building a dtype."""
    try:
        end = raw.index(b"\n", 10) if len(raw) > 10 else len(raw)
        start = 10 if raw[6:7] == b"\x01" else 12
        header = ast.literal_eval(raw[start:end].decode("latin1"))
        descr = header.get("descr")
        return descr if isinstance(descr, str) else str(descr)
    except Exception:
        return None


def decode_npy(raw: bytes | None) -> Decoded:
    """Decode one payload to flat row-major float64 pixels.

    Unreadable: empty, an array without elements, bad magic or header, object or other non-numeric dtype,
    or a data size that differs from what the header's shape needs.
    """
    if raw is None or len(raw) == 0:
        return Decoded(None, None, None, "empty file")
    buf = io.BytesIO(raw)
    try:
        shape, fortran, dtype = _header(buf)
    except Exception as exc:  # bad magic or malformed header
        return Decoded(None, None, _descr_text(raw), f"bad header: {exc}".strip()[:200])
    descr = npy_format.dtype_to_descr(dtype)
    descr = descr if isinstance(descr, str) else str(descr)
    if dtype.hasobject:
        return Decoded(None, tuple(shape), descr, "object dtype")
    if dtype.kind not in NUMERIC_KINDS:
        return Decoded(None, tuple(shape), descr, f"unsupported dtype {descr}")
    count = int(np.prod(shape, dtype=np.int64)) if len(shape) else 1
    if count == 0:
        return Decoded(None, tuple(shape), descr, "no pixels")
    need = count * dtype.itemsize
    offset = buf.tell()
    have = len(raw) - offset
    if have < need:
        return Decoded(None, tuple(shape), descr, f"truncated: {have} of {need} data bytes")
    if have > need:
        return Decoded(None, tuple(shape), descr, f"size mismatch: {have} data bytes for {need}")
    flat = np.frombuffer(raw, dtype=dtype, count=count, offset=offset)
    arr = flat.reshape(shape, order="F" if fortran else "C")
    pixels = np.ascontiguousarray(arr, dtype=np.float64).reshape(-1)
    return Decoded(pixels, tuple(int(s) for s in shape), descr, None)
