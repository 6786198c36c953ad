"""Encode and decode PNG images with 8 bits per sample, inside the tasks that hold their bytes."""

import struct
import zlib
from collections import defaultdict
from itertools import groupby

import numpy as np

# From the PNG specification: the file signature, the number of channels for each colour type, and the
# first row, first column, row step and column step of each Adam7 interlace pass.
SIGNATURE = bytes.fromhex("89 50 4E 47 0D 0A 1A 0A")
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_ADAM7_PASSES = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)
_RGB, _PALETTE = 2, 3
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4
_IHDR_FORMAT = ">IIBBBBB"


def decode_png(content: bytes) -> np.ndarray:
    """Decode a PNG to an RGB array. Greyscale and palette images are converted to RGB, and alpha is dropped.

    Corrupt or unsupported input raises ``ValueError("undecodable")``.
    """
    try:
        return _decode_pixels(_read_chunks(content))
    except (ValueError, LookupError, OverflowError, struct.error, zlib.error) as exc:
        raise ValueError("undecodable") from exc


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode an 8-bit RGB array as a PNG."""
    height, width, _ = pixels.shape
    scanlines = np.insert(pixels.reshape(height, -1), 0, 0, axis=1)
    header = struct.pack(_IHDR_FORMAT, width, height, 8, _RGB, 0, 0, 0)
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines.tobytes()), b"IEND")
    encoded_chunks = (
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    )
    return SIGNATURE + b"".join(encoded_chunks)


def _read_chunks(content: bytes) -> dict[bytes, bytearray]:
    """Read chunks up to IEND, verifying their CRCs and concatenating their data by chunk type."""
    if not content.startswith(SIGNATURE):
        raise ValueError("another format")
    chunks = defaultdict(bytearray)
    start = len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if zlib.crc32(content[start + 4 : end]).to_bytes(4) != content[end : end + 4]:
            raise ValueError("damaged chunk")
        chunks[chunk_type] += content[start + 8 : end]
        start = end + 4
    return chunks


def _decode_pixels(chunks: dict[bytes, bytearray]) -> np.ndarray:
    width, height, bit_depth, colour_type, compression, filter_method, interlaced = (
        struct.unpack(_IHDR_FORMAT, chunks[b"IHDR"])
    )
    if (
        (bit_depth, compression, filter_method) != (8, 0, 0)
        or interlaced > 1
        or not width * height
    ):
        raise ValueError("unsupported header")
    channels = _CHANNELS_BY_COLOUR_TYPE[colour_type]
    decompressor = zlib.decompressobj()
    # Each pass adds one filter byte per scanline, so a valid image fits within this limit.
    data = np.frombuffer(
        decompressor.decompress(chunks[b"IDAT"], height * (width * channels + 8)),
        np.uint8,
    )
    if not decompressor.eof or len(data) < height * width * channels:
        raise ValueError("wrong amount of data")
    image = np.empty((height, width, channels), np.uint8)
    for top, left, row_step, col_step in (
        _ADAM7_PASSES if interlaced else [(0, 0, 1, 1)]
    ):
        if (subimage := image[top::row_step, left::col_step]).size:
            scanlines, data = np.split(data, [subimage.size + len(subimage)])
            subimage[:] = _unfilter(
                scanlines.reshape(len(subimage), 1 + subimage[0].size), channels
            )
    if colour_type == _PALETTE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[image[..., 0]]
    return image[..., :3] if channels > 2 else image[..., :1].repeat(3, axis=2)


def _unfilter(scanlines: np.ndarray, channels: int) -> np.ndarray:
    """Reverse the scanline filters: by diagonal from the first to the last Average or Paeth row, and by row elsewhere."""
    filters = scanlines[:, 0]
    residuals = scanlines[:, 1:].reshape(len(scanlines), -1, channels)
    if filters.max() > _PAETH:
        raise ValueError("unknown row filter")
    padded = np.zeros((len(scanlines) + 1, residuals.shape[1] + 1, channels), np.uint8)
    padded[1:, 1:] = residuals
    average_or_paeth_rows = np.flatnonzero(filters >= _AVERAGE)
    start, stop = (
        (average_or_paeth_rows[0], average_or_paeth_rows[-1] + 1)
        if len(average_or_paeth_rows)
        else (0, 0)
    )
    _unfilter_by_rows(padded[: start + 1], filters[:start])
    _unfilter_by_diagonals(padded[start : stop + 1], filters[start:stop])
    _unfilter_by_rows(padded[stop:], filters[stop:])
    return padded[1:, 1:]


def _unfilter_by_rows(padded: np.ndarray, filters: np.ndarray) -> None:
    """Reverse Sub and Up filters in place, vectorized over consecutive rows with the same filter type."""
    offset = 0
    for filter_type, run in groupby(filters.tolist()):
        rows = padded[offset : offset + len(list(run)) + 1]
        if filter_type == _SUB:
            np.cumsum(rows[1:], axis=1, dtype=np.uint8, out=rows[1:])
        elif filter_type == _UP:
            np.cumsum(rows, axis=0, dtype=np.uint8, out=rows)
        offset += len(rows) - 1


def _unfilter_by_diagonals(padded: np.ndarray, filters: np.ndarray) -> None:
    """Reverse filters in place, one strided slice per anti-diagonal, as pixels depend only on those left and above."""
    height = len(filters)
    width = padded.shape[1] - 1
    pixels = padded.reshape(-1, padded.shape[2])
    row_masks = {
        filter_type: filters[:, None] == filter_type
        for filter_type in set(filters.tolist())
    }
    for diagonal in range(height + width - 1 if height else 0):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        start, stop = diagonal + top * width, diagonal + (bottom - 1) * width + 1
        upper_left, above, left, current = [
            pixels[start + offset : stop + offset : width]
            for offset in (0, 1, width + 1, width + 2)
        ]
        neighbours = (
            left.astype(np.int16),
            above.astype(np.int16),
            upper_left.astype(np.int16),
        )
        for filter_type in filter(None, row_masks):
            predicted = _predict(filter_type, *neighbours).astype(np.uint8)
            current += (
                predicted
                if len(row_masks) == 1
                else predicted * row_masks[filter_type][top:bottom]
            )


def _predict(
    filter_type: int, left: np.ndarray, above: np.ndarray, upper_left: np.ndarray
) -> np.ndarray:
    if filter_type == _AVERAGE:
        return (left + above) >> 1
    if filter_type != _PAETH:
        return left if filter_type == _SUB else above
    delta_x = above - upper_left
    delta_y = left - upper_left
    dist_left = abs(delta_x)
    dist_above = abs(delta_y)
    dist_upper_left = abs(delta_x + delta_y)
    nearest_upper = np.where(dist_above <= dist_upper_left, above, upper_left)
    return np.where(
        dist_left <= np.minimum(dist_above, dist_upper_left), left, nearest_upper
    )
