"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is itself a skippable frame, so any Zstandard tool can still decompress the file sequentially.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and struct layouts. Each seek table entry holds a frame's compressed size, original size and checksum.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Groups records into frames of up to ``frame_bytes``. Records are never split; a larger one gets its own frame."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._frame, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record, and return its frame index and its offset within the decompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._close_frame()
        location = len(self._entries), len(self._frame)
        self._frame += record
        return location

    def finish(self) -> None:
        self._close_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(_HEADER.pack(_TABLE_MAGIC, len(seek_table)) + seek_table)

    def _close_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._stream.write(compressed)
            self._entries.append(
                _ENTRY.pack(len(compressed), len(self._frame), _checksum(self._frame))
            )
            self._frame.clear()


class SeekableReader:
    """Reads individual frames written by ``SeekableWriter``. A corrupt seek table or frame raises ``ValueError``."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        num_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, footer_offset))
            if footer_offset > 0
            else (0, 0, 0)
        )
        table_bytes = num_frames * _ENTRY.size
        if (magic, flags) != (
            _FOOTER_MAGIC,
            _HAS_CHECKSUMS,
        ) or table_bytes > footer_offset:
            raise ValueError("The file does not end in a seek table with checksums")
        self._file = file
        self._entries = list(
            _ENTRY.iter_unpack(file.read_at(table_bytes, footer_offset - table_bytes))
        )
        self._offsets = [0, *accumulate(size for size, _, _ in self._entries)]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, frame_idx: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[frame_idx]
        try:
            content = zstandard.decompress(
                self._file.read_at(compressed_size, self._offsets[frame_idx])
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {frame_idx} is damaged") from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise ValueError(f"Frame {frame_idx} is damaged")
        return content
