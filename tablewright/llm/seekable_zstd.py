"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard decoder can read the
file sequentially.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_PAIR, _PAIR_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class BundleWriter:
    """In-memory writer that closes a frame once it reaches `frame_bytes`. Records are not split."""

    def __init__(self, frame_bytes: int) -> None:
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._content = bytearray()
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    @property
    def size(self) -> int:
        """Total compressed size of the closed frames, in bytes."""
        return len(self._content)

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(struct.pack(_PAIR, len(frame), len(self._open_frame)))
        self._content += frame
        self._open_frame = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytearray:
        """Close any open frame, append the seek table and return the file contents."""
        if self._open_frame:
            self._close_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._content += (
            struct.pack(_PAIR, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self._content


class BundleReader:
    """Random-access frame reader that loads only the seek table up front."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - _FOOTER_BYTES
        footer = (
            self._read(footer_offset, _FOOTER_BYTES)
            if footer_offset > 0
            else bytes(_FOOTER_BYTES)
        )
        self.frames, flags, magic = struct.unpack(_FOOTER, footer)
        entry_bytes = _PAIR_BYTES + (4 if flags & _HAS_CHECKSUMS else 0)
        table_bytes = self.frames * entry_bytes
        if magic != _SEEKABLE_MAGIC or table_bytes > footer_offset:
            raise ValueError("The file does not end in a Zstandard seek table.")
        seek_table = self._read(footer_offset - table_bytes, table_bytes)
        entry_offsets = range(0, table_bytes, entry_bytes)
        frame_sizes = (
            struct.unpack_from(_PAIR, seek_table, offset)[0] for offset in entry_offsets
        )
        self._offsets = list(accumulate(frame_sizes, initial=0))

    def _read(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def frame(self, index: int) -> bytes:
        """Return one decompressed frame, verified against its checksum."""
        start, stop = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._read(start, stop - start))
