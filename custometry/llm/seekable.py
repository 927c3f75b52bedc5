"""Read and write files in the Zstandard seekable format, with one document per frame.

    document frames | skippable frame with the document ids | skippable frame with the seek table

The seek table stores each frame's compressed size, uncompressed size and checksum, which allows random
access to documents. Any zstd tool can decompress a whole file into the concatenated documents.
"""

import struct
from array import array
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and struct layouts. The id frame uses a magic number that zstd reserves for application data.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
ID_FRAME_MAGIC = 0x184D2A50
CHECKSUM_FLAG = 0x80
HEADER, ENTRY, FOOTER = "<II", "<III", "<IBI"
HEADER_BYTES, ENTRY_BYTES, FOOTER_BYTES = map(struct.calcsize, (HEADER, ENTRY, FOOTER))


class CorruptFileError(ValueError):
    """Raised when a token file fails an integrity check."""


class Frame(NamedTuple):
    """One document's compressed tokens, with the size and checksum of the uncompressed data."""

    data: bytes
    size: int
    checksum: int


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(HEADER, magic, len(content)) + content


def compress(documents: Iterable[bytes], level: int) -> Iterator[Frame]:
    """Compress each document into a frame that can be decompressed independently."""
    compressor = zstandard.ZstdCompressor(level=level)
    return (
        Frame(compressor.compress(content), len(content), _checksum(content))
        for content in documents
    )


def write_file(
    sink: BinaryIO, documents: Iterable[tuple[int | None, Frame]], bytes_per_token: int
) -> tuple[int, int]:
    """Write frames, which must be sorted by id with nulls last. Return the document and token counts."""
    entries = bytearray()
    doc_ids = array("q")
    uncompressed_bytes = 0
    for doc_id, frame in documents:
        sink.write(frame.data)
        entries += struct.pack(ENTRY, len(frame.data), frame.size, frame.checksum)
        uncompressed_bytes += frame.size
        if doc_id is not None:
            doc_ids.append(doc_id)
    n_documents = len(entries) // ENTRY_BYTES
    index = bytes([bytes_per_token]) + np.array(doc_ids, "<i8").tobytes()
    id_frame = _build_skippable_frame(
        ID_FRAME_MAGIC, index + struct.pack("<I", _checksum(index))
    )
    entries += struct.pack(ENTRY, len(id_frame), 0, _checksum(b""))
    footer = struct.pack(FOOTER, n_documents + 1, CHECKSUM_FLAG, FOOTER_MAGIC)
    sink.write(
        id_frame + _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(entries) + footer)
    )
    return n_documents, uncompressed_bytes // bytes_per_token


class TokenFile:
    """Random-access reader for a token file. Opening it reads only the id frame and the seek table."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = source.seek(0, 2)
        n_frames, flags, magic = struct.unpack(
            FOOTER, self._read(file_size - FOOTER_BYTES, file_size)
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC) or not n_frames:
            raise CorruptFileError("The file does not end in a seek table.")
        table_start = file_size - FOOTER_BYTES - n_frames * ENTRY_BYTES
        entries = (
            np.frombuffer(self._read(table_start, file_size - FOOTER_BYTES), "<u4")
            .reshape(-1, 3)
            .astype(np.int64)
        )
        self._offsets = np.r_[0, np.cumsum(entries[:, 0])]
        self._checksums = entries[:, 2]
        if self._offsets[-1] != table_start - HEADER_BYTES:
            raise CorruptFileError(
                "The seek table does not add up to the size of the file."
            )
        index = self._read(self._offsets[-2] + HEADER_BYTES, self._offsets[-1])
        if struct.pack("<I", _checksum(index[:-4])) != index[-4:]:
            raise CorruptFileError("The list of documents fails its checksum.")
        self._dtype = np.dtype(f"<u{index[0]}")
        self.doc_ids = np.frombuffer(index[1:-4], "<i8")
        self.starts = np.r_[0, np.cumsum(entries[:-1, 1])] // self._dtype.itemsize

    def __len__(self) -> int:
        return len(self.starts) - 1

    def _read(self, start: int, end: int) -> bytes:
        if not 0 <= start <= end:
            raise CorruptFileError("The file is shorter than its seek table says.")
        self._source.seek(int(start))
        return self._source.read(int(end - start))

    def frames_of(self, doc_id: int) -> range:
        """Return the frame indices for `doc_id`: empty if it is missing, more than one if it is duplicated."""
        return range(
            np.searchsorted(self.doc_ids, doc_id),
            np.searchsorted(self.doc_ids, doc_id, "right"),
        )

    def doc_id(self, frame_index: int) -> int | None:
        """Return the id of the document in a frame, or None if it has no id."""
        return (
            int(self.doc_ids[frame_index]) if frame_index < len(self.doc_ids) else None
        )

    def tokens(self, frame_index: int) -> np.ndarray:
        """Read, decompress and verify one frame."""
        try:
            content = self._decompressor.decompress(
                self._read(self._offsets[frame_index], self._offsets[frame_index + 1])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be decompressed."
            ) from error
        expected_size = (
            self.starts[frame_index + 1] - self.starts[frame_index]
        ) * self._dtype.itemsize
        if (len(content), _checksum(content)) != (
            expected_size,
            self._checksums[frame_index],
        ):
            raise CorruptFileError(f"Frame {frame_index} fails its checksum.")
        return np.frombuffer(content, self._dtype)
