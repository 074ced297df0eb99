"""Read and write a shard of Simple-8b encoded token ids within a task.

The file consists entirely of little-endian 64-bit words, so a trainer can also memory-map it:

1. data blocks: the concatenated token ids of all documents;
2. block index: the word offset of each block, followed by the end offset of the last block;
3. document index: each document's id, a non-null flag for that id, and its end offset in tokens;
4. footer: the block count, document count, ids per block, and ``MAGIC``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from longshore.llm import simple8b

MAGIC = int.from_bytes(b"S8BTOK01", "little")

_WORD_SIZE_BYTES = 8
_FOOTER_WORDS = 4
_IDS_PER_WRITE = 1024 * simple8b.BLOCK_SIZE


class ShardWriter:
    """Streams documents to a new shard, buffering only the two small indexes until ``finish``."""

    def __init__(self, stream: pa.NativeFile):
        self.n_tokens = 0
        self.n_documents = 0
        self._stream = stream
        self._pending = np.empty(0, np.uint32)
        self._block_words = [np.zeros(1, np.int64)]
        self._documents: list[np.ndarray] = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, end_offsets: np.ndarray
    ) -> None:
        """Append documents, given each document's end offset in ``token_ids``."""
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        columns = [doc_ids.fill_null(0).to_numpy(), has_id, self.n_tokens + end_offsets]
        self._documents.append(np.column_stack(columns))
        self.n_tokens += len(token_ids)
        self.n_documents += len(end_offsets)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= _IDS_PER_WRITE:
            self._write_blocks(_IDS_PER_WRITE)

    def finish(self) -> None:
        """Flush pending token ids, then write the indexes and footer."""
        self._write_blocks(len(self._pending))
        offsets = np.cumsum(np.concatenate(self._block_words))
        footer = np.array(
            [len(offsets) - 1, self.n_documents, simple8b.BLOCK_SIZE, MAGIC]
        )
        for section in (offsets, *self._documents, footer):
            self._stream.write(section.astype("<i8").tobytes())

    def _write_blocks(self, count: int) -> None:
        words, block_words = simple8b.encode(self._pending[:count])
        self._stream.write(words.astype("<u8").tobytes())
        self._block_words.append(block_words)
        self._pending = self._pending[count:]


class ShardReader:
    """Random-access shard reader. Document ``i`` spans tokens ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() // _WORD_SIZE_BYTES - _FOOTER_WORDS
        footer = (
            self._words(footer_offset, _FOOTER_WORDS).tolist()
            if footer_offset >= 0
            else [0]
        )
        if footer[-1] != MAGIC:
            raise ValueError("not a complete token file")
        n_blocks, n_documents, self._block, _ = footer
        doc_index_offset = footer_offset - 3 * n_documents
        self._offsets = self._words(doc_index_offset - n_blocks - 1, n_blocks + 1)
        doc_ids, has_id, end_offsets = (
            self._words(doc_index_offset, 3 * n_documents).reshape(-1, 3).T
        )
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.bounds = np.concatenate([[0], end_offsets])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        start_block = start // self._block
        end_block = -(-end // self._block)
        words = self._words(
            self._offsets[start_block],
            self._offsets[end_block] - self._offsets[start_block],
        )
        base_offset = start_block * self._block
        return simple8b.decode(words.view("<u8"))[
            start - base_offset : end - base_offset
        ]

    def _words(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(
                int(count) * _WORD_SIZE_BYTES, int(offset) * _WORD_SIZE_BYTES
            ),
            "<i8",
        )
