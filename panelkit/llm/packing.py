"""Pack tokenised documents into training sequences of balanced cost.

A piece of n tokens costs ``n + n * n / balance``: the linear part stands for the
feed-forward layers, the quadratic one for attention. Pieces are taken from the
dearest down, and each goes to the cheapest sequence that still has room. Where
none has room for a whole piece, it is cut, so sequences end up full.
"""

from __future__ import annotations

import heapq
import struct
import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

#: Tokens that one task packs at a time; the last sequences of a block are the only short ones.
BLOCK_TOKENS = 2 << 20
#: Words whose ids a task remembers.
REMEMBERED_WORDS = 1 << 19
_PUNCTUATION = b".,;:!?%&#$*|()-"
#: Letters before this one have no combining forms and lower-case one by one.
LATIN_END = "\u0250"
#: Byte-level models write a byte that is no visible Latin-1 character as the next free character from U+0100.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


class WordIds(dict):
    """Token ids of white-space separated words as bytes, filled in as words appear.

    The tokenizer drops white space before it splits further, so the ids of a
    text are those of its words, one after the other.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.encode, self.merge = tokenizer.encode, tokenizer.model.tokenize

    def ids(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and max(text) < LATIN_END:
            # One run of Latin letters is one unit for the model, so the steps before it can be left out.
            units = text.lower().encode().decode("latin-1").translate(BYTE_SIGNS)
            found = [token.id for token in self.merge(units)]
        else:
            found = self.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        stem = word.rstrip(_PUNCTUATION)
        # Letters and the punctuation after them are separate tokens in any case.
        if word.isalpha() and not word.islower():
            found = self[word.lower()]
        elif stem and len(stem) < len(word) and stem.decode().isalpha():
            found = self[stem] + self[word[len(stem):]]
        else:
            found = self.ids(word)
        self[word] = found
        return found

    def of_text(self, text: bytes, end_id: int) -> np.ndarray:
        ids = b"".join(map(self.__getitem__, text.split()))
        return np.frombuffer(ids + end_id.to_bytes(4, "little"), "<u4")


def word_ids(path: str) -> WordIds:
    """The worker's one table for this tokenizer, which is loaded once; each task leaves the table empty."""
    shared = sys.modules.setdefault("_panelkit_word_ids", ModuleType("_panelkit_word_ids")).__dict__
    if path not in shared:
        shared[path] = WordIds(path)
    return shared[path]


def pack_lengths(lengths: list[int], capacity: int, balance: int) -> list[tuple[int, int, int, int, int]]:
    """Place texts of the given lengths: (text, start, length, sequence, offset) for every piece.

    Text beyond full sequences is split off first. The rest fills as many
    sequences as its tokens need. Only what remains below one capacity is left
    over, in sequences whose sizes are powers of two and need no padding.
    """
    placed, open_pieces, sequence = [], [], 0
    for i, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            placed.append((i, start, capacity, sequence, 0))
            sequence += 1
        if n % capacity:
            open_pieces.append((n % capacity, i, n - n % capacity))
    total = sum(p[0] for p in open_pieces)
    sizes = [capacity] * (total // capacity)
    rest = total % capacity
    sizes += [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    rooms = {sequence + k: size for k, size in enumerate(sizes)}
    filled = dict.fromkeys(rooms, 0)
    cheapest = [(0.0, s) for s in rooms]
    heapq.heapify(cheapest)
    pieces = [(-n, i, start) for n, i, start in open_pieces]
    heapq.heapify(pieces)
    while pieces:
        n, i, start = heapq.heappop(pieces)
        n, passed = -n, []
        while cheapest and rooms[cheapest[0][1]] < n:
            passed.append(heapq.heappop(cheapest))
            if len(passed) > 64:
                break
        if cheapest and rooms[cheapest[0][1]] >= n:
            cost, s = heapq.heappop(cheapest)
            size = n
        else:
            # No sequence near the cheap end takes the whole piece: the roomiest of them takes what it can.
            best = max(range(len(passed)), key=lambda k: (rooms[passed[k][1]], -k))
            cost, s = passed.pop(best)
            size = min(rooms[s], n)
            if size < n:
                heapq.heappush(pieces, (size - n, i, start + size))
        placed.append((i, start, size, s, filled[s]))
        filled[s] += size
        rooms[s] -= size
        for entry in passed:
            heapq.heappush(cheapest, entry)
        if rooms[s]:
            heapq.heappush(cheapest, (cost + size + size * size / balance, s))
    return placed


def _pack(path: str, end_id: int, capacity: int, balance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first = word_ids(path), TaskContext.get().partitionId() << 33
        rests, texts, held = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal first
            placed = pack_lengths([len(t) for t in texts], capacity, balance)
            columns = np.array(placed, np.int64).reshape(-1, 5).T
            out = pa.record_batch([
                pa.concat_arrays(rests).take(pa.array(columns[0])), pa.array(columns[1]), pa.array(columns[2]),
                pa.array([texts[i][s:s + n].tobytes() for i, s, n, _, _ in placed], pa.binary()),
                pa.array(np.array([len(t) for t in texts], np.int64)[columns[0]]),
                pa.array(columns[3] + first), pa.array(columns[4])],
                names=["rest", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += int(columns[3].max()) + 1
            rests.clear()
            texts.clear()
            return out

        for batch in batches:
            rest, bodies = batch.column(0), pc.fill_null(batch.column(1).cast(pa.binary()), b"")
            begun = 0
            for i, body in enumerate(bodies):
                texts.append(known.of_text(body.as_py(), end_id))
                held += len(texts[-1])
                if held >= BLOCK_TOKENS:
                    rests.append(rest[begun:i + 1])
                    begun, held = i + 1, 0
                    yield flush()
            rests.append(rest[begun:])
        if texts:
            yield flush()
        # The worker process goes on to tasks of other kinds, which need the memory.
        known.clear()
        pa.default_memory_pool().release_unused()

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", capacity: int = 4096, end_id: int = 2,
                   balance: int = 4096) -> DataFrame:
    """Tokenise ``docs`` and place them in sequences of at most ``capacity`` tokens.

    Returns one row per piece: the input's columns other than the text, then
    ``start`` (the text's tokens before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence. Every token, the closing ``end_id`` included, lies in exactly
    one piece. Null and empty texts are one piece of one token. Tasks pack their
    own texts in blocks, so nothing is shuffled; ``sequence_id`` is unique but not
    consecutive. Input columns named like the new ones are dropped.
    """
    made = ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    rest = [c for c in docs.columns if c != text and c not in made]
    packed = docs.select(F.struct(*rest).alias("rest"), F.col(text).cast("string").alias("text"))
    row = packed.drop("text").schema
    for name in made:
        row = row.add(name, BinaryType() if name == "ids" else LongType())
    return packed.mapInArrow(_pack(tokenizer_path, end_id, capacity, balance), row).select("rest.*", *made)
