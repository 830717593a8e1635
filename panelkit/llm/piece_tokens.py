"""Encode texts with a SentencePiece byte-pair model, and decode them again, on flat arrays.

The words that a block of texts brings lie in one array of symbols. Every round
finds the best mergeable pair of each word and merges it in all words at once;
words without such a pair leave the array. Pairs merge in exactly the order in
which the SentencePiece library would take them one by one: best score first,
the leftmost of equals.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from panelkit.llm.words import flat_bytes, text_blocks

#: What the model writes for a space.
SPACE_SIGN = "\u2581"
#: Bytes of text whose new words are merged together, and words whose ids a task remembers.
BLOCK_BYTES, REMEMBERED_WORDS = 1 << 20, 1 << 18
#: Ids that are decoded together.
BLOCK_IDS = 1 << 19
#: Order of a pair that cannot merge.
NEVER = np.iinfo(np.int64).max


class SortedMap:
    """Integer keys to integer values, looked up for whole arrays."""

    def __init__(self, found: dict[int, int], missing: int):
        self.keys = np.array(sorted(found) or [-1], np.int64)
        self.values = np.array([found.get(k, missing) for k in self.keys.tolist()], np.int64)
        self.missing = missing

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], self.missing)


class PieceModel:
    """Tables of a SentencePiece model file of the byte-pair kind with byte fallback.

    A symbol is a piece's id, or the id count plus the code point for a character
    that is no piece.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        codecs.register_error("panelkit-bytes", lambda error: ("\ufffd" * (error.end - error.start), error.end))
        self.size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(self.size)]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(self.size)]
        ids = {piece: i for i, piece in enumerate(pieces) if not special[i]}
        scores = np.array([model.get_score(i) for i in range(self.size)])
        self.order = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        self.chars = SortedMap({ord(p): i for p, i in ids.items() if len(p) == 1}, -1)
        symbol = {c: self.size + ord(c) for p in ids for c in p} | ids
        self.span = self.size + 0x110000
        self.pairs = SortedMap({symbol[p[:k]] * self.span + symbol[p[k:]]: i for p, i in ids.items()
                                for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol}, -1)
        self.neighbours = SortedMap({ord(a) << 21 | ord(b): 1 for p in ids for a, b in zip(p, p[1:])}, 0)
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.longest_gap = self._longest_gap(ids, scores)
        self.forget()

        surfaces = [b"" if model.is_control(i) else " \u2047 ".encode() if model.is_unknown(i)
                    else bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE_SIGN, " ").encode()
                    for i, p in enumerate(pieces)]
        self.surface_ends = np.cumsum([len(s) for s in surfaces])
        self.surface_sizes = np.array([len(s) for s in surfaces])
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.silent = np.array([model.is_control(i) for i in range(self.size)])
        self.opens_with_space = np.array([p.startswith(SPACE_SIGN) and not s for p, s in zip(pieces, special)])

    def forget(self) -> None:
        self.words, self.ids, self.begins = pa.array([], pa.large_binary()), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _longest_gap(self, ids: dict[str, int], scores: np.ndarray) -> int:
        """Spaces in the longest piece of spaces, if gaps always fill with that piece from the left; else 0.

        That holds if spaces merge after everything else and so many of them end up in one piece.
        """
        gaps = {len(p): scores[i] for p, i in ids.items() if len(p) > 1 and not p.strip(SPACE_SIGN)}
        if set(gaps.values()) != {scores.min()}:
            return 0
        spaces = np.full(max(gaps), ids[SPACE_SIGN])
        return len(spaces) if len(self.merge(spaces, np.arange(len(spaces)) == 0)[0]) == 1 else 0

    def join(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols forms and its place in the merge order, if they stand together."""
        made = self.pairs[left * self.span + right]
        return made, np.where(together & (made >= 0), self.order[made], NEVER)

    def split(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Whether each character begins a stretch that no piece reaches into from before it."""
        begins = np.zeros(len(points), bool)
        begins[bounds[:-1]] = True
        begins[1:] |= self.neighbours[points[:-1].astype(np.int64) << 21 | points[1:]] == 0
        if self.longest_gap:
            space = points == ord(SPACE_SIGN)
            at = np.arange(len(points))
            gap = at - np.maximum.accumulate(np.where(space & ~begins, -1, at))
            begins |= space & (gap > 0) & (gap % self.longest_gap == 0)
        return begins

    def merge(self, symbols: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every stretch of symbols to its end: the symbols left, and where each stood at first."""
        place, stretch = np.arange(len(symbols)), np.cumsum(begins)
        made, order = np.full(len(symbols), -1), np.full(len(symbols), NEVER)
        changed = place
        done = []
        while len(symbols):
            changed = changed[changed < len(symbols) - 1]
            after = changed + 1
            made[changed], order[changed] = self.join(symbols[changed], symbols[after],
                                                      stretch[changed] == stretch[after])
            first = np.flatnonzero(np.diff(stretch, prepend=-1))
            sizes = np.diff(first, append=len(stretch))
            best = np.minimum.reduceat(order, first)
            going, best = np.repeat(best != NEVER, sizes), np.repeat(best, sizes)
            at = np.flatnonzero(going & (order == best))
            at = self._taken(symbols, stretch, made, at, best[at])
            symbols[at] = made[at]
            fresh = np.zeros(len(symbols), bool)
            fresh[at] = fresh[at - 1] = True
            done.append((place[~going], symbols[~going]))
            going[at + 1] = False
            symbols, place, stretch, made, order, fresh = (
                a[going] for a in (symbols, place, stretch, made, order, fresh))
            changed = np.flatnonzero(fresh)
            if len(order):
                order[-1] = NEVER
        place, symbols = (np.concatenate(parts) for parts in zip(*done)) if done else (place, symbols)
        back = np.argsort(place)
        return symbols[back], place[back]

    def _taken(self, symbols: np.ndarray, stretch: np.ndarray, made: np.ndarray, at: np.ndarray,
               best: np.ndarray) -> np.ndarray:
        """Those of the best pairs, at ``at``, that merge before anything else does.

        Of overlapping pairs every second one is gone when its turn comes. If a
        merge forms a pair that comes before the remaining ones, the rest of its
        stretch waits.
        """
        if not len(at):
            return at
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        chosen = (np.arange(len(at)) - run) % 2 == 0
        at, best = at[chosen], best[chosen]
        opening = np.diff(stretch[at], prepend=-1) != 0
        if opening.all():
            return at
        last, new = len(symbols) - 1, made[at]
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, last)
        left = symbols[before]
        touching = np.flatnonzero(np.diff(at, prepend=-3) == 2)
        left[touching] = new[touching - 1]
        order_before = self.join(left, new, (at > 0) & (stretch[before] == stretch[at]))[1]
        order_after = self.join(new, symbols[after], (at + 2 <= last) & (stretch[after] == stretch[at]))[1]
        turns = np.cumsum(np.minimum(order_before, order_after) <= best)
        turns_before = np.append(0, turns[:-1])
        return at[turns_before == np.maximum.accumulate(np.where(opening, turns_before, 0))]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word, one after the other, and where each word's ids begin."""
        data, offsets = flat_bytes(words)
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.int64)
        points = np.where(points == 32, ord(SPACE_SIGN), points)
        bounds = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        symbols = self.chars[points]
        symbols = np.where(symbols < 0, self.size + points, symbols)
        symbols, place = self.merge(symbols, self.split(points, bounds))
        # A character that is no piece becomes the ids of its bytes.
        unknown = symbols >= self.size
        code = symbols - self.size
        sizes = np.where(unknown, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
        ids = np.repeat(symbols, sizes)
        spelled = "".join(map(chr, code[unknown].tolist())).encode()
        ids[np.repeat(unknown, sizes)] = self.byte_ids[np.frombuffer(spelled, np.uint8)]
        return ids, np.append(0, np.cumsum(sizes))[np.searchsorted(place, bounds)]

    def known(self, words: pa.Array) -> np.ndarray:
        """Place of every word, all distinct, in ``self.words``; new ones are merged and added."""
        if len(self.words) > REMEMBERED_WORDS:
            self.forget()
        at = pc.index_in(words, self.words)
        new, at = at.is_null().to_numpy(zero_copy_only=False), pc.fill_null(at, 0).to_numpy().astype(np.int64)
        if new.any():
            at[new] = len(self.words) + np.arange(new.sum())
            ids, begins = self.encode_words(words.filter(pa.array(new)))
            self.words = pa.concat_arrays([self.words, words.filter(pa.array(new))])
            self.begins = np.append(self.begins, begins[1:] + len(self.ids))
            self.ids = np.append(self.ids, ids.astype(np.int32))
        return at

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of every text; null texts are empty."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE_SIGN, " ")
        space, empty = pa.scalar(" ", texts.type), pa.scalar("", texts.type)
        texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty))
        data, offsets = flat_bytes(texts)
        starts = data == 32
        starts[1:] &= data[:-1] != 32
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(starts)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        word = self.known(coded.dictionary)[coded.indices.to_numpy()]
        sizes = np.diff(self.begins)[word]
        ends = np.append(0, np.cumsum(sizes))
        flat = self.ids[_ranges(self.begins[word], sizes)]
        return pa.LargeListArray.from_arrays(ends[np.searchsorted(starts, offsets)], pa.array(flat))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of every list of ids, as the SentencePiece library writes it; null lists are empty.

        Ids of control pieces say nothing.
        """
        offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()))
        ids = lists.flatten().to_numpy()
        sizes = self.surface_sizes[ids]
        data = self.surfaces[_ranges(self.surface_ends[ids] - sizes, sizes)]
        bounds = np.append(0, np.cumsum(sizes))[offsets]
        heard = np.append(np.flatnonzero(~self.silent[ids]), len(ids))
        first = heard[np.searchsorted(heard, offsets[:-1])]
        # Encoding puts a space before every text.
        starts = bounds[:-1] + np.append(self.opens_with_space[ids], False)[first] * (first < offsets[1:])
        raw = data.tobytes()
        return pa.array([raw[a:b].decode("utf-8", "panelkit-bytes") for a, b in zip(starts.tolist(), bounds[1:].tolist())],
                        pa.string())


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, as many as its size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _mapper(path: str, work: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(path)
        for batch in batches:
            rest, values = batch.columns
            if work == "encode":
                for a, b in text_blocks(values, BLOCK_BYTES):
                    ids = model.encode(values[a:b]).cast(pa.list_(pa.int32()))
                    yield pa.record_batch([rest[a:b], ids], names=["rest", "made"])
            else:
                ends = np.cumsum(pc.fill_null(pc.list_value_length(values), 0).to_numpy())
                cuts = np.unique(np.append(0, np.flatnonzero(np.diff(ends // BLOCK_IDS, prepend=0, append=-1))))
                for a, b in zip(cuts, cuts[1:]):
                    yield pa.record_batch([rest[a:b], model.decode(values[a:b])], names=["rest", "made"])

    return run


def _apply(rows: DataFrame, path: str, work: str, source: str, target: str) -> DataFrame:
    rest = [c for c in rows.columns if c not in (source, target)]
    kind, result = (StringType(), ArrayType(IntegerType())) if work == "encode" else (
        ArrayType(IntegerType()), StringType())
    given = rows.select(F.struct(*rest).alias("rest"), F.col(source).cast(kind).alias("value"))
    return given.mapInArrow(_mapper(path, work), given.drop("value").schema.add("made", result)).select(
        "rest.*", F.col("made").alias(target))


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``, the text's token ids under the model file.

    Ids equal those of the SentencePiece library without begin and end marks, for
    byte-pair models that add a space before a text and leave it as it is
    otherwise. Null and empty texts have no ids. An input column named like
    ``ids`` is replaced; all others pass through. Nothing is shuffled.
    """
    return _apply(docs, model_path, "encode", text, ids)


def decode_pieces(rows: DataFrame, model_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace the column ``ids`` by ``text``, the text that the ids spell.

    Null and empty lists give an empty text. Bytes that form no character become
    one replacement character each. An input column named like ``text`` is
    replaced; all others pass through.
    """
    return _apply(rows, model_path, "decode", ids, text)
