"""SentencePiece encoding by merges, through the last token of every prefix, and decoding."""

from __future__ import annotations

import codecs
import hashlib
import heapq
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from buyerlens.llm.worker import kept

BLANK = "▁"  # how pieces write a blank
# No piece holds a blank after another character or a line break, so words are encoded one by one.
WORD = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n")
# Entries that a worker remembers before it starts anew, which bounds its memory.
MAX_WORDS, MAX_PAIRS, MAX_WORD_CHARS = 500_000, 1_000_000, 100
SLICE_SIZE = 1 << 21  # bytes or tokens that a task works on at a time, beyond a single longer text

codecs.register_error("one for each byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceEncoder:
    """Encodes and decodes as the library does for a model that merges pieces by score.

    Merging has a local test: pieces are the encoding of their text if, and only
    if, each two neighbours stay apart when encoded alone.  So every prefix of a
    word has one last piece: the match ending there that stays apart from the
    last piece of the prefix before it.  An automaton lists the matches, the
    table keeps the last pieces, and the word's pieces are read from it backwards.

    Runs of blanks share one score, so that only their place decides which merge
    first; they are merged step by step.  The model must put one blank before a
    text, leave it as it is otherwise and write unknown characters as bytes;
    others are refused.
    """

    def __init__(self, model: bytes):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        names = [library.id_to_piece(i) for i in ids]
        self.bytes = [i for i in ids if library.is_byte(i)]
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        self.ids = {names[i]: i for i in ids if i not in special and not library.is_byte(i)}
        self.ranks = {name: -library.get_score(i) for name, i in self.ids.items()}
        self.names, self.end_id = names, library.eos_id()
        self.surfaces = np.array([library.decode([i]).encode() if i in special else name.replace(BLANK, " ").encode()
                                  for i, name in enumerate(names)], object)
        self.surfaces[self.bytes] = [bytes([value]) for value in range(256)]
        self.blanked = {i for name, i in self.ids.items() if name[0] == BLANK}

        probe = " a  b\tÅﬁ　 "
        self.halves, matches, apart = {}, Automaton(), {i: {} for i in self.ids.values()}
        for name, i in self.ids.items():
            if len(name) > 1 and name.strip(BLANK):
                parts = self._merged(name, self.ranks[name])
                if len(parts) != 2:
                    continue  # merging never makes this piece
                self.halves[i] = tuple(self.ids[p] for p in parts)
            if len(name) == 1 or name.strip(BLANK):
                matches.add_word(name, (i, len(name), apart[i]))
        matches.make_automaton()
        self.matches = matches.iter
        self.made = {i: self.ranks[names[i]] if i in self.halves else float("-inf") for i in self.ids.values()}
        if (len(self.bytes) != 256 or special.intersection(self.bytes) or library.decode(library.encode(probe)) != probe
                or library.encode("a", out_type=str)[0][0] != BLANK
                or any("\n" in name or BLANK in name.lstrip(BLANK) or name[:2] == 2 * BLANK and name.strip(BLANK) for name in self.ids)
                or any(self.made[half] >= self.made[i] for i, two in self.halves.items() for half in two)):
            raise ValueError("the model is not one of merged pieces that keep texts as they are")
        self.known, self.apart, self.pairs = {}, apart, 0

    def _merged(self, text: str, below: float = float("inf")) -> list[str]:
        """Merge the best-ranked neighbours, leftmost first, as long as their rank is lower than ``below``."""
        parts, after, before = list(text), [*range(1, len(text)), None], [None, *range(len(text) - 1)]
        ranked = [(self.ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(text, text[1:])) if a + b in self.ranks]
        heapq.heapify(ranked)
        while ranked:
            rank, i, joined = heapq.heappop(ranked)
            j = after[i]
            if rank >= below or parts[i] is None or j is None or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[i] is not None:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left is not None and right is not None and parts[left] + parts[right] in self.ranks:
                    pair = parts[left] + parts[right]
                    heapq.heappush(ranked, (self.ranks[pair], left, pair))
        return [p for p in parts if p is not None]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two pieces side by side are what their joint text is encoded as.

        Goes back through the merges that made them.  At each time two parts
        touch at the border; they must not have merged before one of them became
        part of a longer one.
        """
        left_ends = right_ends = float("inf")
        while True:
            joined = self.ranks.get(self.names[left] + self.names[right])
            if joined is not None and joined < left_ends and joined <= right_ends:
                return False
            if self.made[left] > self.made[right]:
                left_ends, left = self.made[left], self.halves[left][1]
            elif right in self.halves:
                right_ends, right = self.made[right], self.halves[right][0]
            else:
                return True

    def _word(self, word: str) -> list[int]:
        """Tokens of one word with the blanks before it."""
        rest = word.lstrip(BLANK)
        blanks = len(word) - len(rest)
        if blanks:
            rest = BLANK + rest
        last, sizes, done = [None] * (len(rest) + 1), [1] * (len(rest) + 1), -1
        for end, (piece, size, apart) in self.matches(rest):
            if end == done:
                continue
            previous = last[end + 1 - size]
            if previous is not None:
                fits = apart.get(previous)
                if fits is None:
                    fits = apart[previous] = self._stay_apart(previous, piece)
                    self.pairs += 1
                if not fits:
                    continue
            last[end + 1], sizes[end + 1], done = piece, size, end
        tokens, end = [], len(rest)
        while end:
            if last[end] is None:  # a character without a piece
                tokens += [self.bytes[b] for b in reversed(rest[end - 1].encode())]
            else:
                tokens.append(last[end])
            end -= sizes[end]
        tokens.reverse()
        if blanks > 1:
            if tokens[0] == self.ids[BLANK]:
                del tokens[0]
            else:
                blanks -= 1
            tokens = [self.ids[p] for p in self._merged(BLANK * blanks)] + tokens
        return tokens

    def _tokens(self, text: str) -> tuple[int, ...]:
        """Tokens of a text that a blank precedes, without an end id."""
        found = []
        for word in WORD.findall(BLANK + text.replace(" ", BLANK)) if text else ():
            tokens = self.known.get(word)
            if tokens is None:
                tokens = tuple(self._word(word))
                if len(word) <= MAX_WORD_CHARS:
                    self.known[word] = tokens
            found.append(tokens)
        return found[0] if len(found) == 1 else tuple(chain.from_iterable(found))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of whole texts, each with an end id; a null text is an empty one.

        Texts are cut at their blanks and each distinct word is encoded once.
        Those in which blanks meet stay whole, as a run of blanks is encoded together.
        """
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, f"^ | $|[ {BLANK}] ")
        words = pc.split_pattern(pc.if_else(whole, pc.replace_substring(texts, " ", BLANK), texts), " ")
        coded = words.flatten().dictionary_encode()
        tokens = [*map(self._tokens, coded.dictionary.to_pylist()), [self.end_id]]
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        if self.pairs > MAX_PAIRS:
            self.pairs = 0
            for apart in self.apart.values():
                apart.clear()

        row_ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        codes = np.insert(coded.indices.to_numpy(), row_ends, len(tokens) - 1)
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter(chain.from_iterable(tokens), np.int32, sizes.sum())
        ends = np.cumsum(sizes[codes])
        shift = (np.cumsum(sizes) - sizes)[codes] - (ends - sizes[codes])
        ids = flat[np.repeat(shift, sizes[codes]) + np.arange(ends[-1] if len(ends) else 0)]
        offsets = np.concatenate([[0], ends[row_ends + np.arange(len(row_ends))]])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Texts of lists of token ids; the blank put before a text is taken off again.

        Bytes that form no character become one replacement character each;
        control ids have no text and may stand between the bytes of a character.
        """
        offsets, texts = ids.offsets.to_numpy(), []
        parts = self.surfaces[ids.values.to_numpy()]
        for start, end in zip(offsets, offsets[1:]):
            text = b"".join(parts[start:end].tolist())
            if text[:1] == b" " and next(i for i in ids.values[start:end].to_numpy() if self.surfaces[i]) in self.blanked:
                text = text[1:]
            texts.append(text.decode("utf-8", "one for each byte"))
        return pa.array(texts, pa.string())


def _slices(batch: pa.RecordBatch, place: int):
    """Cut a batch where one column has reached ``SLICE_SIZE``, beyond a single longer value."""
    column = batch.column(place)
    sizes = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
    parts = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False)) // SLICE_SIZE
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def _exchanged(rows: DataFrame, model: bytes, source: str, target: str, kind: DataType, convert) -> DataFrame:
    """Put the column ``target``, made by ``convert(encoder, column)``, in the place of ``source``."""
    rows = rows.select(*(c for c in rows.columns if c not in (source, target)), source)
    key = f"pieces {hashlib.sha256(model).hexdigest()}"

    def run(batches):
        encoder = kept(key, lambda: PieceEncoder(model))
        for batch in batches:
            place = batch.num_columns - 1
            for part in _slices(batch, place):
                yield part.set_column(place, target, convert(encoder, part.column(place)))

    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], StructField(target, kind)]))


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode each whole ``text`` of ``docs``: the column ``tokens``, ids with an end id, takes its place.

    ``model`` holds the bytes of a SentencePiece model of the merging type.  A
    null or empty text has the end id only.  All rows and other columns stay,
    repeated ones too, but for an earlier column ``tokens``.
    """
    return _exchanged(docs, model, "text", "tokens", ArrayType(IntegerType()), PieceEncoder.encode)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode the ids in ``tokens``: the column ``text`` takes their place; null or no ids give an empty text."""
    return _exchanged(encoded, model, "tokens", "text", StringType(), PieceEncoder.decode)
