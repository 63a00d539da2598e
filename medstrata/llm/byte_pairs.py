"""Byte-level BPE: texts to token ids through a finite-state transducer, and back.

Token ``t`` may follow token ``s`` if the merges turn the bytes of both into exactly those
two again; a sequence is the encoding of its bytes if every neighbouring pair may stand
together, and each prefix of a text has one such sequence. That makes the merges a
nondeterministic transducer: a path is the last whole token and the bytes of one begun. States,
sets of paths, are determinised when a text first reaches them. A token is settled once all
paths have it behind them, which takes few bytes more than the longest token has.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medstrata.llm.rows import documents

Ranks = dict[bytes, int]

#: Splits texts into pieces before merging: contractions, words, numbers, punctuation, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Moves and pieces that a Python process remembers, at most; beyond that it begins anew.
MOST_MOVES, MOST_PIECES, LONGEST_PIECE = 400_000, 150_000, 64
#: In long pieces, settled tokens are emitted after so many bytes.
EMIT_AFTER = 4096
UNRANKED = 1 << 62


def read_ranks(path: str) -> Ranks:
    """Token bytes to rank, from lines of base64 and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The ranked merges as tables over token ids and over nodes, the beginnings of tokens.

    A token's id is its rank. ``children`` leads from node and byte to the next node, ``token_at`` tells which
    token ends at a node (-1: none that merges can make), and ``pairs`` what two tokens merge to.
    """

    def __init__(self, ranks: Ranks):
        self.ranks, self.size = ranks, max(ranks.values(), default=0) + 1
        self.length, self.left, self.right = [0] * self.size, [-1] * self.size, [-1] * self.size
        self.pairs: dict[int, int] = {}
        self.children: dict[int, int] = {}
        self.token_at, self.depth, self.is_leaf = [-1], [0], [False]
        for token, rank in ranks.items():
            self.length[rank] = len(token)
            for n in range(1, len(token)):
                if token[:n] in ranks and token[n:] in ranks:
                    self.pairs[ranks[token[:n]] * self.size + ranks[token[n:]]] = rank
            parts = self._before_last_merge(token)
            if len(parts) > 2:
                continue
            if len(parts) == 2:
                self.left[rank], self.right[rank] = parts
            node = 0
            for byte in token:
                self.is_leaf[node] = False
                child = self.children.get(node << 8 | byte)
                if child is None:
                    child = self.children[node << 8 | byte] = len(self.depth)
                    self.token_at.append(-1)
                    self.depth.append(self.depth[node] + 1)
                    self.is_leaf.append(True)
                node = child
            self.token_at[node] = rank

    def _before_last_merge(self, token: bytes) -> list[int]:
        """Ids of the two parts merged last to make the token; more if merges never make it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [self.ranks.get(a + b, UNRANKED) for a, b in zip(parts, parts[1:])]
            least = min(ranked)
            if least == UNRANKED:
                break
            at = ranked.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def may_follow(self, last: int, token: int) -> bool:
        """Whether no merge joins the end of ``last`` to the beginning of ``token``.

        Undoes the merges on both sides of the border, the latest first, and looks
        whether one across it would have come earlier than the one undone.
        """
        left_until = right_until = UNRANKED
        while last >= 0:
            across = self.pairs.get(last * self.size + token, UNRANKED)
            if across < left_until and across <= right_until and across < UNRANKED:  # of equal merges, the left one comes first
                return False
            left, right = self.left[token], self.right[last]
            if right >= 0 and (left < 0 or last > token):
                left_until, last = last, right
            elif left >= 0:
                right_until, token = token, left
            else:
                break
        return True


class Transducer:
    """Encodes pieces of text one byte after the other.

    A state is a tuple of paths, each a node and the token before it, written one after the
    other. Each move tells which token ends at the byte read; the tokens on the way to a place are settled
    once every path comes from there.
    """

    def __init__(self, merges: Merges):
        self.merges = merges
        self._forget()

    def _forget(self) -> None:
        self.states: list[tuple[int, ...]] = [(0, -1)]
        self.numbers = {(0, -1): 0}
        self.moves: dict[int, tuple[int, int]] = {}  # from 256 * state + byte to last token and 256 * next state

    def _move(self, read: int) -> tuple[int, int]:
        merges, old, byte = self.merges, self.states[read >> 8], read & 255
        paths, whole = [], -1
        for k in range(0, len(old), 2):
            node = merges.children.get(old[k] << 8 | byte)
            if node is None:
                continue
            last, token = old[k + 1], merges.token_at[node]
            if whole < 0 <= token and merges.may_follow(last, token):
                whole = token
            if not merges.is_leaf[node]:
                paths += (node, last)
        key = (*paths, 0, whole)  # single bytes are tokens, so every prefix has an encoding
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        self.moves[read] = whole, number << 8
        return self.moves[read]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token itself is that token."""
        if piece in self.merges.ranks:
            return [self.merges.ranks[piece]]
        if len(self.moves) >= MOST_MOVES:
            self._forget()
        ids, ends, state, known = [], [], 0, self.moves.get
        for at in range(0, len(piece), EMIT_AFTER):
            if at:
                settled = self._settled(ends, self.states[state >> 8])
                ids += self._tokens(ends, settled)
                del ends[:settled]
            for byte in piece[at : at + EMIT_AFTER]:
                last, state = known(state + byte) or self._move(state + byte)
                ends.append(last)
        return ids + self._tokens(ends, len(ends))

    def _settled(self, ends: list[int], paths: tuple[int, ...]) -> int:
        """The last place that all paths come through."""
        places = {len(ends) - self.merges.depth[node] for node in paths[::2]}
        while len(places) > 1:
            latest = max(places)
            places.remove(latest)
            places.add(latest - self.merges.length[ends[latest - 1]])
        return max(places.pop(), 0)

    def _tokens(self, ends: list[int], place: int) -> list[int]:
        ids = []
        while place > 0:
            ids.append(ends[place - 1])
            place -= self.merges.length[ids[-1]]
        return ids[::-1]


class Pieces(dict):
    """Packed ids of each piece of text met, computed on first use.

    Broadcast empty; each Python process then keeps what it has learnt for its later tasks.
    """

    def __init__(self, ranks: Ranks):
        self.transducer = Transducer(Merges(ranks))
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.earlier.get(piece) or array("i", self.transducer.encode(piece.encode())).tobytes()
        if len(piece) <= LONGEST_PIECE:
            if len(self) >= MOST_PIECES:
                self.earlier = dict(self)
                self.clear()
            self[piece] = packed
        return packed


#: Leading bytes of well-formed characters in UTF-8: bytes that follow, and the range of the first of those.
LEADS = [
    (range(0xC2, 0xE0), 1, 0x80, 0xBF),
    (range(0xE0, 0xE1), 2, 0xA0, 0xBF),
    (range(0xE1, 0xED), 2, 0x80, 0xBF),
    (range(0xED, 0xEE), 2, 0x80, 0x9F),
    (range(0xEE, 0xF0), 2, 0x80, 0xBF),
    (range(0xF0, 0xF1), 3, 0x90, 0xBF),
    (range(0xF1, 0xF4), 3, 0x80, 0xBF),
    (range(0xF4, 0xF5), 3, 0x80, 0x8F),
]
FOLLOWING = {lead: rule for leads, *rule in LEADS for lead in leads}


class WholeTokens(dict):
    """Text of tokens that begin and end with characters; others raise KeyError."""

    def __init__(self, read: Callable[[int], tuple[str, bytes]]):
        self.read = read

    def __missing__(self, token: int) -> str:
        text, held = self.read(token)
        if held:
            raise KeyError(token)
        self[token] = text
        return text


class TextStream:
    """Turns token ids into text as they come; a state is the bytes of a character not yet complete.

    Bytes that belong to no character become U+FFFD, one for each longest beginning of one.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.moves: dict[bytes, dict[int, tuple[str, bytes]]] = {}
        self.held = b""
        self.whole = WholeTokens(lambda token: self._read(b"", tokens[token]))

    def _read(self, held: bytes, data: bytes) -> tuple[str, bytes]:
        text = []
        for byte in data:
            if held:
                missing, low, high = FOLLOWING[held[0]]
                if len(held) > 1:
                    low, high = 0x80, 0xBF
                if low <= byte <= high:
                    held += bytes([byte])
                    if len(held) > missing:
                        text.append(held.decode())
                        held = b""
                    continue
                text.append("�")
                held = b""
            if byte < 0x80:
                text.append(chr(byte))
            elif byte in FOLLOWING:
                held = bytes([byte])
            else:
                text.append("�")
        return "".join(text), held

    def feed(self, ids: list[int]) -> str:
        """The characters that these ids complete."""
        if not self.held:
            try:
                return "".join(map(self.whole.__getitem__, ids))
            except KeyError:
                pass  # tokens share a character: go through the states
        text, held = [], self.held
        moves = self.moves.setdefault(held, {})
        for token in ids:
            move = moves.get(token)
            if move is None:
                move = moves[token] = self._read(held, self.tokens[token])
            text.append(move[0])
            if move[1] != held:
                held = move[1]
                moves = self.moves.setdefault(held, {})
        self.held = held
        return "".join(text)

    def end(self) -> str:
        """What is left when no more ids come; the stream can then begin anew."""
        left, self.held = "�" if self.held else "", b""
        return left


def replace_column(df: DataFrame, old: str, new: str, kind: str, converter: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """``df`` with column ``old`` turned into ``new`` in Arrow batches; other columns pass as they are."""
    keep = [c for c in df.columns if c != old]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = converter()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], change(batch.column(len(keep)))], names=[*keep, new])

    schema = StructType([*df.select(*keep).schema, *StructType.fromDDL(f"`{new}` {kind}")])
    return df.select(*keep, old).mapInArrow(convert, schema)


def encode_texts(df: DataFrame, ranks: Ranks, pattern: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replaces the column ``text`` by ``ids``, the token ids of the whole text.

    Each match of ``pattern`` is encoded by itself. NULL and empty texts give no ids.
    """
    shared = df.sparkSession.sparkContext.broadcast(Pieces(ranks))  # as large as the vocabulary

    def converter():
        pieces, split = shared.value, regex.compile(pattern).findall

        def change(texts: pa.Array) -> pa.Array:
            packed = [b"".join(map(pieces.__getitem__, split(t.as_py() or ""))) for t in texts]
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))

        return change

    return replace_column(df, text, ids, "array<int>", converter)


def decode_ids(df: DataFrame, ranks: Ranks, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replaces the column ``ids`` by ``text``; NULL gives an empty text, and an unknown id fails."""
    shared = df.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def converter():
        stream = TextStream(shared.value)

        def change(rows: pa.Array) -> pa.Array:
            limits, values = rows.offsets.tolist(), rows.values.to_numpy(zero_copy_only=False)
            return pa.array([stream.feed(values[a:b].tolist()) + stream.end() for a, b in zip(limits, limits[1:])], pa.string())

        return change

    return replace_column(df, ids, text, "string", converter)


def token_digests(docs: DataFrame, ranks: Ranks, pattern: str) -> DataFrame:
    """Per document its number of tokens, and digests of its ids and of the text decoded from them.

    Every row gives one row, also repeated ones and those without an id; NULL counts as the empty text.
    """
    encoded = encode_texts(docs.select("doc_id", "text"), ranks, pattern)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    counted = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    return decode_ids(counted, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, with the ranks in the folder that TOKENIZER_DIR names."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(documents(spark, folder), ranks, SPLIT_PATTERN)
