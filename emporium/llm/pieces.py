"""Encode text with a SentencePiece BPE model, and decode it again.

For every prefix of a text there is exactly one token with which its encoding
ends. The encoder fills a table of these last tokens from left to right: an
automaton lists the vocabulary pieces that end at a position, and the one that
may follow the last token of the prefix before it is kept. Reading the table
from the end back gives the ids, in time linear in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Encoded words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


class PrefixEncoder:
    """The tables of one model; ``encode`` gives ids as little-endian uint32 bytes."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        m = self.library
        probe = "a  b ﬁ\t\r\n "
        if m.normalize(probe).replace(SPACE, " ").strip(" ") != probe.strip(" "):
            raise ValueError("only models that leave characters and white space as they are can be used")
        self.prefix = m.normalize("a").startswith(SPACE)
        self.unknown = m.unk_id()
        self.bytes = {m.id_to_piece(i): i for i in range(m.get_piece_size()) if m.is_byte(i)}
        ids = [
            i
            for i in range(m.get_piece_size())
            if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))
        ]
        self.ids = {m.id_to_piece(i): i for i in ids}
        order = sorted(ids, key=lambda i: -m.get_score(i))
        self.rank = {m.id_to_piece(i): k for k, i in enumerate(order)}
        self.halves = {p: h for p in self.rank if len(p) > 1 and (h := self._last_merge(p))}
        self.automaton = ahocorasick.Automaton()
        for p in self.rank:
            if len(p) == 1 or p in self.halves:
                self.automaton.add_word(p, (p, len(p)))
        self.automaton.make_automaton()
        inner_space = any(SPACE in p.lstrip(SPACE) for p in self.rank)
        # No piece crosses from a letter to a space, so words encode on their own.
        self.words = re.compile(".+" if inner_space else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.edges = lru_cache(maxsize=None)(self._edge)

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge forms the piece; None if merging never forms it."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, inf) for a, b in zip(parts, parts[1:])]
            k = ranks.index(min(ranks))
            if ranks[k] == inf:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], parts[1]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """Parts at the piece's left (0) or right (1) edge, with the ranks of the merges that make and absorb them."""
        found, absorbed = [], inf
        while True:
            made = self.rank[piece] if piece in self.halves else -1
            found.append((piece, made, absorbed))
            if piece not in self.halves:
                return found
            piece, absorbed = self.halves[piece][side], made

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay apart when their joined text is encoded."""
        for a, a_made, a_gone in self.edges(left, 1):
            for b, b_made, b_gone in self.edges(right, 0):
                joined = self.rank.get(a + b, inf)
                # Of equal merges the left one comes first.
                if joined < a_gone and joined <= b_gone and a_made <= b_gone and b_made < a_gone:
                    return False
        return True

    def _word(self, word: str) -> bytes:
        last: list[str | None] = [None] * (len(word) + 1)
        for end, (piece, length) in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - length]
                if before is not None:
                    ok = self.pairs.get((before, piece))
                    if ok is None:
                        ok = self.pairs[before, piece] = self.compatible(before, piece)
                    if not ok:
                        continue
                last[end + 1] = piece
        ids, at = [], len(word)
        while at:
            piece = last[at]
            if piece is not None:
                ids.append(self.ids[piece])
                at -= len(piece)
                continue
            at -= 1  # a character that no piece holds
            raw = word[at].encode()
            ids += [self.bytes[f"<0x{x:02X}>"] for x in reversed(raw)] if self.bytes else [self.unknown]
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        spaced = (SPACE if self.prefix else "") + text.replace(" ", SPACE)
        if len(self.pairs) > 4 * REMEMBERED_WORDS:
            self.pairs.clear()
        known, out = self.known, []
        for word in self.words.findall(spaced):
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                if len(word) < 100:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def forget(self) -> None:
        """Drop what was remembered of the texts; the model's own tables stay."""
        self.pairs.clear()
        self.known.clear()

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PrefixEncoder:
    """A Python worker builds the tables of a model once and keeps them for its next tasks."""
    return PrefixEncoder(model)


def _model_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encoded(text: Column, model_path: str, ends: bool = True) -> Column:
    """A struct of ``ids`` (binary: little-endian uint32, as training files pack them) and ``decoded``.

    The model file is read where the query is written and sent to the tasks.
    NULL counts as empty text; with ``ends`` every text gets the begin and end ids.
    """
    model = _model_bytes(model_path)

    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = encoder(model)
        first, final = (np.array([i], "<u4").tobytes() if ends else b"" for i in (table.library.bos_id(), table.library.eos_id()))
        try:
            for texts in batches:
                ids = [first + table.encode(t or "") + final for t in texts]
                yield pd.DataFrame({"ids": ids, "decoded": [table.decode(i) for i in ids]})
        finally:  # the worker lives on, and its next task may need the memory for something else
            table.forget()

    return encode(text)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``ids`` and ``decoded`` of every whole ``text``; columns so named are replaced."""
    both = docs.withColumn("_encoded", encoded(F.col("text"), model_path))
    return both.withColumns({"ids": F.col("_encoded.ids"), "decoded": F.col("_encoded.decoded")}).drop("_encoded")
