"""Packing tokenised documents into training sequences, in order and with little padding.

Documents are laid end to end in their stored order. Cuts may fall at document
ends, at sentence ends, or at fixed steps inside very long sentences. Dynamic
programming picks the cuts that minimise padding plus a penalty for each
truncated document; as a window's cost is linear in its start, the best start
comes from a monotone queue in constant time.
"""

from __future__ import annotations

import unicodedata
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from termsight.llm.texts import id_and_text, load_tokenizer, map_texts

# What a cut costs, in tokens of padding: none at a document's end, little at a sentence's end, more inside one.
SENTENCE_PENALTY = 4
INNER_PENALTY = 24

# Tokens laid out before cuts are chosen, and words whose ids a worker remembers; both bound memory only.
LAID_OUT_TOKENS = 1 << 20
REMEMBERED_WORDS = 600_000

_SENTENCE_ENDS = ".!?"
_NOT_SPACE_TO_TOKENIZER = "\x1c\x1d\x1e\x1f"


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space, from the ids of their distinct words."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.pre_tokens: dict[str, bytes] = {}
        self.letters: dict[str, str] = {}
        # Whether a token ends a sentence, by id; the extra last place stands for ids outside the vocabulary.
        vocabulary = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 2, bool)
        for token, i in vocabulary.items():
            marks = token.removesuffix("</w>")
            self.ends_sentence[i] = bool(marks) and not marks.strip(_SENTENCE_ENDS)

    def _byte_letters(self, letters: str) -> str:
        """Letters in lower case and in the tokenizer's byte alphabet; empty if one of them needs the full rules."""
        if letters.isascii():
            return letters.lower()
        for c in letters:
            if c not in self.letters:
                found = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(c))
                self.letters[c] = found[0][0] if len(found) == 1 and c.lower().isalpha() else ""
        plain = [self.letters[c] for c in letters]
        return "".join(plain) if all(plain) and unicodedata.is_normalized("NFC", letters) else ""

    def _encode_word(self, word: str) -> bytes:
        """The ids of one word, as little-endian 32-bit numbers."""
        t = self.tokenizer
        letters = word[:-1] if word[-1] in ".," else word
        if letters.isalpha() and (plain := self._byte_letters(letters)):
            pre_tokens = [plain, word[-1]] if word[-1] in ".," else [plain]
        else:
            pre_tokens = [p for p, _ in t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(word))]
        known = self.pre_tokens
        for p in pre_tokens:
            if p not in known:
                known[p] = array("I", [piece.id for piece in t.model.tokenize(p)]).tobytes()
        return b"".join([known[p] for p in pre_tokens])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        known = self.words
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            self.pre_tokens.clear()
        out = []
        for text in texts:
            text = text or ""
            if any(s in text for s in self.special) or any(c in text for c in _NOT_SPACE_TO_TOKENIZER):
                out.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4"))
                continue
            words = text.split()
            for w in words:
                if w not in known:
                    known[w] = self._encode_word(w)
            out.append(np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4"))
        return out


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, capacity: int) -> list[int]:
    """Indexes of the chosen cuts among increasing ``positions``, from the first to the last.

    Minimises the sum over windows of capacity minus length plus the penalty
    of the cut that ends it. Neighbouring positions are at most ``capacity`` apart.
    """
    at, price = positions.tolist(), penalties.tolist()
    before = [0] * len(at)
    queue = deque([(at[0], 0, at[0])])  # (cost so far + position, index, position), best first
    for j in range(1, len(at)):
        end = at[j]
        while end - queue[0][2] > capacity:
            queue.popleft()
        best, before[j], _ = queue[0]
        key = best + capacity + price[j]  # (best + capacity - end + price) + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j, end))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return cuts[::-1]


class _Packer:
    """Lays documents end to end and gives out the pieces of finished sequences."""

    def __init__(self, capacity: int, first_id: int, ends_sentence: np.ndarray):
        self.capacity, self.sequence, self.ends_sentence = capacity, first_id, ends_sentence
        self.laid: list[tuple[int | None, int, np.ndarray, int]] = []  # doc_id, start in it, ids, its tokens
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.laid.append((doc_id, 0, ids, len(ids)))
        self.tokens += len(ids)

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where cuts may fall, and what each costs."""
        ids = np.concatenate([laid[2] for laid in self.laid])
        price = np.full(len(ids) + 1, -1, np.int8)
        step, at = max(1, self.capacity // 8), 0
        for _, _, part, _ in self.laid:
            price[at + step : at + len(part) : step] = INNER_PENALTY
            at += len(part)
        price[1:][self.ends_sentence.take(ids, mode="clip")] = SENTENCE_PENALTY
        price[np.cumsum([0, *(len(laid[2]) for laid in self.laid)])] = 0
        positions = np.flatnonzero(price >= 0)
        return positions, price[positions]

    def pieces(self, last: bool) -> Iterator[tuple]:
        """Pieces of full windows; the open last window waits for more documents unless ``last``."""
        if not self.laid:
            return
        positions, penalties = self._places()
        edges = positions[choose_cuts(positions, penalties, self.capacity)].tolist()
        if last:
            # What is left fills sequences whose lengths are powers of two, which need no padding.
            rest, edge = edges[-1] - edges[-2], edges[-2]
            edges.pop()
            for bit in reversed(range(rest.bit_length())):
                if rest >> bit & 1:
                    edge += 1 << bit
                    edges.append(edge)
        else:
            edges.pop()
        at, k, kept = 0, 0, []
        for doc_id, start, ids, total in self.laid:
            a = 0
            while a < len(ids) and k + 1 < len(edges):
                b = min(len(ids), edges[k + 1] - at)
                yield (doc_id, start + a, b - a, zlib.crc32(ids[a:b].tobytes()), total, self.sequence, at + a - edges[k])
                a = b
                if at + b == edges[k + 1]:
                    k += 1
                    self.sequence += 1
            if a < len(ids):
                kept.append((doc_id, start + a, ids[a:], total))
            at += len(ids)
        self.laid, self.tokens = kept, sum(len(x[2]) for x in kept)


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``capacity`` tokens.

    Every partition packs its own documents, so nothing is shuffled and
    memory stays bounded; sequence ids are unique over all partitions. A null
    or empty text is its end token alone. Repeated rows are packed as separate
    documents; an empty table gives no pieces. Sequences are padded to
    ``capacity`` unless their length is a power of two.
    """
    names = [part.split()[0] for part in PIECES.split(", ")]

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        encoder = WordEncoder(tokenizer_file)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 36, encoder.ends_sentence)
        end = np.array([end_id], "<u4")

        def table(last: bool) -> dict:
            found = list(packer.pieces(last))
            return dict(zip(names, map(list, zip(*found)))) if found else {n: [] for n in names}

        for batch in batches:
            for at in range(0, len(batch["doc_id"]), 200):
                for doc_id, ids in zip(batch["doc_id"][at : at + 200], encoder.encode(batch["text"][at : at + 200])):
                    packer.add(doc_id, np.concatenate([ids, end]))
                if packer.tokens >= LAID_OUT_TOKENS:
                    yield table(last=False)
        yield table(last=True)

    return map_texts(id_and_text(docs, id_col, text_col), rows, PIECES)
