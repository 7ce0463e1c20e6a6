"""Exact byte-pair encoding with a SentencePiece vocabulary, decoding, and
token counts of every prefix.

A piece sequence is the encoding of a text exactly when each adjacent pair of
pieces is what merging their joined text gives.  ``PieceCodec`` uses this in
two ways: ``encode`` takes the longest match at each position and backtracks
where neighbours don't fit, and ``prefix_counts`` extends the unique encoding
of every prefix by its last piece.

Merges never cross the start of a word or a line break (no piece of the
vocabulary does), so texts are handled word by word and repeated words are
looked up.
"""

from __future__ import annotations

import functools
import heapq
import operator
import re
from collections.abc import Callable

import ahocorasick
import sentencepiece

SPACE = "▁"  # stands for a space within pieces
UNITS = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")
#: Words remembered per Python worker; when full, the memory starts anew.
REMEMBERED = 500_000
BROKEN = {0xDC00 + byte: 0xFFFD for byte in range(128, 256)}
LAST = operator.itemgetter(-1)


class Remembered(dict):
    """Results of ``compute`` by word, for as many words as fit."""

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: str):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = self.compute(word)
        return value


class PieceCodec:
    """Encoder, decoder and token counter for one ``.model`` file's bytes.

    The model must be of the merge type, split at spaces, with byte fallback,
    a leading dummy space and no normalisation.
    """

    def __init__(self, model: bytes):
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = read.bos_id(), read.eos_id()
        self.text: list[bytes] = []
        self.byte_ids = [0] * 256
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.matches = ahocorasick.Automaton()
        for i in range(read.get_piece_size()):
            piece = read.id_to_piece(i)
            if read.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.text.append(bytes([value]))
            elif read.is_control(i) or read.is_unknown(i) or read.is_unused(i):
                self.text.append(" ⁇ ".encode() if read.is_unknown(i) else b"")
            else:
                self.text.append(piece.replace(SPACE, " ").encode())
                self.scores[piece] = read.get_score(i)
                self.ids[piece] = i
                self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.reached: dict[str, bool] = {}
        self.encoded = Remembered(self._id_bytes)
        self.counted = Remembered(self.prefix_counts)

    # -- words ---------------------------------------------------------------

    @staticmethod
    def units(text: str) -> list[str]:
        """The words of ``text``, each with the spaces or line break before
        it; joined, they are the text with a leading dummy space."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        if SPACE + SPACE in text:
            return UNITS.findall(text)
        return text.replace(SPACE, " " + SPACE).replace("\n", " \n").split(" ")[1:]

    # -- merging and its shortcuts -------------------------------------------

    def merge(self, text: str) -> list[str]:
        """Merge characters into pieces: best score first, then leftmost."""
        parts: list[str] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                joined = parts[i] + parts[after[i]]
                if joined in self.scores:
                    heapq.heappush(queue, (-self.scores[joined], i, joined))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != joined:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = joined, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [part for part in parts if part]

    def fit(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives back these two pieces."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            known = self.fits[left, right] = self.merge(left + right) == [left, right]
        return known

    def whole(self, piece: str) -> bool:
        """Whether merging can reach ``piece`` at all."""
        known = self.reached.get(piece)
        if known is None:
            known = self.reached[piece] = self.merge(piece) == [piece]
        return known

    # -- encoding ------------------------------------------------------------

    def split(self, word: str) -> list[str]:
        """The pieces of one word, by backtracking over its longest matches.

        ``failed`` has a bit for each position known not to start a piece.
        Characters outside the vocabulary stand as themselves.
        """
        size = len(word)
        starts: list[list[str]] = [[] for _ in range(size)]
        for last, piece in self.matches.iter(word):
            starts[last - len(piece) + 1].append(piece)
        failed, at, found, tried = 0, 0, [], []
        option = len(starts[0]) - 1 if size else 0
        while at < size:
            options = starts[at]
            if not options:
                found.append(word[at])
                tried.append(-1)
                at += 1
                option = len(starts[at]) - 1 if at < size else 0
                continue
            before = found[-1] if found else None
            while option >= 0:
                piece = options[option]
                if not failed >> (at + len(piece)) & 1 and self.whole(piece) and (before is None or self.fit(before, piece)):
                    break
                option -= 1
            if option >= 0:
                found.append(piece)
                tried.append(option)
                at += len(piece)
                option = len(starts[at]) - 1 if at < size else 0
            else:
                failed |= 1 << at
                at -= len(found.pop())
                option = tried.pop() - 1
        return found

    def _id_bytes(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(word):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit integers,
        without begin and end."""
        return b"".join(map(self.encoded.__getitem__, self.units(text or "")))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; begin and end are dropped, as is the dummy
        space, and bytes that form no character give U+FFFD each."""
        data = b"".join(map(self.text.__getitem__, ids))
        if data[:1] == b" " and next(i for i in ids if self.text[i]) != self.byte_ids[32]:
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="surrogateescape").translate(BROKEN)

    # -- counting ------------------------------------------------------------

    def prefix_counts(self, word: str) -> list[int]:
        """Token counts of the first 0, 1, ... characters of one word.

        The encoding of a prefix is that of a shorter prefix and one last
        piece that fits the piece before it; only one such piece exists.
        """
        counts, last = [0] * (len(word) + 1), [""] * (len(word) + 1)
        ends: list[list[str]] = [[] for _ in word]
        for end, piece in self.matches.iter(word):
            ends[end].append(piece)
        for end, options in enumerate(ends, 1):
            for piece in options:
                start = end - len(piece)
                if self.whole(piece) and (not start or self.fit(last[start], piece)):
                    break
            else:
                piece, start = word[end - 1], end - 1
            last[end], counts[end] = piece, counts[start] + self._cost(piece)
        return counts

    def _cost(self, piece: str) -> int:
        return 1 if piece in self.ids else len(piece.encode())

    def count(self, text: str | None, budget: int) -> tuple[int, int]:
        """Tokens of ``text``, and the characters of its longest prefix of at
        most ``budget`` tokens."""
        counts = list(map(self.counted.__getitem__, self.units(text or "")))
        total = sum(map(LAST, counts))
        if total <= budget:
            return total, len(text or "")
        used = total
        at = sum(map(len, counts)) - len(counts)
        while counts:
            word = counts.pop()
            used -= word[-1]
            at -= len(word) - 1
            if used + min(word) <= budget:
                inside = max(i for i, n in enumerate(word) if used + n <= budget)
                return total, max(0, at + inside - 1)  # less the dummy space
        return total, 0


@functools.lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per Python process."""
    return PieceCodec(model)
