"""The piece codec against the sentencepiece library."""

from __future__ import annotations

import random

import sentencepiece

from dinelytics.llm.pieces import codec
from dinelytics.llm.tables import model_file

PATH = model_file("piece_bpe_32k.model")
ALPHABET = " \n▁\tabcdethinger<>0xé́ñ漢字日本🙂🫨\x00\r .,!?ﬁΣ"


def texts() -> list[str]:
    draw = random.Random(3)
    some = ["".join(draw.choices(ALPHABET, k=draw.randint(0, 60))) for _ in range(2000)]
    return [*some, "", " " * 99, "the" * 3000, *(" " * n + "word" for n in range(1, 40))]


def test_ids_texts_and_counts_equal_the_library():
    pieces, library = codec(open(PATH, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=PATH)
    for text in texts():
        ids = memoryview(pieces.encode(text)).cast("I").tolist() if text else []
        assert ids == library.encode(text)
        assert pieces.decode([pieces.begin, *ids, pieces.end]) == library.decode(ids)
        assert pieces.count(text, 10)[0] == len(ids)


def test_the_longest_prefix_within_a_budget():
    pieces, library = codec(open(PATH, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=PATH)
    for text in texts()[:200]:
        for budget in (0, 1, 7):
            longest = max(n for n in range(len(text) + 1) if len(library.encode(text[:n])) <= budget)
            assert pieces.count(text, budget)[1] == longest
