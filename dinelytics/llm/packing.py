"""Pack tokenised documents into as few training sequences as possible.

A grouping genetic algorithm looks for good packings.  Its genes are whole
sequences: a crossover injects well-filled ones from another packing, removes
those that hold the same pieces, and puts displaced pieces where they fit best.
Several islands evolve packings of the same pieces and pass on their elite.
"""

from __future__ import annotations

import functools
import json
import os
import random
import re
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from dinelytics.llm.pieces import Remembered
from dinelytics.llm.tables import model_file, settle, table

WORDS = "word_bpe_49k.json"
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces that one island packs, islands that pack the same pieces, and the
#: share of sequences, the emptiest, whose pieces go on to the next round.
PIECES, ISLANDS, LOOSE = 4000, 2, 0.05
#: Sequences that the pieces of a group fill on average, at the least.  A group
#: settles all but its emptiest, so each round leaves a third of the tokens at most.
FILLED = 4

Sequence = tuple[int, tuple[int, ...]]  # tokens, places of its pieces


#: Words of these characters keep their length when composed or lower-cased.
LETTERS = "À-ÖØ-öø-ÿ"
PLAIN = re.compile(f"[!-~{LETTERS}]+")


def _split_pattern(tokenizer: str) -> str | None:
    """The pattern whose matches a tokenizer encodes one by one, if it does no
    more than lower-case, split and spell out bytes."""
    rules = json.loads(tokenizer)
    steps = [(rules[part] or {}).get(kind) or [] for part, kind in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
    if [[step["type"] for step in found] for found in steps] != [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]:
        return None
    blank, (split, spelling) = steps[0][1], steps[1]
    known = blank["pattern"] == {"Regex": r"\s+"} and split["invert"] and split["behavior"] == "Removed" and not spelling["use_regex"]
    return split["pattern"].get("Regex") if known and not spelling["add_prefix_space"] else None


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> Callable[[str], bytes]:
    """Looks up the ids of a word, as little-endian unsigned 32-bit integers;
    a Python process keeps those it has met.

    Different words mostly consist of the same parts.  So plain words are split
    by the tokenizer's own pattern, and its merges run once for each part.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder, pattern = Tokenizer.from_str(tokenizer), _split_pattern(tokenizer)
    codes = [i.to_bytes(4, "little") for i in range(1 + max(encoder.get_vocab().values()))]
    special = [token.content for token in encoder.get_added_tokens_decoder().values()]
    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    bytes_of = {ord(c): spell(c)[0][0] for c in map(chr, range(256)) if re.match(f"[{LETTERS}]", c)}
    merge, split = encoder.model.tokenize, regex.compile(pattern or "").findall
    parts = Remembered(lambda part: b"".join([codes[token.id] for token in merge(part.translate(bytes_of))]))

    def encode(word: str) -> bytes:
        if pattern and PLAIN.fullmatch(word) and not any(token in word for token in special):
            return b"".join(map(parts.__getitem__, split(word.lower())))
        return b"".join([codes[i] for i in encoder.encode(word, add_special_tokens=False).ids])

    return Remembered(encode).__getitem__


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end: int, text: str = "text") -> DataFrame:
    """Pieces of at most ``size`` tokens of every document, in its order.

    A document is its ids and then ``end``; a null text counts as empty.  The
    tokenizer must drop white space, so repeated words can be looked up.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # the tokenizer's file

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, last = word_encoder(shared.value), end.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, whole in batch.itertuples(index=False, name=None):
                ids = b"".join(map(encode, (whole or "").replace("\n", " ").split(" "))) + last
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield found.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col(text)).mapInPandas(cut, PIECE)


def best_fit(sequences: list[Sequence], loose: list[int], lengths: list[int], size: int) -> list[Sequence]:
    """Put each loose piece, the longest first, where least room remains."""
    by_room: dict[int, list[list]] = {}
    rooms = 0  # a bit for each amount of room that some sequence has

    def offer(tokens: int, pieces: list[int]) -> None:
        nonlocal rooms
        by_room.setdefault(size - tokens, []).append(pieces)
        rooms |= 1 << (size - tokens)

    for tokens, pieces in sequences:
        offer(tokens, list(pieces))
    for piece in sorted(loose, key=lengths.__getitem__, reverse=True):
        length = lengths[piece]
        fitting = rooms >> length
        if not fitting:
            offer(length, [piece])
            continue
        room = (fitting & -fitting).bit_length() - 1 + length
        pieces = by_room[room].pop()
        if not by_room[room]:
            rooms ^= 1 << room
        pieces.append(piece)
        offer(size - room + length, pieces)
    return [(size - room, tuple(pieces)) for room, found in by_room.items() for pieces in found]


def cross(own: list[Sequence], other: list[Sequence], lengths: list[int], size: int, draw: random.Random) -> list[Sequence]:
    """A packing with well-filled sequences of ``other`` put into ``own``."""
    full = sorted(other, reverse=True)[: max(1, len(other) // 2)]
    injected = draw.sample(full, max(1, len(full) // 4))
    taken = {piece for _, pieces in injected for piece in pieces}
    kept, loose = list(injected), []
    emptiest = sorted(own)[: max(1, len(own) // 10)]
    opened = {id(sequence) for sequence in emptiest}
    for sequence in own:
        if id(sequence) in opened or not taken.isdisjoint(sequence[1]):
            loose += [piece for piece in sequence[1] if piece not in taken]
        else:
            kept.append(sequence)
    return best_fit(kept, loose, lengths, size)


def fitness(packing: list[Sequence]) -> tuple[int, int]:
    """Fewer sequences are better, then more unequal ones."""
    return -len(packing), sum(tokens * tokens for tokens, _ in packing)


def evolve(lengths: list[int], size: int, start: list[list[Sequence]], seed: int, packings: int = 4, generations: int = 12) -> list[Sequence]:
    """The best packing found from ``start`` and new ones."""
    draw, least = random.Random(seed), -(-sum(lengths) // size)
    found = [*start]
    while len(found) < packings:
        some = draw.sample(range(len(lengths)), len(lengths) // 2 if found else 0)
        found.append(best_fit(best_fit([], some, lengths, size), sorted(set(range(len(lengths))) - set(some)), lengths, size))
    for _ in range(generations):
        found.sort(key=fitness, reverse=True)
        if len(found[0]) <= least:
            break
        own, other = draw.sample(found, 2)
        child = cross(own, other, lengths, size, draw)
        if fitness(child) > fitness(found[-1]):
            found[-1] = child
    return max(found, key=fitness)


def _epoch(size: int, seed: int):
    """Evolve one island; ``host`` tells its packings apart, ``bin`` names a
    piece's sequence in each (null before the first epoch)."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["host", "place"])
        own = rows[rows.host == rows.host.iloc[0]].reset_index(drop=True)
        lengths, start = own.length.tolist(), []
        if not own.bin.isna().any():
            for _, packing in rows.groupby("host"):
                bins: dict[int, list[int]] = {}
                for piece, name in enumerate(packing.bin.tolist()):
                    bins.setdefault(name, []).append(piece)
                start.append([(sum(lengths[p] for p in pieces), tuple(pieces)) for pieces in bins.values()])
        best = sorted(evolve(lengths, size, start, hash((seed, *map(int, key)))), reverse=True)
        own["sequences"] = len(best)
        bins, offsets, host = [0] * len(own), [0] * len(own), int(key[1])
        for name, (_, pieces) in enumerate(best):
            at = 0
            for piece in pieces:
                bins[piece], offsets[piece] = name, at
                at += lengths[piece]
        return own.assign(bin=bins, offset=offsets, host=host, island=host)

    return run


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (``length``).

    Pieces are dealt out evenly, whatever their keys.  After two epochs with a
    migration between them, each group's best packing stands, but for its
    emptiest sequences: their pieces are packed anew in fewer groups, until
    one group has them all.  Where pieces are tiny, groups have more of them.
    """
    columns = pieces.columns
    full = pieces.where(F.col("length") == size).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )
    packed, rest, turn = [full], pieces.where(F.col("length") < size), 0
    measure = (F.count(F.lit(1)), F.sum("length"))
    while (left := rest.agg(*measure).first())[0]:
        groups = max(1, min(-(-left[0] // PIECES), left[1] // (FILLED * size)))
        dealt = rest.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.col("place") % groups)
        dealt = dealt.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))
        dealt = dealt.withColumns({"host": F.col("island"), "bin": F.lit(None).cast("long"), "offset": F.lit(0).cast("long"), "sequences": F.lit(0).cast("long")})
        first = dealt.groupBy("part", "island").applyInPandas(_epoch(size, 2 * turn), dealt.schema)
        targets = F.explode(F.array(F.col("host"), (F.col("host") + 1) % ISLANDS))
        migrated = first.drop("island").withColumn("island", targets).select(dealt.columns)
        second = settle(migrated.groupBy("part", "island").applyInPandas(_epoch(size, 2 * turn + 1), dealt.schema))
        best = second.groupBy("part").agg(F.min(F.struct("sequences", "island")).alias("best"))
        chosen = second.join(F.broadcast(best) if groups < 100_000 else best, "part").where("island = best.island")
        loose = F.lit(groups > 1) & (F.col("bin") >= F.floor(F.col("sequences") * (1 - LOOSE)))
        name = F.lit(turn << 56) + F.col("part") * (1 << 24) + F.col("bin")
        packed.append(chosen.where(~loose).select(*columns, name.alias("sequence_id"), "offset"))
        rest, turn = settle(chosen.where(loose).select(*columns)), turn + 1
    result = packed[0]
    for more in packed[1:]:
        result = result.union(more)
    return result


def packed_documents(spark: SparkSession, data_dir: str, size: int = 4096, end: int = 1) -> DataFrame:
    """Where every piece of every document goes in sequences of ``size``."""
    return pack_documents(table(spark, data_dir, "documents"), Path(model_file(WORDS)).read_text(), size, end)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end: int = 1) -> DataFrame:
    """Cut documents into pieces and pack these; see the two steps."""
    return pack(settle(cut_documents(docs, tokenizer, size, end)), size)
