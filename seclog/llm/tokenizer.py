"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a rank file: one token per line, its bytes in base64 and its
rank.  The tokenizers library does the merging.  It works on characters, so
each of the 256 bytes stands for one printable character there, and decoding
reverses that table.  A character of several bytes may be split between
tokens; decoding joins the bytes first, so nothing is lost.

Texts are cut by the split pattern and each piece is encoded on its own.  Most
pieces are repeated words, so every worker remembers the ids of the pieces it
has met, up to a fixed number.
"""

import base64
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, models, pre_tokenizers

from seclog.llm.batches import hand_over_few_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Python's own engine splits texts of characters before this one, with the
# pattern's classes spelled out.  Later characters may have changed class
# between Unicode versions, so there the tokenizers library splits.
_FIRST_LATER = 0x558
_LATER = re.compile(f"[^\\x00-{chr(_FIRST_LATER - 1)}]")
_KNOWN_PIECES = 200_000
_LONG_PIECE = 256


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 characters
    stand for themselves, the other bytes take the characters from U+0100 on."""
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def _early_pattern() -> re.Pattern:
    """SPLIT_PATTERN for texts without later characters."""
    early = [chr(i) for i in range(_FIRST_LATER)]
    letters, numbers = ("".join(c for c in early if unicodedata.category(c)[0] == kind) for kind in "LN")
    blanks = "\t\n\v\f\r \x85\xa0"
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{blanks}{letters}{numbers}]+"
        rf"|[{blanks}]+(?![^{blanks}])|[{blanks}]+"
    )


class KnownPieces(dict):
    """Token ids by piece; unknown ones are encoded and, unless long, kept."""

    def __init__(self, model: models.BPE, table: dict[int, str]):
        self.model, self.table = model, table

    def __missing__(self, piece: str) -> tuple[int, ...]:
        spelled = piece.encode().decode("latin-1").translate(self.table)
        ids = tuple([t.id for t in self.model.tokenize(spelled)])
        if len(piece) <= _LONG_PIECE:
            self[piece] = ids
        return ids


def read_ranks(content: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteBpe:
    """Encodes and decodes with one rank file's content."""

    def __init__(self, content: bytes):
        ranks = read_ranks(content)
        self.characters = byte_characters()
        self.table = {b: c for b, c in enumerate(self.characters)}
        name = {token: token.decode("latin-1").translate(self.table) for token in ranks}
        # Any two tokens that together spell a third may merge into it.
        merges = [
            (name[token[:i]], name[token[i:]])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.model = models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True)
        self.splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        self.pattern = _early_pattern()
        self.known = KnownPieces(self.model, self.table)
        bytes_of = {ord(c): b for b, c in enumerate(self.characters)}
        self.bytes_by_id = {r: name[t].translate(bytes_of).encode("latin-1") for t, r in ranks.items()}

    def pieces(self, text: str) -> list[str]:
        if _LATER.search(text):
            return [piece for piece, _ in self.splitter.pre_tokenize_str(text)]
        return self.pattern.findall(text)

    def encode(self, text: str) -> np.ndarray:
        if len(self.known) > _KNOWN_PIECES:
            self.known.clear()
        return np.fromiter(chain.from_iterable(map(self.known.__getitem__, self.pieces(text))), dtype=np.int32)

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Character offset of each token; a token that begins inside a
        character has that character's offset."""
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        sizes = np.array([len(self.bytes_by_id[i]) for i in ids.tolist()], dtype=np.int64)
        return character[np.cumsum(sizes) - sizes].astype(np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_by_id.__getitem__, ids))


@lru_cache(maxsize=2)
def _bpe(content: bytes) -> ByteBpe:
    return ByteBpe(content)


def load_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file's bytes, read once on the driver and sent with the tasks.

    A vocabulary has a fixed size (about a megabyte), whatever the corpus.
    Also makes the session ready to hand whole texts to the functions below.
    """
    hand_over_few_texts(spark)
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat, type=kind))


def encoder(ranks: bytes):
    """A column function from text to token ids; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _bpe(ranks)
        return _lists([bpe.encode(t.as_py() or "") for t in texts], pa.int32())

    return encode


def encoder_with_offsets(ranks: bytes):
    """Like ``encoder``, with the character offset at which each token starts."""

    @F.arrow_udf("struct<ids array<int>, starts array<int>>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _bpe(ranks)
        plain = [t.as_py() or "" for t in texts]
        ids = [bpe.encode(t) for t in plain]
        starts = [bpe.starts(t, i) for t, i in zip(plain, ids)]
        return pa.StructArray.from_arrays([_lists(ids, pa.int32()), _lists(starts, pa.int32())], ["ids", "starts"])

    return encode


def round_trip(ranks: bytes):
    """A column function from text to ids and to the bytes they decode to, in
    one pass over the text."""

    @F.arrow_udf("struct<ids array<int>, decoded binary>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        bpe = _bpe(ranks)
        ids = [bpe.encode(t.as_py() or "") for t in texts]
        decoded = pa.array([bpe.decode(i.tolist()) for i in ids], pa.binary())
        return pa.StructArray.from_arrays([_lists(ids, pa.int32()), decoded], ["ids", "decoded"])

    return encode_and_decode


def decoder(ranks: bytes):
    """A column function from token ids back to the text's bytes.

    Ids cut out of a longer list may start or end inside a character, so the
    result is binary.  A null list decodes to no bytes; an id outside the
    vocabulary is an error.
    """

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = _bpe(ranks)
        return pa.array([bpe.decode(i.values.to_pylist() if i.is_valid else []) for i in ids], type=pa.binary())

    return decode


def token_count(ranks: bytes):
    """A column function from text to its number of tokens (0 for null)."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        bpe = _bpe(ranks)
        return pa.array([len(bpe.encode(t.as_py() or "")) for t in texts], type=pa.int64())

    return count


def ids_digest(ids: Column) -> Column:
    """SHA-256 (lower-case hex) of the decimal ids joined by single spaces."""
    return F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256)
