"""Texts to token ids of a SentencePiece vocabulary of the merging kind, and back.

Merging starts from single characters and joins, again and again, the neighbours whose joined text is the best piece of
the vocabulary, the leftmost of equals. Replaying that is slow, but its result can be recognised: a row of tokens is right
if and only if each two neighbours, joined and merged anew, fall apart into the same two. So the encoder takes the longest
piece that begins at each place and fits its left neighbour, and goes back to a shorter one where none fits. All right rows
that end at a place end in the same token, so a place from which the text can't be finished never needs a second visit;
a bitfield marks such places. An Aho-Corasick automaton finds the pieces.

Ids travel as binary: unsigned 32-bit integers, lowest byte first, as training loaders map them from disk. Encoding takes a
null text as an empty one, which has only the begin and end ids; decoding turns null ids into an empty text. Other columns
and repeated rows stay as they are; a column that has the name of a result is replaced.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"  # stands for a space in pieces
MOST_MODEL_BYTES = 64 * 2**20  # a model is sent to every executor
CACHED_WORDS, CACHED_LENGTH, CACHED_PAIRS = 500_000, 40, 1_000_000


def one_mark_a_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one_mark_a_byte", one_mark_a_byte)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class Words(dict):
    """Packed ids by word, filled on demand and emptied when full."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Pieces:
    """A vocabulary with the scores that order its merges.

    Tokens are numbered anew for the encoder: the plain pieces, then single characters that only occur within pieces, then
    one number for all other characters, and one for the beginning of a word.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.controls = {i for i in ids if self.library.is_control(i)}
        plain = [i for i in ids if not (i in self.controls or self.library.is_byte(i) or self.library.is_unknown(i) or self.library.is_unused(i))]
        self.text = [self.library.id_to_piece(i) for i in plain]
        self.score = {piece: self.library.get_score(i) for piece, i in zip(self.text, plain, strict=True)}
        self.byte = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.packed = [packed([i]) for i in plain]
        for character in sorted({c for piece in self.text for c in piece} - self.score.keys()):
            self.text.append(character)
            self.packed.append(self.packed_character(character))
        self.other, self.start = len(self.text), len(self.text) + 1
        self.size = [*map(len, self.text), 1]
        token = {text: i for i, text in enumerate(self.text)}
        # The longest other token that a token begins with.
        self.shorter = [next((token[x[:n]] for n in range(len(x) - 1, 0, -1) if x[:n] in token), None) for x in self.text] + [None]
        self.automaton = ahocorasick.Automaton()
        for text, i in token.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        # No piece of most vocabularies has a blank after another character. Then nothing merges across such a place.
        apart = not any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.text)
        self.word = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+" if apart else r"(?s).+")
        self.words, self.pairs = Words(self.encode_word), {}
        self.ends = [packed([i]) for i in (self.library.bos_id(), self.library.eos_id())]
        # Decoding: the bytes of each id.
        self.bytes = [b"" if i in self.controls else self.library.id_to_piece(i).replace(BLANK, " ").encode() for i in ids]
        for b, i in enumerate(self.byte):
            if self.library.is_byte(i):
                self.bytes[i] = bytes([b])
        self.bytes[self.library.unk_id()] = self.library.decode([self.library.unk_id()]).encode()
        self.blank_first = {i for i in plain if self.library.id_to_piece(i).startswith(BLANK)}
        self.added_blank = self.library.normalize("x").startswith(BLANK)

    def packed_character(self, character: str) -> bytes:
        """Ids of a character without a piece: its bytes where the vocabulary has them."""
        unknown = self.library.unk_id()
        return packed([unknown] if self.byte[0] == unknown else [self.byte[b] for b in character.encode()])

    def merged(self, text: str) -> list[str]:
        """What merging makes of a text, neighbour by neighbour."""
        parts, score = list(text), self.score
        while True:
            best = None
            for i in range(len(parts) - 1):
                found = score.get(parts[i] + parts[i + 1])
                if found is not None and (best is None or found > best):
                    best, at = found, i
            if best is None:
                return parts
            parts[at: at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, pair: int) -> bool:
        """Whether two neighbours, joined and merged anew, fall apart into the same two."""
        two = [self.text[i] for i in divmod(pair, self.start + 1) if i < self.other]
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        self.pairs[pair] = fits = self.merged("".join(two)) == two
        return fits

    def encode_word(self, text: str) -> bytes:
        size, shorter, pairs, count = self.size, self.shorter, self.pairs, self.start + 1
        longest = [self.other] * len(text)
        for end, token in self.automaton.iter(text):  # of those that begin at a place, the longest comes last
            longest[end + 1 - size[token]] = token
        longest.append(None)
        failed = None
        tokens, last, at, token = [], self.start, 0, longest[0]
        while at < len(text):
            while token is not None:
                pair = last * count + token
                fits = pairs.get(pair)
                if fits or (fits is None and self.compatible(pair)):
                    end = at + size[token]
                    if not (failed and failed[end >> 3] >> (end & 7) & 1):
                        break
                token = shorter[token]
            if token is not None:
                tokens.append(token)
                last, at, token = token, end, longest[end]
            else:
                failed = failed or bytearray(len(text) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                token = tokens.pop()
                last, at, token = tokens[-1] if tokens else self.start, at - size[token], shorter[token]
        if self.other not in tokens:
            return b"".join([self.packed[i] for i in tokens])
        at, out = 0, []
        for token in tokens:
            out.append(self.packed_character(text[at]) if token == self.other else self.packed[token])
            at += size[token]
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Begin id, ids of the text, end id."""
        words = self.word.findall(self.library.normalize(text)) if text else []
        return b"".join([self.ends[0], *map(self.words.__getitem__, words), self.ends[1]])

    def decode(self, ids: bytes) -> str:
        ids = np.frombuffer(ids, "<u4").tolist()
        first = next((i for i in ids if self.bytes[i]), None)
        cuts = [k for k, i in enumerate(ids) if i in self.controls]  # bytes don't join across them
        parts = [b"".join(map(self.bytes.__getitem__, ids[i:j])) for i, j in zip([0, *cuts], [*cuts, len(ids)])]
        text = "".join(x.decode("utf-8", "one_mark_a_byte") for x in parts)
        return text[1 if self.added_blank and first in self.blank_first else 0:]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> Pieces:
    """The vocabulary, built once in each Python process."""
    return Pieces(model)


def converted(rows: DataFrame, model: str, column: str, out: str, kind: str, convert) -> DataFrame:
    """Add `out`, made from each value of `column` with the vocabulary in the file `model`."""
    with open(model, "rb") as file:
        content = file.read(MOST_MODEL_BYTES + 1)
    if len(content) > MOST_MODEL_BYTES:
        raise ValueError(f"{model} has more than {MOST_MODEL_BYTES} bytes")
    sent = rows.sparkSession.sparkContext.broadcast(content)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(sent.value)
        for b in batches:
            for start in range(0, b.num_rows, 256):
                part = b.slice(start, 256)
                made = pa.array([convert(pieces, x.as_py()) for x in part.column(column)], pa.binary() if kind == "binary" else pa.string())
                yield part.select([c for c in part.schema.names if c != out]).append_column(out, made)

    return rows.mapInArrow(each, rows.drop(out).schema.add(out, kind))


def with_ids(texts: DataFrame, model: str, column: str = "text", out: str = "ids") -> DataFrame:
    """Add the packed token ids of a text column, with begin and end ids."""
    return converted(texts, model, column, out, "binary", lambda pieces, text: pieces.encode(text or ""))


def with_texts(rows: DataFrame, model: str, column: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for. Bytes that are no UTF-8 become one replacement mark each."""
    return converted(rows, model, column, out, "string", lambda pieces, ids: pieces.decode(ids or b""))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and SHA-256 of each document's token ids, and SHA-256 of the text that they decode to."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = default_model()
    return (with_texts(with_ids(docs, model).drop("text"), model)
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")))
