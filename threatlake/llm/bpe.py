"""Byte-pair encoding and decoding with a published vocabulary file.

The codec reads the JSON file of a word-level BPE tokenizer (merges, vocabulary,
end-of-word suffix, added tokens) and gives the ids that its library gives.
Merging keeps the symbols of a word in a doubly linked list and the possible
merges in a priority queue by rank; entries whose symbols have changed meanwhile
are skipped when they surface. Decoding joins the vocabulary strings of the ids.

Every text is encoded whole. Words repeat, so each Python worker remembers the ids
of the words it has met, in a table of bounded size.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
import struct
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from threatlake.llm.arrow import with_columns

WORD_FILE = "word_bpe_49k.json"
#: Separators that Python's ``split`` honours but the vocabulary's word pattern keeps.
KEPT_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACES = regex.compile(r"\p{White_Space}+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def chunks(text: str) -> list[str]:
    """What stands between the white space of a text; no token goes over it."""
    return SPACES.split(text) if any(c in text for c in KEPT_CONTROLS) else text.split()


class BytePairCodec(dict):
    """Ids of text under one vocabulary; the dict maps a chunk between spaces to its ids.

    Values are the ids as little-endian unsigned 32-bit integers. ``remembered``
    bounds the table of chunks and that of words: a full one starts afresh.
    """

    def __init__(self, spec: str, remembered: int = 400_000):
        super().__init__()
        self.spec = spec
        parts = json.loads(spec)
        model = parts["model"]
        self.vocab = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.suffix = model["end_of_word_suffix"] or ""
        self.added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.names = {i: word for word, i in (self.vocab | self.added).items()}
        self.letters = byte_letters()
        self.words: dict[str, bytes] = {}
        self.remembered = remembered

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isascii():
            text = chunk.lower()
        else:  # letter by letter: a whole word's lower case would give a last sigma its own form
            text = "".join([c.lower() for c in unicodedata.normalize("NFC", chunk)])
        if text.isascii():
            words = (text,) if text.isalpha() else WORDS.findall(text)
        elif "Cn" in map(unicodedata.category, text):
            words = self.library_words(chunk)
        else:
            words = WORDS.findall(text)
        found = b"".join([self.words.get(w) or self.word(w) for w in words])
        if len(self) >= self.remembered:
            self.clear()
        self[chunk] = found
        return found

    def library_words(self, chunk: str) -> list[str]:
        """Words by the library itself, for characters that only some Unicode versions know."""
        text = self.library.normalizer.normalize_str(chunk)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    @functools.cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.spec)

    def word(self, word: str) -> bytes:
        ids = self.word_ids(word)
        if len(self.words) >= self.remembered:
            self.words.clear()
        self.words[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def word_ids(self, word: str) -> list[int]:
        return [self.vocab[s] for s in self.merge(word) if s in self.vocab]

    def merge(self, word: str) -> list[str]:
        """Vocabulary strings of one word, merged in rank order."""
        letters, ranks = self.letters, self.ranks
        symbols: list[str | None] = [letters[b] for b in word.encode()]
        symbols[-1] += self.suffix
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(ranks[pair], i, *pair) for i, pair in enumerate(itertools.pairwise(symbols))
                 if pair in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= end or symbols[j] != right:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = left + right, None
            after[i] = following = after[j]
            if following < end:
                before[following] = i
            for first, second in ((before[i], i), (i, following)):
                if first >= 0 and second < end:
                    pair = symbols[first], symbols[second]
                    if pair in ranks:
                        heapq.heappush(queue, (ranks[pair], first, *pair))
        return [s for s in symbols if s is not None]

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, four bytes each; a null or empty text has none."""
        if not text:
            return b""
        for token, i in self.added.items():
            if token in text:
                return struct.pack("<I", i).join(map(self.encode, text.split(token)))
        return b"".join(map(self.__getitem__, chunks(text)))

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, with a space between, as the library joins them."""
        names = self.names
        return " ".join([names[i] for i in struct.unpack(f"<{len(ids) // 4}I", ids) if i in names])


def vocabulary(folder: str | None = None, name: str = WORD_FILE) -> str:
    """The text of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def codec(spec: str) -> BytePairCodec:
    """One codec for each Python worker, which keeps its words from task to task."""
    return BytePairCodec(spec)


def encode_column(df: DataFrame, spec: str, text: str = "text", to: str = "ids") -> DataFrame:
    """``df`` with the binary column ``to``: the ids of the whole text, four bytes each.

    Null and empty texts get an empty value. The vocabulary, a file of fixed size, is
    broadcast. A column that already has the name ``to`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def encode(part: pa.RecordBatch) -> list[pa.Array]:
        known = codec(shared.value)
        return [pa.array([known.encode(t) for t in part[text].to_pylist()], pa.binary())]

    return with_columns(df, f"{to} binary", encode, text)


def decode_column(df: DataFrame, spec: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``df`` with the string column ``to``: the text that the ids stand for (null: empty)."""
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def decode(part: pa.RecordBatch) -> list[pa.Array]:
        known = codec(shared.value)
        return [pa.array([known.decode(i or b"") for i in part[ids].to_pylist()], pa.string())]

    return with_columns(df, f"{to} string", decode, ids)
