"""Byte-level BPE encoding and decoding of whole texts.

``encode`` adds each text's token ids, ``decode`` turns ids back into bytes. Both run
over Arrow batches, a bounded amount of text at a time.

Texts repeat their words, and byte-level BPE never merges across the start of a word, so
an encoder remembers the ids of the words it has met (a bounded number) and passes only
new ones to the tokenizers library.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words of the byte-level vocabularies: contractions, then runs of letters, digits or
# other signs with at most one leading space, then white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words an encoder remembers, and characters of text it works on at once.
REMEMBERED_WORDS = 800_000
CHARS_AT_ONCE = 1_000_000

# A space that starts a word, and spaces that belong to longer white space.
SINGLE_SPACE = re.compile(r"(?<!\s) (?!\s|\Z)")
LONGER_SPACE = re.compile(r"\s(?:\s|\Z)")
CLOSING_SIGNS = tuple(".,!?:;")

# The first character after the Latin letters.
LATIN_END = "\u0250"


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the characters from
    256 on, in byte order.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_from_ranks(ranks: dict[bytes, int]):
    """A tokenizers object that merges like a rank file says: the lowest joined rank first.

    Every way to cut a token into two known tokens becomes a merge, since ranks name
    only the result of a merge and not its two sides.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    characters = byte_characters()
    name = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (name[token[:cut]], name[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {name[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(WORD_PATTERN), behavior="isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer):
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer.encode_special_tokens = True
        self.tokenizer = tokenizer
        self.words: dict[str, bytes] = {}
        # The same merges over words already written in byte characters.
        self.by_word = Tokenizer(tokenizer.model)
        self.by_word.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.characters = dict(enumerate(byte_characters()))
        vocabulary = tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, int)
        self.lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        signs = ["", "\n", *CLOSING_SIGNS]
        self.signs = dict(zip(signs, self._ids(signs)))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _letter_ids(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of Latin letters, with at most one leading space, by one call for all of them."""
        if not words:
            return iter(())
        written = [
            w.replace(" ", "Ġ") if w.isascii() else w.encode().decode("latin-1").translate(self.characters)
            for w in words
        ]
        (found,) = self.by_word.encode_batch_fast([" ".join(written)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        word_ends = np.cumsum(np.fromiter(map(len, written), int, len(written)))
        ends = (4 * np.searchsorted(np.cumsum(self.lengths[ids]), word_ends) + 4).tolist()
        ids = ids.tobytes()
        return (ids[a:b] for a, b in zip([0, *ends], ends))

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a space or, if they start with it, a line end.

        BPE reads a line end, a run of letters and a closing sign apart, so "end", "end."
        and "end," cost one reading of the letters.
        """
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        met: dict[str, int] = {}
        learned, leads, stems, signs, other, written = [], [], [], [], [], []
        for w in words:
            lead, body = ("\n", w[1:]) if w[0] == "\n" else ("", " " + w)
            sign = body[-1:] if body[-1:] in CLOSING_SIGNS else ""
            stem = body[: len(body) - len(sign)]
            run = stem.lstrip(" ")
            if run.isalpha() and (run.isascii() or max(run) < LATIN_END):
                learned.append(w)
                leads.append(self.signs[lead])
                stems.append(met.setdefault(stem, len(met)))
                signs.append(self.signs[sign])
            else:
                other.append(w)
                written.append(lead + body)
        stem_ids = list(self._letter_ids(list(met)))
        self.words.update(zip(learned, map(b"".join, zip(leads, map(stem_ids.__getitem__, stems), signs))))
        self.words.update(zip(other, self._ids(written)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """One value of ids for each text.

        A text is cut before single spaces and line ends that start a word; longer white
        space stays together, since BPE reads it as one.
        """
        cuts = [
            SINGLE_SPACE.split(x) if LONGER_SPACE.search(x) else x.replace("\n", " \n").split(" ") for x in texts
        ]
        words = [w for cut in cuts for w in islice(cut, 1, None)]
        ids = list(map(self.words.get, words))
        if None in ids:
            self._learn({w for w, known in zip(words, ids) if known is None})
            ids = [self.words[w] if known is None else known for w, known in zip(words, ids)]
        out, start = [], 0
        for first, cut in zip(self._ids([cut[0] for cut in cuts]), cuts):
            end = start + len(cut) - 1
            out.append(first + b"".join(ids[start:end]))
            start = end
        return out


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Encoder:
    """The encoder of a ``.json`` tokenizer or a ``.tiktoken`` rank file, kept per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Encoder(Tokenizer.from_file(path) if path.endswith(".json") else tokenizer_from_ranks(read_ranks(path)))


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each id, from the vocabulary's characters by the reversed byte table."""
    byte_of = {c: bytes([b]) for b, c in enumerate(byte_characters())}
    vocabulary = load_encoder(path).tokenizer.get_vocab()
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = b"".join(byte_of.get(c) or c.encode() for c in token)
    return table


def decoded(ids: bytes, table: list[bytes]) -> bytes:
    return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()])


def character_offsets(ids: bytes, table: list[bytes]) -> list[int]:
    """Where each token starts in the text, in characters.

    A token that begins inside a character split over several tokens starts at that
    character.
    """
    tokens = [table[i] for i in np.frombuffer(ids, "<u4").tolist()]
    data = np.frombuffer(b"".join(tokens), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    starts = np.cumsum([0, *map(len, tokens)])[:-1]
    return character[starts].tolist()


def add_column(df: DataFrame, source: str, name: str, kind: T.DataType, work: Callable[[list], list]) -> DataFrame:
    """Add column ``name``, made by ``work`` from the values of ``source``.

    Batches are cut so that one call sees about ``CHARS_AT_ONCE`` characters. A column
    that already has the name is replaced.
    """
    df = df.drop(name)
    schema = T.StructType([*df.schema.fields, T.StructField(name, kind)])
    arrow = {T.BinaryType(): pa.binary(), T.ArrayType(T.IntegerType()): pa.list_(pa.int32())}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(source))
            size = np.cumsum(pa.compute.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False))
            ends = [*np.flatnonzero(np.diff(size // CHARS_AT_ONCE)) + 1, batch.num_rows]
            start = 0
            for end in ends:
                part, values = batch.slice(start, end - start), column.slice(start, end - start).to_pylist()
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(work(values), arrow)], [*part.schema.names, name])
                start = end

    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each text as binary little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a ``.json`` tokenizer or a ``.tiktoken`` rank file that
    executors can read. Special tokens are plain text. A NULL text has no ids, like an
    empty one. Repeated rows stay; other columns are kept, but one named ``ids`` is
    replaced. An empty table gives an empty table.
    """
    return add_column(
        docs, text, ids, T.BinaryType(), lambda texts: load_encoder(tokenizer).encode([x or "" for x in texts])
    )


def decode(tokens: DataFrame, tokenizer: str, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for; NULL ids give no bytes.

    The bytes are whole UTF-8 text when the ids come from one whole text. Ids cut inside
    a character give its part as it is; ``decode(..., 'utf-8')`` then shows a mark there.
    """
    return add_column(
        tokens, ids, data, T.BinaryType(), lambda values: [decoded(x or b"", token_bytes(tokenizer)) for x in values]
    )


def add_offsets(tokens: DataFrame, tokenizer: str, ids: str = "ids", offsets: str = "offsets") -> DataFrame:
    """Add the character at which each token starts (from 0) as an array."""
    return add_column(
        tokens,
        ids,
        offsets,
        T.ArrayType(T.IntegerType()),
        lambda values: [character_offsets(x or b"", token_bytes(tokenizer)) for x in values],
    )


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of what they decode to."""
    tokens = decode(encode(docs.select("doc_id", "text"), tokenizer).drop("text"), tokenizer)
    return tokens.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
