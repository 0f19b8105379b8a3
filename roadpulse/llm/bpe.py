"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a word has one BPE encoding, and so one last token.  A token
that ends at position ``i`` is that last token exactly if it is compatible with
the last token of the prefix before it: merging the two side by side would
never join bytes across their border.  An Aho-Corasick automaton (a suffix
automaton over the vocabulary) lists the tokens that end at each position, the
table of last tokens fills from left to right, and following it backwards from
the end of the word gives the ids.  The work is linear in the word's length,
also for words of a million letters.

Results equal those of the ``tokenizers`` library for files that hold a BPE
model with a ``ByteLevel`` pre-tokenizer.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from roadpulse.llm.batches import slices, texts

# The split pattern of the byte-level pre-tokenizer.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Unicode white space: no word reaches from other characters into it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_RUNS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# From here on, Unicode versions differ in what they call a letter.
_MAY_DIFFER = re.compile("[^\\0-\\u0557]")

_NEVER = float("inf")
# Entries of the word cache of one task (about 250 bytes each).
CACHED_WORDS = 600_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the letters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def first_join(
    merges: dict[tuple[int, int], int], halves: dict[int, tuple[int, int, int]], left: int, right: int
) -> float:
    """The rank of the first merge over the border of two neighbouring tokens.

    At the border stand the right-most part of ``left`` and the left-most
    part of ``right``, each from its own merge until a merge inside its
    token takes it in.  Of merges of the same rank the left one goes first.
    """
    first = _NEVER
    a, a_until = left, _NEVER
    while True:
        b, b_until = right, _NEVER
        while True:
            rank = merges.get((a, b), _NEVER)
            if rank < first and rank < a_until and rank <= b_until:
                first = rank
            if b not in halves:
                break
            b_until, b, _ = halves[b]
        if a not in halves:
            return first
        a_until, _, a = halves[a]


def _lasts(merges: dict[tuple[int, int], int], halves: dict[int, tuple[int, int, int]], token: int) -> bool:
    """Whether a token's two halves last until the merge that makes the token."""
    rank, left, right = halves[token]
    return first_join(merges, halves, left, right) == rank


class BpeCodec:
    """Encodes and decodes with one tokenizer file's content (JSON text)."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        letters = byte_letters()
        vocabulary = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self._special = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
        )
        size = 1 + max([*vocabulary.values(), *self.special.values()])
        self.pieces: list[bytes] = [b""] * size
        for token, i in vocabulary.items():
            if all(c in letters for c in token):
                self.pieces[i] = bytes(letters[c] for c in token)
        for content, i in self.special.items():
            self.pieces[i] = content.encode()

        merges: dict[tuple[int, int], int] = {}
        halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            merges[pair] = rank
            halves.setdefault(vocabulary[left + right], (rank, *pair))

        # Refers to the tables and not to the codec, so that all memory goes with the last use of the codec.
        self._compatible = lru_cache(maxsize=1 << 18)(lambda a, b: first_join(merges, halves, a, b) == _NEVER)
        self._ending = ahocorasick.Automaton()
        for i in vocabulary.values():
            if len(self.pieces[i]) == 1 or (i in halves and _lasts(merges, halves, i)):
                self._ending.add_word(self.pieces[i].decode("latin-1"), (len(self.pieces[i]), i))
        self._ending.make_automaton()

        self._splitter = Tokenizer.from_str(spec).pre_tokenizer
        self._same_class: dict[str, bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word of the split pattern."""
        compatible, pieces = self._compatible, self.pieces
        last = [0] * (len(word) + 1)
        done = 0
        for end, (length, token) in self._ending.iter(word.decode("latin-1")):
            if end < done:
                continue  # this prefix has its last token
            start = end + 1 - length
            if start == 0 or compatible(last[start], token):
                done = end + 1
                last[done] = token
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= len(pieces[last[end]])
        return ids[::-1]

    def _words(self, text: str) -> list[str]:
        if _MAY_DIFFER.search(text) and not all(map(self._agrees, set(text))):
            return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def _agrees(self, character: str) -> bool:
        """Whether pattern and pre-tokenizer put a character into the same class."""
        if character not in self._same_class:
            probe = f"a{character}1{character} {character}."
            spans = self._splitter.pre_tokenize_str(probe)
            self._same_class[character] = WORDS.findall(probe) == [probe[a:b] for _, (a, b) in spans]
        return self._same_class[character]

    def _encode_run(self, run: str) -> tuple[int, ...]:
        """The ids of white space and what follows it, by way of its words."""
        words = self._words(run)
        if len(words) > 1:
            ids = tuple(chain.from_iterable(self._known.get(w) or self._encode_run(w) for w in words))
        else:
            ids = tuple(self.encode_word(run.encode()))
        if len(run) <= 64:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            self._known[run] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a text; special tokens written out in it count as such."""
        ids: list[int] = []
        for part in self._special.split(text) if self.special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                known = self._known.get
                for run in _RUNS.findall(part):
                    ids += known(run) or self._encode_run(run)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id, ``ids`` (array of int) and ``decoded``, the text of the ids.

    The file is read once on the driver and sent to the executors (a
    vocabulary is a few MB).  A null or empty text has no ids and decodes to
    the empty string; repeated rows give repeated results; other columns are
    not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Hundreds of MB with its caches, which later steps in the same Python worker need: it ends with the task.
        codec = BpeCodec(spec.value)
        for batch in slices(batches):
            ids = [codec.encode(text) for text in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array([codec.decode(i) for i in ids], pa.string()),
                ],
                names=[id_column, "ids", "decoded"],
            )

    chosen = docs.select(F.col(id_column), F.col(text_column).cast("string").alias(text_column))
    schema = T.StructType(
        [
            T.StructField(id_column, chosen.schema[0].dataType),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("decoded", T.StringType()),
        ]
    )
    return chosen.mapInArrow(tokenize, schema)
